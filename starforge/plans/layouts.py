"""Schemas of the seven energy sources, using the publishers' column names."""

from __future__ import annotations

from starforge.sources.layouts import REAL, TEXT, WHOLE, SourceSchema, AlternateColumn

# Sector suffixes: agriculture, industry, tertiary, residential and unassigned.
SECTORS = ("a", "i", "t", "r", "na")
SECTOR_CONSO_COLUMNS = tuple(f"conso{sector}" for sector in SECTORS)

TECHNOLOGIES = (
    "photovoltaique",
    "eolien",
    "hydraulique",
    "bio_energie",
    "cogeneration",
    "autres_filieres",
)
SITE_COUNT_COLUMNS = {
    technology: f"nb_sites_{technology}_enedis" for technology in TECHNOLOGIES
}
ENERGY_PRODUCED_COLUMNS = {
    technology: f"energie_produite_annuelle_{technology}_enedis_mwh"
    for technology in TECHNOLOGIES
}
PRODUCTION_MEASURES = {
    name: dtype
    for technology in TECHNOLOGIES
    for name, dtype in (
        (SITE_COUNT_COLUMNS[technology], WHOLE),
        (ENERGY_PRODUCED_COLUMNS[technology], REAL),
    )
}
ENERGY_INJECTED_COLUMN = "quantite_annuelle_injectee_en_mwh"

# Geometry accounts for most of a raw file's size and is not used by any table.
GEOMETRY_COLUMN = "geom"

ELECTRICITY, GAS = "Electricité", "Gaz"

CONSO_REGION = SourceSchema(
    "conso_region",
    {
        "operateur": TEXT,
        "annee": WHOLE,
        "filiere": TEXT,
        "code_region": TEXT,
        "code_categorie_consommation": TEXT,
        "libelle_categorie_consommation": TEXT,
        "code_grand_secteur": TEXT,
        "libelle_grand_secteur": TEXT,
        "code_naf": WHOLE,
        "libelle_secteur_naf2": TEXT,
        "conso": REAL,
        "pdl": WHOLE,
        "nombre_mailles_secretisees": TEXT,
    },
)

# Natural key of regional consumption. The published data can contain duplicate keys.
CONSO_REGION_KEY = (
    "annee",
    "operateur",
    "filiere",
    "code_region",
    "code_categorie_consommation",
    "code_grand_secteur",
    "code_naf",
)

CONSO_DEPT = SourceSchema(
    "conso_dept",
    {
        "operateur": TEXT,
        "annee": WHOLE,
        "id_filiere": WHOLE,
        "filiere": TEXT,
        "code_departement": TEXT,
        "libelle_departement": TEXT,
        "code_region": WHOLE,
        "libelle_region": TEXT,
        **{
            f"{measure}{sector}": dtype
            for sector in SECTORS
            for measure, dtype in (
                ("conso", REAL),
                ("pdl", WHOLE),
                ("indqual", REAL),
                ("nombre_maille_secretisees_", TEXT),
            )
        },
        "consototale": REAL,
        "geom": TEXT,
    },
)

PROD_ELEC_DEPT = SourceSchema(
    "prod_elec_dept",
    {
        "annee": WHOLE,
        "code_departement": TEXT,
        "code_region": WHOLE,
        "domaine_de_tension": TEXT,
        **PRODUCTION_MEASURES,
        "geom": TEXT,
        "geo_point_2d": TEXT,
    },
)

PROD_ELEC_REGION = SourceSchema(
    "prod_elec_region",
    {
        name: dtype
        for name, dtype in PROD_ELEC_DEPT.columns.items()
        if name != "code_departement"
    },
)

# Some gas files provide only a year column instead of a date.
_DATE_FALLBACK = {"date": AlternateColumn("date_annee", WHOLE)}

GAZ_DEPT = SourceSchema(
    "gaz_dept",
    {
        "date": TEXT,
        "code_officiel_departement": TEXT,
        "igrm": REAL,
        "geom": TEXT,
        "centroid": TEXT,
    },
    _DATE_FALLBACK,
)

GAZ_REGION = SourceSchema(
    "gaz_region",
    {
        "date": TEXT,
        "code_officiel_region": TEXT,
        "igrm": REAL,
        "geom": TEXT,
        "centroid": TEXT,
    },
    _DATE_FALLBACK,
)

BIOMETHANE = SourceSchema(
    "biomethane",
    {
        "annee": WHOLE,
        "id_unique_projet": TEXT,
        "nom_de_l_installation": TEXT,
        "code_insee_departement": TEXT,
        "departement": TEXT,
        "code_insee_region": TEXT,
        "region": TEXT,
        "epci": TEXT,
        "code_insee_epci": TEXT,
        "commune": TEXT,
        "code_insee_commune": TEXT,
        "nom_iris_de_raccordement": TEXT,
        "code_insee_iris_de_raccordement": TEXT,
        "typologie": TEXT,
        "date_de_premiere_injection": TEXT,
        "capacite_d_injection_au_31_12_en_nm3_h": TEXT,
        "statut": TEXT,
        ENERGY_INJECTED_COLUMN: REAL,
        "geolocalisation": TEXT,
    },
)

ENERGY_SOURCES = {
    schema.name: schema
    for schema in (
        CONSO_REGION,
        CONSO_DEPT,
        PROD_ELEC_DEPT,
        PROD_ELEC_REGION,
        GAZ_DEPT,
        GAZ_REGION,
        BIOMETHANE,
    )
}
