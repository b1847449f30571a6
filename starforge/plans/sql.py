"""DuckDB reference SQL for the staging, dimension and fact tables, used as a test oracle.

The queries are deliberately naive: unpartitioned windows for ids, and plain joins that fan out.
"""

from __future__ import annotations

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

TECHNOLOGIES = (
    "photovoltaique eolien hydraulique bio_energie cogeneration autres_filieres".split()
)


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null in a double expression.

    Parquet statistics omit NaN, so DuckDB may optimize away a direct NaN check.
    """
    return f"if(contains({expr}::VARCHAR, 'nan'), NULL, {expr})"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}')"
        f" THEN try_cast(trim({expr}) AS DOUBLE) END"
    )


def parse_truncated_int(expr: str) -> str:
    """Return SQL that parses a decimal string as an integer, truncating toward zero."""
    return f"try_cast(trunc({number(expr)}) AS BIGINT)"


def parse_exact_int(expr: str) -> str:
    """Return SQL that parses a decimal string as an integer, or null if it is fractional."""
    return f"CASE WHEN {number(expr)} % 1 = 0 THEN {parse_truncated_int(expr)} END"


def parse_date(expr: str) -> str:
    """Return SQL that parses a yyyy-MM or yyyy-MM-dd string as a date."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}(-[0-9]{{2}})?')"
        f" THEN try_cast(left({expr} || '-01', 10) AS DATE) END"
    )


def _replace_nan_with_null(table: str, columns: list[str]) -> str:
    replacements = ", ".join(f"{nan_to_null(name)} AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def _left_join_sql(dimension_sql: str, alias: str, join_key: str) -> str:
    return f"LEFT JOIN ({dimension_sql}) {alias} ON s.{join_key} IS NOT DISTINCT FROM {alias}.{join_key}"


_SECTORS = ["a", "i", "t", "r", "na"]
_ENERGY_COLUMNS = [
    f"energie_produite_annuelle_{name}_enedis_mwh" for name in TECHNOLOGIES
]
_PRODUCTION_COLUMNS_SQL = ", ".join(
    f"nb_sites_{name}_enedis, {energy_column}"
    for name, energy_column in zip(TECHNOLOGIES, _ENERGY_COLUMNS)
)

CONSO_REGION = _replace_nan_with_null("conso_region", ["conso"])
CONSO_DEPT = _replace_nan_with_null(
    "conso_dept",
    [
        "consototale",
        *[measure + sector for measure in ("conso", "indqual") for sector in _SECTORS],
    ],
)
PROD_ELEC_DEPT = _replace_nan_with_null("prod_elec_dept", _ENERGY_COLUMNS)
PROD_ELEC_REGION = _replace_nan_with_null("prod_elec_region", _ENERGY_COLUMNS)
GAZ_DEPT = _replace_nan_with_null("gaz_dept", ["igrm"])
GAZ_REGION = _replace_nan_with_null("gaz_region", ["igrm"])
BIOMETHANE = _replace_nan_with_null("biomethane", ["quantite_annuelle_injectee_en_mwh"])

PADDED_DEPARTMENT = """
    CASE WHEN code_insee_departement IN ('+', '-') THEN code_insee_departement || '0'
         WHEN length(code_insee_departement) < 2 THEN lpad(code_insee_departement, 2, '0')
         ELSE code_insee_departement END"""


def describe_tables_sql(tables: dict[str, str], *, empty_is_null: bool) -> str:
    """Return SQL that reports each table's column names, row count and null cell count."""
    cell_expr = "nullif(COLUMNS(*)::VARCHAR, '')" if empty_is_null else "COLUMNS(*)"
    return " UNION ALL ".join(f"""(
        WITH t AS MATERIALIZED ({query}),
        filled AS (SELECT count({cell_expr}) FROM t),
        counts AS (SELECT row_number() OVER () AS position, * FROM (UNPIVOT filled ON COLUMNS(*)))
        SELECT '{name}' AS table_name, string_agg(name, ',' ORDER BY position) AS column_names,
               (SELECT count(*) FROM t) AS n_rows,
               (count(*) * (SELECT count(*) FROM t) - sum(value))::BIGINT AS n_null_cells
        FROM counts)""" for name, query in tables.items())


STAGE_CONSO_REGION = f"""
    SELECT * EXCLUDE (nombre_mailles_secretisees)
             REPLACE (coalesce({parse_truncated_int("code_region")}, 0) AS code_region),
           CASE WHEN pdl = 0 THEN 0 ELSE conso / pdl END AS conso_per_pdl
    FROM {CONSO_REGION}"""

MART_STAGE_CONSO_REGION = f"""
    SELECT * EXCLUDE (nombre_mailles_secretisees)
             REPLACE ({parse_exact_int("code_region")} AS code_region,
                      if(libelle_secteur_naf2 = '0', 'UNKNOWN_SECTOR', libelle_secteur_naf2)
                          AS libelle_secteur_naf2)
    FROM {CONSO_REGION}"""

MART_STAGE_CONSO_DEPT = f"""
    SELECT * EXCLUDE (geom, {", ".join(f"nombre_maille_secretisees_{s}" for s in _SECTORS)})
    FROM {CONSO_DEPT}"""

STAGE_CONSO_DEPT = f"""
    SELECT * EXCLUDE (indquala, indquali, indqualt, indqualr, indqualna)
    FROM ({MART_STAGE_CONSO_DEPT})"""

STAGE_PRODUCTION_SOURCES = describe_tables_sql(
    {
        "prod_elec_dept": f"SELECT * EXCLUDE (geom, geo_point_2d) FROM {PROD_ELEC_DEPT}",
        "prod_elec_region": f"SELECT * EXCLUDE (geom, geo_point_2d) FROM {PROD_ELEC_REGION}",
        "gaz_dept": f"SELECT * EXCLUDE (geom, centroid) FROM {GAZ_DEPT}",
        "gaz_region": f"SELECT * EXCLUDE (geom, centroid) FROM {GAZ_REGION}",
    },
    empty_is_null=False,
)

GAZ_DEPT_YEARLY_WITH_COUNTS = f"""
    SELECT code_officiel_departement AS code_departement, year({parse_date("date")}) AS annee,
           count(igrm) AS n_values,
           avg(igrm) AS avg_igrm, min(igrm) AS min_igrm, max(igrm) AS max_igrm
    FROM {GAZ_DEPT}
    WHERE code_departement IS NOT NULL AND annee IS NOT NULL
    GROUP BY ALL"""

GAZ_DEPT_YEARLY = f"SELECT * EXCLUDE (n_values) FROM ({GAZ_DEPT_YEARLY_WITH_COUNTS})"

DIM_ANNEE = """
    SELECT annee FROM conso_region
    UNION SELECT annee FROM conso_dept
    UNION SELECT annee FROM prod_elec_dept"""

DIM_OPERATEUR = """
    SELECT operateur, row_number() OVER (ORDER BY operateur NULLS LAST) - 1 AS operateur_id
    FROM (SELECT operateur FROM conso_region UNION SELECT operateur FROM conso_dept)"""

DIM_DOMAINE_TENSION = """
    SELECT row_number() OVER (ORDER BY domaine_de_tension NULLS LAST) - 1 AS id_domaine_tension,
           domaine_de_tension
    FROM (SELECT DISTINCT domaine_de_tension FROM prod_elec_region)"""

MART_DIM_DOMAINE_TENSION = f"""
    SELECT domaine_de_tension, id_domaine_tension AS domaine_tension_id
    FROM ({DIM_DOMAINE_TENSION})"""

DIM_CATEGORY_CONSOMMATION = """
    SELECT DISTINCT code_categorie_consommation, libelle_categorie_consommation FROM conso_region"""

DIM_SECTEUR_NAF = "SELECT DISTINCT code_naf, libelle_secteur_naf2 FROM conso_region"

MART_DIM_SECTEUR_NAF = f"""
    SELECT DISTINCT code_naf, libelle_secteur_naf2 FROM ({MART_STAGE_CONSO_REGION})"""

DIM_GRAND_SECTEUR = (
    "SELECT DISTINCT code_grand_secteur, libelle_grand_secteur FROM conso_region"
)

MART_DIM_FILIERE = "SELECT DISTINCT id_filiere, filiere FROM conso_dept"

DIM_FILIERE = f"{MART_DIM_FILIERE} UNION ALL SELECT -1, 'unknown'"

DIM_DEPARTEMENT = """
    SELECT DISTINCT code_departement, libelle_departement, code_region FROM conso_dept"""

DIM_REGION = "SELECT DISTINCT code_region, libelle_region FROM conso_dept"

FACT_CONSO_DEPT = f"""
    SELECT s.annee, operateur_id, s.id_filiere, consoa, pdla, s.code_departement, consona, pdlna,
           consoi, pdli, consot, pdlt, consor, pdlr, consototale
    FROM {CONSO_DEPT} s
    {_left_join_sql(DIM_OPERATEUR, "o", "operateur")}
    {_left_join_sql(DIM_DEPARTEMENT, "d", "code_departement")}
    {_left_join_sql(DIM_FILIERE, "f", "id_filiere")}"""

FACT_TABLE_CONSO_ENERGY_DEPT = f"""
    SELECT s.annee, operateur_id, s.id_filiere, consoa, pdla, indquala, s.code_departement,
           consona, pdlna, indqualna, consoi, pdli, indquali, consot, pdlt, indqualt,
           consor, pdlr, indqualr, consototale
    FROM {CONSO_DEPT} s
    {_left_join_sql(DIM_OPERATEUR, "o", "operateur")}
    {_left_join_sql(DIM_DEPARTEMENT, "d", "code_departement")}
    {_left_join_sql(MART_DIM_FILIERE, "f", "id_filiere")}"""

_PLACEHOLDER_CODES = """
    coalesce(code_region, -1) AS code_region, coalesce(code_naf, -1) AS code_naf,
    coalesce(code_categorie_consommation, '-1') AS code_categorie_consommation"""

_REGIONAL_JOINS = f"""
    {_left_join_sql(DIM_OPERATEUR, "o", "operateur")}
    {_left_join_sql(DIM_REGION, "r", "code_region")}
    {_left_join_sql(DIM_GRAND_SECTEUR, "g", "code_grand_secteur")}
    {_left_join_sql(DIM_CATEGORY_CONSOMMATION, "c", "code_categorie_consommation")}"""

FACT_CONSO_REGION = f"""
    SELECT annee, operateur_id, id_filiere, s.code_region, s.code_grand_secteur, pdl, conso,
           conso_per_pdl, s.code_categorie_consommation, s.code_naf
    FROM (SELECT * REPLACE ({_PLACEHOLDER_CODES}, coalesce(filiere, 'Unknown') AS filiere)
          FROM ({STAGE_CONSO_REGION})) s
    {_REGIONAL_JOINS}
    {_left_join_sql(DIM_SECTEUR_NAF, "n", "code_naf")}
    {_left_join_sql(DIM_FILIERE, "f", "filiere")}"""

FACT_TABLE_CONSO_ENERGY_REGION = f"""
    SELECT annee, operateur_id, s.id_filiere, s.code_region, s.code_grand_secteur,
           s.code_categorie_consommation, s.code_naf
    FROM (SELECT * REPLACE ({_PLACEHOLDER_CODES}),
                 (CASE filiere WHEN 'Electricité' THEN 100 WHEN 'Gaz' THEN 200 ELSE -1 END)::BIGINT
                     AS id_filiere
          FROM ({MART_STAGE_CONSO_REGION})) s
    {_REGIONAL_JOINS}
    {_left_join_sql(MART_DIM_SECTEUR_NAF, "n", "code_naf")}
    {_left_join_sql(MART_DIM_FILIERE, "f", "id_filiere")}"""

FACT_PROD_ELEC = f"""
    SELECT annee, code_departement, id_domaine_tension, {_PRODUCTION_COLUMNS_SQL}
    FROM {PROD_ELEC_DEPT} s
    {_left_join_sql(DIM_DOMAINE_TENSION, "v", "domaine_de_tension")}"""

FACT_TABLE_PROD_ENERGY = f"""
    SELECT e.* RENAME (id_domaine_tension AS domaine_tension_id), min_igrm, avg_igrm, max_igrm
    FROM ({FACT_PROD_ELEC}) e
    LEFT JOIN ({GAZ_DEPT_YEARLY}) g
           ON e.annee = g.annee AND e.code_departement = g.code_departement"""

FACT_PROD_GAZ = f"""
    SELECT annee, {PADDED_DEPARTMENT} AS code_departement, quantite_annuelle_injectee_en_mwh
    FROM {BIOMETHANE}"""

WAREHOUSE_TABLES = {
    "dim_annee": DIM_ANNEE,
    "dim_operateur": DIM_OPERATEUR,
    "dim_domaine_tension": DIM_DOMAINE_TENSION,
    "dim_category_consommation": DIM_CATEGORY_CONSOMMATION,
    "dim_secteur_naf": DIM_SECTEUR_NAF,
    "dim_grand_secteur": DIM_GRAND_SECTEUR,
    "dim_filiere": DIM_FILIERE,
    "dim_departement": DIM_DEPARTEMENT,
    "dim_region": DIM_REGION,
    "fact_conso_dept": FACT_CONSO_DEPT,
    "fact_conso_region": f"""
        SELECT * RENAME (conso_per_pdl AS "conso / pdl") FROM ({FACT_CONSO_REGION})""",
    "fact_prod_elec": FACT_PROD_ELEC,
    "fact_prod_gaz": FACT_PROD_GAZ,
}

MART_TABLES = {
    **{
        name: query
        for name, query in WAREHOUSE_TABLES.items()
        if name.startswith("dim_")
    },
    "dim_domaine_tension": MART_DIM_DOMAINE_TENSION,
    "dim_secteur_naf": MART_DIM_SECTEUR_NAF,
    "dim_filiere": MART_DIM_FILIERE,
    "fact_table_conso_energy_dept": FACT_TABLE_CONSO_ENERGY_DEPT,
    "fact_table_conso_energy_region": FACT_TABLE_CONSO_ENERGY_REGION,
    "fact_table_prod_energy": FACT_TABLE_PROD_ENERGY,
}
