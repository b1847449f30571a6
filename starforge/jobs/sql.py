"""DuckDB reference queries that compute the expected results of the batch jobs for tests."""

from __future__ import annotations

from starforge.intake.sql import VALIDATED_FILES, landed_rows_sql
from starforge.plans import sql as tables
from starforge.plans.layouts import CONSO_REGION_KEY, ENERGY_SOURCES
from starforge.plans.sql import describe_tables_sql, parse_truncated_int

ORDER_BY_LATEST = "ORDER BY landed_at DESC, file_id DESC, record_no DESC"

WAREHOUSE_DAILY_BUILD = describe_tables_sql(tables.WAREHOUSE_TABLES, empty_is_null=True)

MART_BUILD = describe_tables_sql(tables.MART_TABLES, empty_is_null=True)

_SOURCES_FROM_FILES = ", ".join(
    f"""{name} AS MATERIALIZED (
        SELECT {", ".join(layout.columns)} FROM {landed_rows_sql(name, "newest_files")})"""
    for name, layout in ENERGY_SOURCES.items()
)

WAREHOUSE_BUILD_FROM_FILES = f"""
    WITH newest_files AS MATERIALIZED (
        SELECT * FROM {VALIDATED_FILES} WHERE accepted
        QUALIFY row_number() OVER (
            PARTITION BY delivery_id, source_name ORDER BY landed_at DESC, file_id DESC) = 1),
    {_SOURCES_FROM_FILES}
    SELECT * FROM ({WAREHOUSE_DAILY_BUILD})"""

PUBLISH_AT_FIXED_ADDRESS = f"""
    SELECT 'stopped' AS moment, * FROM ({WAREHOUSE_DAILY_BUILD})
    UNION ALL
    SELECT 'republished', * FROM ({WAREHOUSE_BUILD_FROM_FILES})"""

WAREHOUSE_RESUME_AFTER_STOP = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, annee, count(*) AS n_rows, sum({energy_col}) AS total_mwh
        FROM ({tables.WAREHOUSE_TABLES[name]}) GROUP BY annee"""
    for name, energy_col in {
        "fact_conso_dept": "consototale",
        "fact_conso_region": "conso",
        "fact_prod_elec": "energie_produite_annuelle_photovoltaique_enedis_mwh",
        "fact_prod_gaz": "quantite_annuelle_injectee_en_mwh",
    }.items()
)

WAREHOUSE_TYPED_TABLES = f"""
    SELECT table_name, n_rows, n_null_cells,
           CASE WHEN table_name LIKE 'fact%' THEN coalesce(n_years, 0) END AS n_years
    FROM ({describe_tables_sql(tables.WAREHOUSE_TABLES, empty_is_null=False)})
    LEFT JOIN (SELECT table_name, count(*) AS n_years
               FROM ({WAREHOUSE_RESUME_AFTER_STOP}) GROUP BY ALL) USING (table_name)"""

FACT_PREVIEW = f"""
    SELECT table_name,
           row_number() OVER (PARTITION BY table_name
                              ORDER BY annee NULLS LAST, place_code NULLS LAST,
                                       member_id NULLS LAST) - 1 AS row_no,
           annee, place_code, member_id
    FROM (SELECT 'fact_table_conso_energy_dept' AS table_name, annee,
                 nullif(code_departement, '') AS place_code, operateur_id AS member_id
          FROM ({tables.FACT_TABLE_CONSO_ENERGY_DEPT})
          UNION ALL
          SELECT 'fact_table_conso_energy_region', annee, code_region::VARCHAR, operateur_id
          FROM ({tables.FACT_TABLE_CONSO_ENERGY_REGION})
          UNION ALL
          SELECT 'fact_table_prod_energy', annee, nullif(code_departement, ''), domaine_tension_id
          FROM ({tables.FACT_TABLE_PROD_ENERGY}))
    QUALIFY row_no < 5 OR row_no >= count(*) OVER (PARTITION BY table_name) - 5"""

_MERGE_KEY = ", ".join(CONSO_REGION_KEY)
_MERGE_CONDITION = " AND ".join(
    f"t.{name} IS NOT DISTINCT FROM c.{name}" for name in CONSO_REGION_KEY
)
_CAST_REGION_CODE = (
    f"REPLACE (coalesce({parse_truncated_int('code_region')}, 0) AS code_region)"
)

CONSO_REGION_UPSERT = f"""
    WITH target AS (SELECT * {_CAST_REGION_CODE} FROM {tables.CONSO_REGION}),
    changes AS MATERIALIZED (
        SELECT * FROM (SELECT * {_CAST_REGION_CODE} FROM {landed_rows_sql("conso_region")})
        QUALIFY row_number() OVER (PARTITION BY {_MERGE_KEY} {ORDER_BY_LATEST}) = 1)
    SELECT {_MERGE_KEY}, conso, pdl, 'kept' AS outcome FROM target t ANTI JOIN changes c ON {_MERGE_CONDITION}
    UNION ALL
    SELECT {_MERGE_KEY}, conso, pdl, 'updated' FROM changes c SEMI JOIN target t ON {_MERGE_CONDITION}
    UNION ALL
    SELECT {_MERGE_KEY}, conso, pdl, 'inserted' FROM changes c ANTI JOIN target t ON {_MERGE_CONDITION}"""

FACT_YEAR_REFRESH = f"""
    WITH changes AS MATERIALIZED (
        SELECT * FROM {landed_rows_sql("biomethane")}
        WHERE id_unique_projet IS NOT NULL AND annee IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_unique_projet, annee {ORDER_BY_LATEST}) = 1),
    merged AS (
        SELECT * FROM {tables.BIOMETHANE} ANTI JOIN changes USING (id_unique_projet, annee)
        UNION ALL BY NAME SELECT * FROM changes)
    SELECT *, coalesce(annee IN (SELECT annee FROM changes), false) AS rewritten
    FROM (SELECT annee, {tables.PADDED_DEPARTMENT} AS code_departement, count(*) AS n_rows,
                 sum(quantite_annuelle_injectee_en_mwh) AS injected_mwh
          FROM merged GROUP BY ALL)"""

DIM_OPERATEUR_EXTEND = f"""
    WITH existing AS ({tables.DIM_OPERATEUR})
    SELECT *, false AS is_new FROM existing
    UNION ALL
    SELECT operateur,
           (SELECT count(*) FROM existing) + row_number() OVER (ORDER BY operateur NULLS LAST) - 1,
           true
    FROM (SELECT operateur FROM {landed_rows_sql("conso_region")}
          UNION SELECT operateur FROM {landed_rows_sql("conso_dept")}
          EXCEPT SELECT operateur FROM existing)"""

DIM_DEPARTEMENT_HISTORY = """
    WITH states AS (
        SELECT code_departement, annee, libelle_departement, code_region
        FROM conso_dept
        WHERE code_departement IS NOT NULL AND annee IS NOT NULL
        GROUP BY code_departement, annee, libelle_departement, code_region
        QUALIFY row_number() OVER (
            PARTITION BY code_departement, annee
            ORDER BY count(*) DESC, libelle_departement NULLS LAST, code_region NULLS LAST) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY code_departement ORDER BY annee)
                - row_number() OVER (PARTITION BY code_departement, libelle_departement, code_region
                                     ORDER BY annee) AS run
        FROM states)
    SELECT code_departement, row_number() OVER in_time AS version_no, libelle_departement,
           code_region, valid_from, lead(valid_from) OVER in_time AS valid_to
    FROM (SELECT code_departement, libelle_departement, code_region, run, min(annee) AS valid_from
          FROM runs GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY code_departement ORDER BY valid_from)"""


def _most_frequent_label_sql(
    table: str, code_col: str, label_col: str, condition: str = "true"
) -> str:
    return f"""(
        SELECT {code_col} AS code, {label_col} AS label FROM {table}
        WHERE {label_col} IS NOT NULL AND {condition}
        GROUP BY {code_col}, {label_col}
        QUALIFY row_number() OVER (PARTITION BY {code_col} ORDER BY count(*) DESC, {label_col}) = 1)"""


_CATEGORY_LABELS = _most_frequent_label_sql(
    "conso_region", "code_categorie_consommation", "libelle_categorie_consommation"
)
_SECTOR_LABELS = _most_frequent_label_sql(
    "conso_region", "code_grand_secteur", "libelle_grand_secteur"
)
_INDUSTRY_LABELS = _most_frequent_label_sql(
    "conso_region", "code_naf", "libelle_secteur_naf2", "libelle_secteur_naf2 <> '0'"
)
_REGION_LABELS = _most_frequent_label_sql("conso_dept", "code_region", "libelle_region")

CONSO_REGION_LABELLED = f"""
    SELECT operateur, annee, filiere, code_region,
           code_categorie_consommation, c.label AS libelle_categorie_consommation,
           code_grand_secteur, g.label AS libelle_grand_secteur,
           code_naf, n.label AS libelle_secteur_naf2, conso, pdl, r.label AS libelle_region
    FROM (SELECT * REPLACE ({parse_truncated_int("code_region")} AS code_region) FROM {tables.CONSO_REGION})
    LEFT JOIN {_CATEGORY_LABELS} c ON c.code = code_categorie_consommation
    LEFT JOIN {_SECTOR_LABELS} g ON g.code = code_grand_secteur
    LEFT JOIN {_INDUSTRY_LABELS} n ON n.code = code_naf
    LEFT JOIN {_REGION_LABELS} r ON r.code = code_region"""
