"""DuckDB SQL reference implementations of the data quality checks, used in tests."""

from __future__ import annotations

from starforge.plans import sql as tables
from starforge.plans.layouts import CONSO_REGION_KEY, ENERGY_SOURCES
from starforge.plans.sql import (
    CONSO_DEPT,
    CONSO_REGION,
    parse_date,
    nan_to_null,
    parse_truncated_int,
)

_KEY_COLUMNS_SQL = ", ".join(CONSO_REGION_KEY)


def _column_profile_sql(table: str, column: str, dtype: str) -> str:
    value = nan_to_null(column) if dtype == "double" else column
    metrics = {
        "min_value": "NULL::DOUBLE" if dtype == "string" else "min(v)::DOUBLE",
        "max_value": "NULL::DOUBLE" if dtype == "string" else "max(v)::DOUBLE",
        "max_length": "max(length(v))" if dtype == "string" else "NULL::BIGINT",
    }
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
               {", ".join(f"{expr} AS {name}" for name, expr in metrics.items())}
        FROM (SELECT {value} AS v FROM {table})"""


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column, dtype)
    for table, layout in ENERGY_SOURCES.items()
    for column, dtype in layout.columns.items()
)

SOURCE_REPEATED_KEYS = f"""
    SELECT {_KEY_COLUMNS_SQL}, count(*) AS n_rows, count(DISTINCT row(conso, pdl)) AS n_versions,
           min(conso) AS min_conso, max(conso) AS max_conso
    FROM ({tables.STAGE_CONSO_REGION})
    GROUP BY {_KEY_COLUMNS_SQL}
    HAVING count(*) > 1"""

CONSO_TOTAL_CHECK = f"""
    SELECT annee, operateur, filiere, code_departement, consototale,
           coalesce(consoa, 0) + coalesce(consoi, 0) + coalesce(consot, 0) + coalesce(consor, 0)
               + coalesce(consona, 0) AS sector_sum,
           CASE WHEN consototale IS NULL THEN 'no_total'
                WHEN consoa + consoi + consot + consor + consona IS NULL THEN 'withheld_sector'
                ELSE 'wrong_total' END AS problem
    FROM {CONSO_DEPT}
    WHERE consototale IS NULL OR abs(consototale - sector_sum) > 0.01"""

GAZ_MISSING_MONTHS = f"""
    WITH reported AS (
        SELECT DISTINCT code_officiel_departement AS code_departement,
               date_trunc('month', {parse_date("date")}) AS this_month
        FROM {tables.GAZ_DEPT}
        WHERE code_departement IS NOT NULL AND this_month IS NOT NULL AND igrm IS NOT NULL)
    SELECT code_departement, strftime(last_reported + INTERVAL 1 MONTH, '%Y-%m') AS first_month,
           strftime(this_month - INTERVAL 1 MONTH, '%Y-%m') AS last_month,
           date_diff('month', last_reported, this_month) - 1 AS n_months
    FROM (SELECT *, lag(this_month) OVER (PARTITION BY code_departement ORDER BY this_month)
                        AS last_reported
          FROM reported)
    WHERE n_months > 0"""

OPERATOR_NAME_VARIANTS = """
    WITH spellings AS (
        SELECT operateur, count(*) AS n_rows,
               regexp_replace(trim(lower(operateur), ' '), ' +', ' ', 'g') AS folded
        FROM (SELECT operateur FROM conso_region UNION ALL SELECT operateur FROM conso_dept)
        WHERE operateur IS NOT NULL
        GROUP BY operateur)
    SELECT operateur, n_rows,
           first_value(operateur) OVER (PARTITION BY folded ORDER BY n_rows DESC, operateur)
               AS preferred_name,
           count(*) OVER (PARTITION BY folded) AS n_spellings
    FROM spellings"""

EXACT_KEY_COUNTS = f"""
    SELECT if(grouping(annee) = 1, 'all', coalesce(annee::VARCHAR, 'unknown')) AS period,
           count(*) AS n_rows, count(DISTINCT operateur) AS n_operators,
           count(DISTINCT row({_KEY_COLUMNS_SQL})) AS n_keys
    FROM conso_region
    GROUP BY ROLLUP (annee)"""


def _null_safe_join_condition(*keys: str) -> str:
    return " AND ".join(f"r.{key} IS NOT DISTINCT FROM d.{key}" for key in keys)


def _coalesce_keys(*keys: str) -> str:
    return ", ".join(f"coalesce(r.{key}, d.{key}) AS {key}" for key in keys)


OPERATOR_YEAR_COVERAGE = f"""
    SELECT {_coalesce_keys("operateur", "annee")},
           coalesce(r.n, 0) AS region_rows, coalesce(d.n, 0) AS dept_rows,
           CASE WHEN d.n IS NULL THEN 'region_only' WHEN r.n IS NULL THEN 'dept_only'
                ELSE 'both' END AS found_in
    FROM (SELECT operateur, annee, count(*) AS n FROM conso_region GROUP BY ALL) r
    FULL JOIN (SELECT operateur, annee, count(*) AS n FROM conso_dept GROUP BY ALL) d
           ON {_null_safe_join_condition("operateur", "annee")}"""

CONSO_RECONCILIATION = f"""
    SELECT {_coalesce_keys("annee", "code_region", "filiere")},
           coalesce(r.n, 0) AS region_rows, coalesce(d.n, 0) AS dept_rows,
           r.mwh AS region_mwh, d.mwh AS dept_mwh, r.mwh / nullif(d.mwh, 0) AS ratio
    FROM (SELECT annee, {parse_truncated_int("code_region")} AS code_region, filiere,
                 count(*) AS n, sum(conso) AS mwh
          FROM {CONSO_REGION} GROUP BY ALL) r
    FULL JOIN (SELECT annee, code_region, filiere, count(*) AS n, sum(consototale) AS mwh
               FROM {CONSO_DEPT} GROUP BY ALL) d
           ON {_null_safe_join_condition("annee", "code_region", "filiere")}"""


def _technology_totals_sql(source: str, technology: str) -> str:
    return f"""(
        SELECT annee, code_region, sum(nb_sites_{technology}_enedis)::BIGINT AS sites,
               sum(energie_produite_annuelle_{technology}_enedis_mwh) AS mwh
        FROM {source} GROUP BY ALL)"""


PRODUCTION_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT {_coalesce_keys("annee", "code_region")}, '{technology}' AS technology,
               r.sites AS region_sites, d.sites AS dept_sites,
               r.mwh AS region_mwh, d.mwh AS dept_mwh,
               coalesce(r.sites = d.sites AND abs(r.mwh - d.mwh) <= 0.01, false) AS agrees
        FROM {_technology_totals_sql(tables.PROD_ELEC_REGION, technology)} r
        FULL JOIN {_technology_totals_sql(tables.PROD_ELEC_DEPT, technology)} d
               ON {_null_safe_join_condition("annee", "code_region")}"""
    for technology in tables.TECHNOLOGIES
)

_DIMENSION_BY_CODE = {
    "code_categorie_consommation": "dim_category_consommation",
    "code_grand_secteur": "dim_grand_secteur",
    "code_naf": "dim_secteur_naf",
    "code_departement": "dim_departement",
    "code_region": "dim_region",
    "id_filiere": "dim_filiere",
}

DIMENSION_KEY_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension_name, {code}::VARCHAR AS member_code, count(*) AS n_members
        FROM ({tables.WAREHOUSE_TABLES[name]}) GROUP BY {code} HAVING count(*) > 1"""
    for code, name in _DIMENSION_BY_CODE.items()
)


def _match_count_sql(dimension_sql: str, column: str, value: str) -> str:
    return f"""greatest(1, (SELECT count(*) FROM ({dimension_sql}) m
                            WHERE m.{column} IS NOT DISTINCT FROM {value}))"""


_DEPARTMENTAL_FANOUT = " * ".join(
    [
        _match_count_sql(
            tables.DIM_DEPARTEMENT, "code_departement", "s.code_departement"
        ),
        _match_count_sql(tables.DIM_FILIERE, "id_filiere", "s.id_filiere"),
    ]
)
_REGIONAL_FANOUT = " * ".join(
    [
        _match_count_sql(tables.DIM_REGION, "code_region", "s.code_region"),
        _match_count_sql(
            tables.DIM_FILIERE, "filiere", "coalesce(s.filiere, 'Unknown')"
        ),
        _match_count_sql(
            tables.DIM_GRAND_SECTEUR, "code_grand_secteur", "s.code_grand_secteur"
        ),
        _match_count_sql(
            tables.DIM_SECTEUR_NAF, "code_naf", "coalesce(s.code_naf, -1)"
        ),
        _match_count_sql(
            tables.DIM_CATEGORY_CONSOMMATION,
            "code_categorie_consommation",
            "coalesce(s.code_categorie_consommation, '-1')",
        ),
    ]
)

FACT_FANOUT_AUDIT = f"""
    SELECT table_name, annee, count(*) AS source_rows, sum(copies)::BIGINT AS fact_rows,
           max(copies) AS max_copies, sum(mwh) AS source_mwh, sum(mwh * copies) AS fact_mwh
    FROM (SELECT 'fact_conso_dept' AS table_name, annee, consototale AS mwh,
                 {_DEPARTMENTAL_FANOUT} AS copies
          FROM {CONSO_DEPT} s
          UNION ALL
          SELECT 'fact_conso_region', annee, conso, {_REGIONAL_FANOUT}
          FROM ({tables.STAGE_CONSO_REGION}) s)
    GROUP BY ALL"""

_DIMENSION_BY_KEY = {
    **_DIMENSION_BY_CODE,
    "annee": "dim_annee",
    "operateur_id": "dim_operateur",
    "id_domaine_tension": "dim_domaine_tension",
}
_FOREIGN_KEYS_BY_FACT = {
    "fact_conso_dept": "annee operateur_id id_filiere code_departement",
    "fact_conso_region": "annee operateur_id id_filiere code_region code_grand_secteur"
    " code_categorie_consommation code_naf",
    "fact_prod_elec": "annee code_departement id_domaine_tension",
    "fact_prod_gaz": "annee code_departement",
}
_WAREHOUSE_CTES = ", ".join(
    f"{name} AS MATERIALIZED ({query})"
    for name, query in tables.WAREHOUSE_TABLES.items()
)

FACT_ORPHAN_KEYS = f"WITH {_WAREHOUSE_CTES} " + " UNION ALL ".join(
    f"""SELECT '{fact}' AS table_name, '{key}' AS column_name, count(*) AS n_rows,
               count(*) - count(f.{key}) AS n_null,
               count(f.{key}) FILTER (m.{key} IS NULL) AS n_orphan,
               count(DISTINCT f.{key}) FILTER (m.{key} IS NULL) AS n_orphan_values
        FROM {fact} f
        LEFT JOIN (SELECT DISTINCT {key} FROM {_DIMENSION_BY_KEY[key]}) m ON f.{key} = m.{key}"""
    for fact, keys in _FOREIGN_KEYS_BY_FACT.items()
    for key in keys.split()
)
