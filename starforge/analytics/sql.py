"""DuckDB SQL reference implementations of the reports, used for expected results in tests."""

from __future__ import annotations

from starforge.plans import sql as tables
from starforge.plans.sql import (
    CONSO_DEPT,
    CONSO_REGION,
    parse_date,
    number,
    parse_truncated_int,
)

_SECTOR_SUMS = ", ".join(
    f"sum({name}) AS {name}"
    for name in ("consoa", "consoi", "consot", "consor", "consona", "consototale")
)

CONSO_GEOGRAPHY_ROLLUP = f"""
    SELECT 'department' AS geo_level, annee, filiere, code_region, code_departement,
           count(*) AS n_rows, {_SECTOR_SUMS}
    FROM {CONSO_DEPT} GROUP BY ALL
    UNION ALL
    SELECT 'region', annee, filiere, code_region, NULL, count(*), {_SECTOR_SUMS}
    FROM {CONSO_DEPT} GROUP BY ALL
    UNION ALL
    SELECT 'all', annee, filiere, NULL, NULL, count(*), {_SECTOR_SUMS}
    FROM {CONSO_DEPT} GROUP BY ALL"""

_CONSO_WITH_INT_REGION_CODE = f"""(
    SELECT * REPLACE ({parse_truncated_int("code_region")} AS code_region) FROM {CONSO_REGION})"""

TOP_INDUSTRIES_BY_REGION = f"""
    SELECT annee, filiere, code_region,
           row_number() OVER (PARTITION BY annee, filiere, code_region
                              ORDER BY total_mwh DESC, code_naf) AS rank_no,
           code_naf, total_mwh, total_pdl
    FROM (SELECT annee, filiere, code_region, code_naf,
                 round(sum(conso), 3) AS total_mwh, sum(pdl)::BIGINT AS total_pdl
          FROM {_CONSO_WITH_INT_REGION_CODE}
          WHERE annee IS NOT NULL AND filiere IS NOT NULL AND code_region IS NOT NULL
            AND code_naf IS NOT NULL AND conso IS NOT NULL
          GROUP BY ALL)
    QUALIFY rank_no <= 5"""

_YEARLY_TOTALS = f"""(
    SELECT code_departement, filiere, annee, sum(consototale) AS total_mwh
    FROM {CONSO_DEPT}
    WHERE code_departement IS NOT NULL AND filiere IS NOT NULL AND annee IS NOT NULL
    GROUP BY ALL)"""

CONSO_YEAR_OVER_YEAR = f"""
    SELECT y.*, p.total_mwh AS previous_mwh, y.total_mwh / nullif(p.total_mwh, 0) AS growth_factor
    FROM {_YEARLY_TOTALS} y
    LEFT JOIN {_YEARLY_TOTALS} p ON p.code_departement = y.code_departement
          AND p.filiere = y.filiere AND p.annee = y.annee - 1"""

CONSO_TREND_FORECAST = f"""
    SELECT code_departement, filiere, count(*) AS n_years,
           regr_slope(total_mwh, annee) AS slope_mwh, max(annee) + 1 AS forecast_year,
           regr_intercept(total_mwh, annee - next_year) AS forecast_mwh
    FROM (SELECT *, max(annee) OVER (PARTITION BY code_departement, filiere) + 1 AS next_year
          FROM {_YEARLY_TOTALS} WHERE total_mwh IS NOT NULL)
    GROUP BY ALL
    HAVING count(*) >= 3"""

OPERATOR_MARKET_SHARE = f"""
    SELECT annee, filiere, operateur, total_mwh, total_pdl,
           CASE WHEN total_pdl = 0 THEN 0 ELSE total_mwh / total_pdl END AS mwh_per_pdl, n_regions,
           total_mwh / nullif(sum(total_mwh) OVER (PARTITION BY annee, filiere), 0) AS market_share
    FROM (SELECT annee, filiere, operateur, sum(conso) AS total_mwh, sum(pdl)::BIGINT AS total_pdl,
                 count(DISTINCT code_region) AS n_regions
          FROM {_CONSO_WITH_INT_REGION_CODE} GROUP BY ALL)"""

_PRODUCTION_BY_TECHNOLOGY = " UNION ALL ".join(
    f"""SELECT annee, code_departement, '{name}' AS technology, nb_sites_{name}_enedis AS sites,
               energie_produite_annuelle_{name}_enedis_mwh AS mwh
        FROM {tables.PROD_ELEC_DEPT}"""
    for name in tables.TECHNOLOGIES
)

PRODUCTION_MIX = f"""
    SELECT *,
           produced_mwh / nullif(sum(produced_mwh) OVER (PARTITION BY annee, code_departement), 0)
               AS mix_share,
           CASE WHEN n_sites = 0 THEN 0 ELSE produced_mwh / n_sites END AS mwh_per_site
    FROM (SELECT annee, code_departement, technology, sum(sites)::BIGINT AS n_sites,
                 sum(mwh) AS produced_mwh
          FROM ({_PRODUCTION_BY_TECHNOLOGY}) GROUP BY ALL)"""

DEPARTMENT_ENERGY_BALANCE = f"""
    SELECT annee, code_departement, elec_consumed_mwh, elec_produced_mwh,
           elec_produced_mwh / nullif(elec_consumed_mwh, 0) AS elec_coverage,
           gas_consumed_mwh, biomethane_mwh,
           biomethane_mwh / nullif(gas_consumed_mwh, 0) AS gas_coverage
    FROM (SELECT annee, code_departement,
                 sum(consototale) FILTER (filiere = 'Electricité') AS elec_consumed_mwh,
                 sum(consototale) FILTER (filiere = 'Gaz') AS gas_consumed_mwh
          FROM {CONSO_DEPT} GROUP BY ALL)
    FULL JOIN (SELECT annee, code_departement, sum(mwh) AS elec_produced_mwh
               FROM ({_PRODUCTION_BY_TECHNOLOGY}) GROUP BY ALL) USING (annee, code_departement)
    FULL JOIN (SELECT annee, code_departement,
                      sum(quantite_annuelle_injectee_en_mwh) AS biomethane_mwh
               FROM ({tables.FACT_PROD_GAZ}) GROUP BY ALL) USING (annee, code_departement)
    WHERE annee IS NOT NULL AND code_departement IS NOT NULL"""


def _monthly_means_sql(source: str, geo_key_expr: str) -> str:
    return f"""
        SELECT {geo_key_expr} AS place, date_trunc('month', {parse_date("date")}) AS first_day,
               avg(igrm) AS mean_igrm
        FROM {source}
        WHERE place IS NOT NULL AND first_day IS NOT NULL AND igrm IS NOT NULL
        GROUP BY ALL"""


GAZ_DEPT_AGAINST_REGION = f"""
    WITH departments AS ({_monthly_means_sql(tables.GAZ_DEPT, "code_officiel_departement")}),
    regions AS ({_monthly_means_sql(tables.GAZ_REGION, number("code_officiel_region"))}),
    parents AS (
        SELECT code_departement, code_region FROM conso_dept
        WHERE annee IS NOT NULL AND code_region IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY code_departement ORDER BY annee DESC, code_region) = 1)
    SELECT d.place AS code_departement, strftime(d.first_day, '%Y-%m') AS year_month,
           d.mean_igrm AS dept_igrm,
           (SELECT avg(e.mean_igrm) FROM departments e
            WHERE e.place = d.place
              AND date_diff('month', e.first_day, d.first_day) BETWEEN 0 AND 11) AS trailing_igrm,
           p.code_region, r.mean_igrm AS region_igrm
    FROM departments d
    LEFT JOIN parents p ON p.code_departement = d.place
    LEFT JOIN regions r ON r.place = p.code_region AND r.first_day = d.first_day"""
