"""DuckDB reference queries for the streaming jobs' output tables, used in tests."""

from __future__ import annotations

from starforge.intake.sql import landed_rows_sql
from starforge.jobs.sql import ORDER_BY_LATEST
from starforge.plans.layouts import ENERGY_SOURCES
from starforge.plans.sql import CONSO_REGION
from starforge.university.sql import LOADABLE_ROWS

DELIVERY_STATUS = f"""
    WITH arrivals AS (
        SELECT delivery_id, source_name, count(*) AS n, min(landed_at) AS arrived_at
        FROM landed_files GROUP BY ALL),
    deliveries AS (
        SELECT delivery_id, sum(n)::BIGINT AS n_files, list(source_name) AS arrived,
               epoch_us(max(arrived_at) FILTER (source_name IN {tuple(ENERGY_SOURCES)}))
                   - epoch_us(min(arrived_at)) AS wait
        FROM arrivals GROUP BY ALL)
    SELECT delivery_id, n_files,
           list_filter({sorted(ENERGY_SOURCES)}, lambda s: NOT list_contains(arrived, s))
               AS missing_sources,
           CASE WHEN len(missing_sources) = 0 THEN wait // 1000000 END AS wait_seconds,
           CASE WHEN wait_seconds IS NULL THEN 'incomplete'
                WHEN wait_seconds <= 86400 THEN 'ready' ELSE 'timed_out' END AS status
    FROM deliveries"""

LATEST_CONSUMPTION = f"""
    SELECT annee, operateur, filiere, code_departement, consototale, file_id,
           count(*) OVER same_key AS n_records
    FROM {landed_rows_sql("conso_dept")}
    WINDOW same_key AS (PARTITION BY annee, operateur, filiere, code_departement)
    QUALIFY row_number() OVER (same_key {ORDER_BY_LATEST}) = 1"""

# The next two queries omit ids, because their order depends on micro-batch boundaries.
OPERATOR_TOTALS_WITHOUT_IDS = f"""
    SELECT operateur, count(*) AS n_rows, sum(conso) AS total_mwh
    FROM {CONSO_REGION} GROUP BY ALL"""

UNIVERSITIES_WITHOUT_IDS = f"SELECT * EXCLUDE (fetched_at) FROM ({LOADABLE_ROWS})"
