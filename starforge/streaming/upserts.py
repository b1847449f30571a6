"""Streaming upsert jobs that maintain one current row per key in a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.quoting import literal
from starforge.operators.merge import get_latest_per_key, upsert_into
from starforge.plans.gas import (
    YEARLY_GAS_KEY,
    combine_yearly_statistics,
    compute_yearly_gas_statistics,
)
from starforge.plans.layouts import CONSO_DEPT, ENERGY_SOURCES
from starforge.sinks.versioned import MicroBatch, VersionedTable
from starforge.sources.landing import ARRIVAL_ORDER, LandingZone
from starforge.streaming.arrivals import FileStreamSource
from starforge.streaming.progress import Progress

MAX_WAIT_SECONDS = 24 * 60 * 60

# Partition column for the deliveries table, and the number of consecutive ids per partition.
DELIVERY_RANGE = "delivery_range"
DELIVERIES_PER_RANGE = 100_000

_ARRIVAL_TIME_COLUMNS = {source: f"{source}_at" for source in sorted(ENERGY_SOURCES)}

CONSO_DEPT_KEY = ("annee", "operateur", "filiere", "code_departement")


def upsert_yearly_gas_stats(
    gaz_dept: FileStreamSource, table: VersionedTable, progress: Progress
) -> StreamingQuery:
    """Upsert gas statistics per department and year, accepting arbitrarily late monthly data."""

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        stats_df = compute_yearly_gas_statistics(batch_df, fail_on_bad_date=False)
        upsert_into(
            table, stats_df, YEARLY_GAS_KEY, batch, combine=combine_yearly_statistics
        )

    return gaz_dept.for_each_table(progress, upsert_batch)


def track_deliveries(
    files: FileStreamSource,
    table: VersionedTable,
    progress: Progress,
    max_wait_seconds: int = MAX_WAIT_SECONDS,
) -> StreamingQuery:
    """Maintain each delivery's status: ``incomplete``, ``ready`` (on time) or ``timed_out``.

    The wait is measured from a delivery's first file until every source has sent one. Each row also
    stores the arrival time per source, which is all the state later micro-batches need. Partition
    the table by ``DELIVERY_RANGE`` so that a micro-batch rewrites only the affected id ranges.
    """
    keys = [DELIVERY_RANGE, "delivery_id"]

    def aggregate_deliveries(df: DataFrame) -> DataFrame:
        min_timestamps = [
            F.min(name).alias(name)
            for name in ["opened_at", *_ARRIVAL_TIME_COLUMNS.values()]
        ]
        deliveries_df = df.groupBy(*keys).agg(
            F.sum("n_files").alias("n_files"), *min_timestamps
        )
        return _add_status_columns(deliveries_df, max_wait_seconds)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        per_file_df = batch_df.selectExpr(
            f"delivery_id DIV {DELIVERIES_PER_RANGE} AS {DELIVERY_RANGE}",
            "delivery_id",
            "1L AS n_files",
            "landed_at AS opened_at",
            *[
                f"IF(source_name = {literal(source)}, landed_at, NULL) AS {column}"
                for source, column in _ARRIVAL_TIME_COLUMNS.items()
            ],
        )
        upsert_into(
            table,
            aggregate_deliveries(per_file_df),
            keys,
            batch,
            combine=aggregate_deliveries,
        )

    return files.for_each_table(progress, upsert_batch)


def get_delivery_status(deliveries_df: DataFrame) -> DataFrame:
    """Return the ``track_deliveries`` table without its internal state columns."""
    return deliveries_df.select(
        "delivery_id", "n_files", "missing_sources", "wait_seconds", "status"
    )


def upsert_latest_consumption(
    records: FileStreamSource,
    files: DataFrame,
    table: VersionedTable,
    progress: Progress,
) -> StreamingQuery:
    """Upsert the latest total for each departmental key from a stream of raw file records.

    Each micro-batch is deduplicated by key, then merged with the existing rows for those keys using
    the same rule, so the result does not depend on processing order.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, CONSO_DEPT_KEY, ARRIVAL_ORDER, n_records=F.sum("n_records")
        )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        typed_df = LandingZone(files, batch_df).scan(CONSO_DEPT, ARRIVAL_ORDER)
        totals_df = typed_df.selectExpr(
            *CONSO_DEPT_KEY, *ARRIVAL_ORDER, "consototale", "1L AS n_records"
        )
        upsert_into(
            table, deduplicate(totals_df), CONSO_DEPT_KEY, batch, combine=deduplicate
        )

    return records.for_each_table(progress, upsert_batch)


def _add_status_columns(deliveries_df: DataFrame, max_wait_seconds: int) -> DataFrame:
    missing_sql = ", ".join(
        f"IF({column} IS NULL, {literal(source)}, NULL)"
        for source, column in _ARRIVAL_TIME_COLUMNS.items()
    )
    wait_sql = (
        f"bigint(greatest({', '.join(_ARRIVAL_TIME_COLUMNS.values())}) - opened_at)"
    )
    status_sql = f"""CASE WHEN wait_seconds IS NULL THEN 'incomplete'
                      WHEN wait_seconds <= {max_wait_seconds} THEN 'ready' ELSE 'timed_out' END"""
    return (
        deliveries_df.withColumn(
            "missing_sources", expr(f"array_compact(array({missing_sql}))")
        )
        .withColumn(
            "wait_seconds", expr(f"IF(size(missing_sources) = 0, {wait_sql}, NULL)")
        )
        .withColumn("status", expr(status_sql))
    )
