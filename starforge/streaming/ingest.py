"""Append-only streaming ingestion jobs with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from starforge.frames import union_all
from starforge.functions.delimited import SEPARATOR
from starforge.functions.numbers import sum_non_null
from starforge.operators.dimensions import extend_dimension
from starforge.operators.joins import left_join
from starforge.operators.numbering import get_next_id
from starforge.parallel import run_in_parallel
from starforge.plans.layouts import ENERGY_SOURCES
from starforge.plans.staging import warehouse_conso_region
from starforge.sinks.versioned import MicroBatch, VersionedTable
from starforge.sources.layouts import REAL, SourceSchema
from starforge.streaming.arrivals import FileStreamSource, IngestionLog
from starforge.streaming.progress import Progress
from starforge.university.load import FIRST_ID, assign_record_ids
from starforge.university.responses import (
    get_rejected_responses,
    validate_and_persist_responses,
)


def stream_files_to_tables(
    spark: SparkSession,
    folders: Mapping[str, str],
    root: str,
    stream_config: Progress,
    sep: str = SEPARATOR,
) -> StreamingQuery:
    """Append new CSV files in each source's folder to its table at ``root/<source>``.

    Rows keep their ``file_id`` and ``record_no``. The ``IngestionLog`` at ``root`` records every
    received file and every skipped record. Files from an unknown source are rejected.
    """
    file_source = FileStreamSource(
        spark, folders, ENERGY_SOURCES, sep, all_csv=True, log_root=root
    )

    def load_batch(source_dfs: Mapping[str, DataFrame], batch: MicroBatch) -> None:
        def append_source(name: str) -> None:
            VersionedTable(spark, f"{root}/{name}").append(source_dfs[name], batch)

        run_in_parallel(spark, source_dfs, append_source)

    return file_source.for_each_batch(stream_config, load_batch)


def build_file_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Return the status and control totals of each file received by ``stream_files_to_tables``."""
    log = IngestionLog(spark, root)
    tables = {name: VersionedTable(spark, f"{root}/{name}") for name in ENERGY_SOURCES}
    skipped_df = log.skipped.read()
    metric_dfs = [
        skipped_df.selectExpr(
            "file_id", "1L AS n_skipped", "double(NULL) AS double_sum"
        )
    ]
    metric_dfs += [
        _compute_control_metrics(table.read(), ENERGY_SOURCES[name])
        for name, table in tables.items()
        if table.exists()
    ]
    count_columns = ["n_rows", "n_skipped", "n_null_cells"]
    metric_dfs.append(
        log.files.read().select(
            "file_id", *[lit(0).alias(name) for name in count_columns]
        )
    )
    totals_df = (
        union_all(metric_dfs)
        .groupBy("file_id")
        .agg(*[F.sum(name).alias(name) for name in [*count_columns, "double_sum"]])
    )
    status = expr("IF(problem IS NULL, 'loaded', 'rejected')")
    return left_join(
        log.files.read().withColumn("status", status), totals_df, ["file_id"]
    )


def stream_consumption_to_staging(
    conso_region: FileStreamSource, table: VersionedTable, stream_config: Progress
) -> StreamingQuery:
    """Stage incoming regional consumption for the warehouse and append it to ``table``."""
    return conso_region.for_each_table(
        stream_config,
        lambda batch_df, batch: table.append(warehouse_conso_region(batch_df), batch),
    )


def stream_operator_dimension_and_fact(
    conso_region: FileStreamSource,
    operator_dim: VersionedTable,
    fact: VersionedTable,
    stream_config: Progress,
) -> StreamingQuery:
    """Assign each new operator the next surrogate key, and append fact rows that reference it.

    The dimension is committed first, so the fact table never contains an orphaned foreign key.
    """

    def load_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        extend_dimension(operator_dim, batch_df.select("operateur"), "operateur_id")
        fact.append(
            left_join(batch_df, operator_dim.read(), ["operateur"]).drop("operateur"),
            batch,
        )

    return conso_region.for_each_table(stream_config, load_batch)


def compute_operator_totals(operators_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return each operator with its fact row count and total consumption."""
    totals_df = fact_df.groupBy("operateur_id").agg(
        count("*").alias("n_rows"), F.sum("conso").alias("total_mwh")
    )
    return left_join(operators_df, totals_df, ["operateur_id"]).fillna({"n_rows": 0})


def stream_universities_to_table(
    responses: FileStreamSource,
    target: VersionedTable,
    quarantine: VersionedTable,
    stream_config: Progress,
) -> StreamingQuery:
    """Append records from valid responses with sequential ids, and quarantine invalid responses.

    The next id is committed with each micro-batch, so existing ids are scanned only after another
    writer has modified the table.
    """

    def load_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        validated_df = validate_and_persist_responses(batch_df)
        quarantine.append(get_rejected_responses(validated_df), batch)
        first_id = target.notes().get("next_id") if target.exists() else FIRST_ID
        if first_id is None:
            first_id = get_next_id(target.read(), "id", FIRST_ID)
        records_df = assign_record_ids(validated_df, first_id)
        target.append(records_df, batch, {"next_id": first_id + records_df.count()})

    return responses.for_each_table(stream_config, load_batch)


def _compute_control_metrics(df: DataFrame, schema: SourceSchema) -> DataFrame:
    """Compute each row's null count and the sum of its double columns.

    A column with a substitute counts as null only if the substitute is also null.
    """
    is_null = {name: isnull(name) for name in schema.columns}
    for name, substitute in schema.substitutes.items():
        is_null[name] &= isnull(substitute.name)
    double_columns = [name for name, dtype in schema.columns.items() if dtype == REAL]
    return df.select(
        "file_id",
        lit(1).alias("n_rows"),
        sum(flag.cast("int") for flag in is_null.values()).alias("n_null_cells"),
        sum_non_null(double_columns).alias("double_sum"),
    )
