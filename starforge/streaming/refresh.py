"""Streaming job that rebuilds and republishes the warehouse when new source files arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.delimited import SEPARATOR
from starforge.jobs.build import Build, select_locations
from starforge.parallel import run_in_parallel
from starforge.plans.layouts import ENERGY_SOURCES
from starforge.plans.stars import WAREHOUSE
from starforge.sinks.versioned import MicroBatch, VersionedTable
from starforge.streaming.arrivals import FileStreamSource
from starforge.streaming.progress import Progress


def stream_warehouse_refresh(
    spark: SparkSession,
    folders: Mapping[str, str],
    root: str,
    stream_config: Progress,
    sep: str = SEPARATOR,
) -> StreamingQuery:
    """Stage new files from the seven source folders, and republish after each micro-batch.

    Nothing is published until every source has delivered an accepted file, with or without rows.
    Each file is read and staged only once, but the tables are rebuilt from all staged rows, because
    a late-arriving label or operator changes earlier fact rows and ids. The sources share one
    stream, so each micro-batch is a consistent snapshot across all seven. Rejected files and
    records are listed in the ``IngestionLog`` at ``root``.
    """
    folders = select_locations(folders, WAREHOUSE.staging)
    staging_tables = {
        name: VersionedTable(spark, f"{root}/received/{name}") for name in folders
    }

    def refresh_warehouse(
        source_dfs: Mapping[str, DataFrame], batch: MicroBatch
    ) -> None:
        def stage_source(name: str) -> None:
            source_df = source_dfs[name].select(*ENERGY_SOURCES[name].possible_columns)
            staging_tables[name].append(WAREHOUSE.staging[name](source_df), batch)

        run_in_parallel(spark, source_dfs, stage_source)
        if source_dfs and all(table.exists() for table in staging_tables.values()):
            staged_dfs = {name: table.read() for name, table in staging_tables.items()}
            # A replayed micro-batch has the same run id, so it resumes its earlier build.
            Build(
                spark, WAREHOUSE, root, f"batch-{batch.stream}-{batch.number}"
            ).publish(staged_dfs)

    file_source = FileStreamSource(spark, folders, ENERGY_SOURCES, sep, log_root=root)
    return file_source.for_each_batch(stream_config, refresh_warehouse)
