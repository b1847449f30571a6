"""Daily warehouse job that builds nine dimensions and four facts from seven energy sources."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starforge.errors import RowCountError
from starforge.functions.delimited import SEPARATOR
from starforge.jobs.build import Build, select_locations
from starforge.operators.merge import get_latest_per_key
from starforge.operators.summaries import count_rows
from starforge.parallel import run_in_parallel
from starforge.plans.layouts import ENERGY_SOURCES, GEOMETRY_COLUMN
from starforge.plans.stars import WAREHOUSE, Tables
from starforge.sinks.catalog import (
    create_database,
    register_external_table,
    qualified_name,
)
from starforge.sinks.formats import PARQUET
from starforge.sinks.publication import Publication
from starforge.sinks.table_set import TableSet
from starforge.sources.landing import (
    LOADED_INTO_COLUMN,
    LandingZone,
    PartitionedRecords,
    validate_headers,
)
from starforge.sources.locations import read_landing

YEAR_COLUMN = "annee"


class LandingBuildResult(NamedTuple):
    """A warehouse published from raw files, with the rejected files and skipped records."""

    publication: Publication
    rejected_files: DataFrame
    skipped_records: DataFrame


def build_warehouse(
    spark: SparkSession,
    locations: Mapping[str, str],
    root: str,
    run_id: str | None = None,
    *,
    unique_codes: bool = False,
    sep: str = SEPARATOR,
) -> Publication:
    """Build the 13 tables and publish them as CSV, replacing the previous version at ``root``.

    ``locations`` maps each source to a Parquet table, or to CSV files or a URL read with the
    delimiter ``sep``. To resume an interrupted run, pass its ``run_id``. With ``unique_codes``, a
    dimension code with multiple labels fails the run instead of duplicating fact rows.
    """
    build = Build(spark, WAREHOUSE, root, run_id)
    staged = build.stage_locations(select_locations(locations, WAREHOUSE.staging), sep)
    return build.publish(staged, unique_codes=unique_codes)


def build_warehouse_from_landing(
    spark: SparkSession, landing_dir: str, root: str, run_id: str | None = None
) -> LandingBuildResult:
    """Build and publish the warehouse from raw CSV files in the landing zone.

    For each delivery and source, only the latest file with a complete header is loaded. Rejected
    files and skipped records are saved with their reasons in the run's ``intake`` directory. A
    resumed run reuses its original file list and ignores files that have landed since.
    """
    build = Build(spark, WAREHOUSE, root, run_id)
    staged, rejected_files, skipped_records = stage_landing(spark, build, landing_dir)
    return LandingBuildResult(build.publish(staged), rejected_files, skipped_records)


def stage_landing(
    spark: SparkSession, build: Build, landing_dir: str
) -> tuple[Tables, DataFrame, DataFrame]:
    """Stage the landed sources and return the staged tables, rejected files and skipped records."""
    build.claim({"landing": landing_dir})
    intake = TableSet(spark, f"{build.folder}/intake", PARQUET)
    landing = read_landing(spark, landing_dir)

    layouts = ENERGY_SOURCES.values()
    files_df = intake.ensure("files", lambda: validate_headers(landing.files, layouts))
    # Materialize the file list separately so this side of the join is small and has a known size.
    latest_files_df = intake.ensure(
        "chosen", lambda: _get_latest_accepted_files(files_df)
    )
    routed_df = LandingZone(latest_files_df, landing.records).sort_by_source(
        layouts, blank=[GEOMETRY_COLUMN]
    )
    records = PartitionedRecords(
        intake.ensure("records", lambda: routed_df, slice_by=LOADED_INTO_COLUMN)
    )
    staged = build.stage(ENERGY_SOURCES, records.of_source)
    return staged, files_df.filter("NOT accepted"), records.skipped()


def load_typed_tables(
    spark: SparkSession, locations: Mapping[str, str], root: str, database: str
) -> Tables:
    """Create or replace the 13 tables in a SQL database, with the facts partitioned by year.

    Data is written to a new run directory under ``root``, and the catalog is updated only after
    all writes finish. Returns the tables as read from the catalog, after validating each row count
    against the count observed during the write.
    """
    build = Build(spark, WAREHOUSE, root)
    required_locations = select_locations(
        locations, WAREHOUSE.sources_of(WAREHOUSE.table_names)
    )
    staged = build.stage_locations(required_locations)
    expected_counts = {}

    def write_table(
        name: str, df: DataFrame, partition_col: str | None = None
    ) -> DataFrame:
        observation = Observation()
        build.typed.write(
            name, df.observe(observation, count("*").alias("n_rows")), partition_col
        )
        expected_counts[name] = observation.get["n_rows"]
        return build.typed.read(name, df.schema)

    built_tables = run_in_parallel(
        spark,
        WAREHOUSE.dimensions,
        lambda name: write_table(name, WAREHOUSE.dimension(name, staged)),
    )
    inputs = {**staged, **built_tables}
    built_tables |= run_in_parallel(
        spark,
        WAREHOUSE.facts,
        lambda name: write_table(name, WAREHOUSE.fact(name, inputs), YEAR_COLUMN),
    )

    def register_table(name: str) -> DataFrame:
        table = qualified_name(database, name)
        partition_col = YEAR_COLUMN if name in WAREHOUSE.facts else None
        register_external_table(
            spark,
            table,
            build.typed.path(name),
            built_tables[name].schema,
            partition_col,
        )
        return spark.table(table)

    create_database(spark, database, f"{root}/database")
    catalog_tables = run_in_parallel(spark, built_tables, register_table)
    _validate_row_counts(catalog_tables, expected_counts)
    return catalog_tables


def _get_latest_accepted_files(files_df: DataFrame) -> DataFrame:
    keys = ["delivery_id", "source_name"]
    order_by = ["landed_at", "file_id"]
    accepted_df = files_df.filter("accepted").select(
        *keys, *order_by, "names", "accepted"
    )
    return get_latest_per_key(accepted_df, keys, order_by).drop(
        "delivery_id", "landed_at"
    )


def _validate_row_counts(tables: Tables, expected_counts: Mapping[str, int]) -> None:
    mismatched = [
        name
        for name, n_rows in count_rows(tables).collect()
        if n_rows != expected_counts[name]
    ]
    if mismatched:
        raise RowCountError(
            f"loaded and built row counts differ for: {', '.join(mismatched)}"
        )
