"""Read a source from a URL, CSV path or Parquet table, depending on its location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.frames import create_literal_df
from starforge.functions.delimited import SEPARATOR
from starforge.parallel import run_in_parallel
from starforge.sources.csv_files import land_csv_files
from starforge.sources.landing import LANDED_FILES, LANDED_RECORDS, LandingZone
from starforge.sources.layouts import SourceSchema
from starforge.sources.urls import fetch_csv_files

_URL_SCHEMES = ("http://", "https://", "ftp://")
_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")


def read_source(
    spark: SparkSession,
    location: str,
    source_schema: SourceSchema,
    sep: str = SEPARATOR,
) -> DataFrame:
    """Read a source into its declared schema, as CSV if ``is_csv_location`` and Parquet otherwise.

    Raises if a declared column is missing.
    """
    if is_csv_location(location):
        landing_zone = ingest_csv(spark, location, source_schema.name, sep)
        return landing_zone.require_accepted(source_schema).scan(source_schema, keep=())
    return source_schema.conform(spark.read.parquet(location))


def is_csv_location(location: str) -> bool:
    """Return whether the location is a URL, or a file, folder or glob with a CSV extension."""
    return location.startswith(_URL_SCHEMES) or location.rstrip("/").endswith(
        _CSV_EXTENSIONS
    )


def ingest_csv(
    spark: SparkSession, location: str, source_name: str, sep: str = SEPARATOR
) -> LandingZone:
    """Ingest CSV text from a URL, file, folder or glob into a landing zone for a single source.

    Raises if a file ends inside a quoted field.
    """
    if location.startswith(_URL_SCHEMES):
        request_df = create_literal_df(
            spark,
            [(1, source_name, location)],
            file_id="bigint",
            source_name="string",
            url="string",
        )
        return fetch_csv_files(request_df, sep)
    return land_csv_files(spark, {source_name: [location]}, sep).require_closed()


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, source_schema: SourceSchema
) -> DataFrame:
    """Read a table from ``data_dir`` into its declared schema."""
    return read_source(
        spark, table_location(data_dir, source_schema.name), source_schema
    )


def read_tables(
    spark: SparkSession, data_dir: str, *source_schemas: SourceSchema
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, listing files and validating schemas in parallel."""
    schemas_by_name = {schema.name: schema for schema in source_schemas}
    tables = run_in_parallel(
        spark,
        schemas_by_name,
        lambda name: read_table(spark, data_dir, schemas_by_name[name]),
    )
    return list(tables.values())


def read_landing(spark: SparkSession, data_dir: str) -> LandingZone:
    """Read the landed files and records tables from ``data_dir``."""
    return LandingZone(*read_tables(spark, data_dir, LANDED_FILES, LANDED_RECORDS))
