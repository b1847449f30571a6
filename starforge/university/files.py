"""CSV and JSON exports of the university directory."""

from __future__ import annotations

from collections.abc import Iterable
from posixpath import basename, dirname, join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from starforge.functions.lists import list_as_text
from starforge.operators.columns import rename_columns, require_columns
from starforge.sinks.formats import CSV, JSON_LINES
from starforge.sinks.publication import Publication
from starforge.university.layouts import (
    COLUMN_OF_FIELD,
    DATA_COLUMNS,
    LIST_COLUMNS,
    RECORD,
)
from starforge.university.responses import flatten, parse_records

EXPORT_TABLE = "universities"


def export_directory(universities_df: DataFrame, destination: str) -> Publication:
    """Publish the table as CSV without ids, replacing any previous export at the destination.

    The destination is a directory of part files that any CSV reader can load. Sibling paths are not
    modified, and a failed export leaves the previous one intact. Export versions are stored in a
    hidden directory next to the destination.
    """
    data_df = universities_df.select(*DATA_COLUMNS)
    flat_df = data_df.withColumns({name: list_as_text(name) for name in LIST_COLUMNS})
    return _get_export_publication(universities_df.sparkSession, destination).publish(
        {EXPORT_TABLE: flat_df}
    )


def read_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the published export, returning empty fields as empty strings."""
    return CSV.read(spark, destination, _build_string_schema(DATA_COLUMNS)).fillna("")


def responses_to_csv(responses_df: DataFrame, csv_path: str) -> None:
    """Write the records of all well-formed responses as CSV, using the API's field names."""
    column_to_field = {column: field for field, column in COLUMN_OF_FIELD.items()}
    flat_df = flatten(parse_records(responses_df, keep=[])).select(*DATA_COLUMNS)
    CSV.write(rename_columns(flat_df, column_to_field), csv_path)


def csv_to_json(spark: SparkSession, csv_path: str, json_path: str) -> None:
    """Convert a CSV in the ``responses_to_csv`` format to JSON objects with all six keys.

    Columns are matched by header name and read as strings.
    """
    csv_df = CSV.read(spark, csv_path)
    require_columns(csv_df, RECORD.columns)
    JSON_LINES.write(csv_df.select(*RECORD.columns).fillna(""), json_path)


def read_json(spark: SparkSession, json_path: str) -> DataFrame:
    """Read the output of ``csv_to_json``, renaming its fields to the table's column names."""
    json_df = JSON_LINES.read(spark, json_path, _build_string_schema(RECORD.columns))
    return rename_columns(json_df, COLUMN_OF_FIELD)


def _get_export_publication(spark: SparkSession, destination: str) -> Publication:
    destination = destination.rstrip("/")
    versions_dir = join(dirname(destination), f"_{basename(destination)}.editions")
    return Publication(spark, versions_dir, {EXPORT_TABLE: destination})


def _build_string_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
