"""Register Parquet folders as external catalog tables that analysts can query with SQL."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starforge.errors import ConflictingWriteError
from starforge.functions.quoting import identifier, literal
from starforge.sinks.folders import Folder

# Placeholder for a null value in a partition folder name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} {_resolve_location(spark, path)}"
    )


def qualified_name(database: str, name: str) -> str:
    """Return the database-qualified SQL identifier of a table."""
    return f"{identifier(database)}.{identifier(name)}"


def register_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
) -> None:
    """Create or replace the external table ``table``, as named by ``qualified_name``.

    The files are fully written before the table is repointed, and those of earlier loads are kept.
    The table stays available to readers unless a schema change requires it to be recreated.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ConflictingWriteError(
                f"{table} is not external; replacing it would lose data"
            )
        if _schema_matches(spark, table, schema, partition_by):
            _set_table_location(spark, table, path, partition_by)
            return
        spark.sql(f"DROP TABLE {table}")
    partition_clause = (
        f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet"
        f" {partition_clause} {_resolve_location(spark, path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(table)


def _schema_matches(
    spark: SparkSession, table: str, schema: StructType, partition_by: str | None
) -> bool:
    columns = spark.catalog.listColumns(table)
    expected = {
        (field.name, field.dataType.simpleString(), field.name == partition_by)
        for field in schema
    }
    return {
        (column.name, column.dataType, column.isPartition) for column in columns
    } == expected


def _set_table_location(
    spark: SparkSession, table: str, path: str, partition_by: str | None
) -> None:
    spark.sql(f"ALTER TABLE {table} SET {_resolve_location(spark, path)}")
    if partition_by:
        # Each partition has its own location. REPAIR drops those whose new location is missing.
        for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
            value = unquote(partition.partition("=")[2])
            spec = f"{identifier(partition_by)} = {'NULL' if value == _HIVE_DEFAULT_PARTITION else literal(value)}"
            location = _resolve_location(spark, f"{path}/{partition}")
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET {location}")
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def _resolve_location(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with a fully qualified URI.

    The catalog would resolve a relative path against its own warehouse directory.
    """
    return f"LOCATION {literal(Folder(spark, path).uri)}"
