"""Helpers for creating and unioning ``DataFrame``s."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from starforge.functions.quoting import identifier


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], /, **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    fields = ", ".join(
        f"{identifier(name)}: {dtype}" for name, dtype in column_types.items()
    )
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    parsed_rows = from_json(lit(rows_json), f"array<struct<{fields}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed_rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any join or union."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).filter("false")
