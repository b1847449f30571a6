"""Read and parse JSON documents that each contain a single array of objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from starforge.operators.columns import with_column_evaluated_once
from starforge.sources.layouts import SourceSchema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a folder or glob as ``path`` and ``body``. See also ``fetch_documents``."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr("path", "CAST(content AS STRING) AS body")


def with_parsed_elements(
    documents_df: DataFrame, source_schema: SourceSchema
) -> DataFrame:
    """Parse ``body`` into ``elements``, which is null unless the body is a JSON array of objects.

    ``from_json`` accepts a single object as an array and ignores anything after the first value.
    To reject both cases, the body is wrapped as the first entry of a two-element array. The second
    entry is a sentinel holding the body's SHA-256 digest, which the body itself cannot forge.
    """
    digest_sql = "sha2(body, 256)"
    wrapped_json = concat(
        lit("["), "body", lit(',[{"_seal":"'), expr(digest_sql), lit('"}]]')
    )
    schema = f"array<array<struct<{source_schema.ddl}, _seal string>>>"
    parsed_df = with_column_evaluated_once(
        documents_df, "_parsed", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    is_valid = expr(
        f"""size(_parsed) = 2 AND get(get(_parsed, 1), 0)._seal = {digest_sql}
            AND forall(get(_parsed, 0), element -> element IS NOT NULL)"""
    )
    payload = transform(get("_parsed", 0), lambda element: element.dropFields("_seal"))
    elements = when(is_valid, payload)
    return parsed_df.withColumn("elements", elements).drop("_parsed")


def explode_elements(documents_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per element with the ``keep`` columns, 1-based ``element_no`` and fields."""
    exploded_df = documents_df.select(
        *keep, posexplode("elements").alias("position", "element")
    )
    return exploded_df.select(*keep, expr("position + 1L AS element_no"), "element.*")
