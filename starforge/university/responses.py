"""Fetch, validate and flatten responses from the university directory API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, isnull, when

from starforge.frames import create_literal_df
from starforge.functions.dates import utc_now
from starforge.functions.lists import join_entries
from starforge.functions.quoting import identifier
from starforge.operators.columns import fill_nulls, rename_columns
from starforge.sinks.scratch import materialize
from starforge.sources.json_arrays import explode_elements, with_parsed_elements
from starforge.sources.urls import fetch_documents
from starforge.university.layouts import (
    COLUMN_OF_FIELD,
    LIST_COLUMNS,
    MAX_LENGTHS,
    RECORD,
    TEXT_COLUMNS,
)


def fetch_responses(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Fetch each URL, assigning response ids from 1 in input order."""
    requests_df = create_literal_df(
        spark, enumerate(urls, start=1), response_id="bigint", url="string"
    )
    responses_df = requests_df.join(
        fetch_documents(requests_df, "response_id"), "response_id"
    )
    return responses_df.select(
        "response_id", "url", utc_now().alias("fetched_at"), "body"
    )


def parse_records(documents_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse each ``body`` that is a JSON array of objects into records, keeping lists as arrays."""
    return _to_table_rows(with_parsed_elements(documents_df, RECORD), keep)


def flatten(records_df: DataFrame) -> DataFrame:
    """Flatten records to strings, joining arrays with ``, `` and filling nulls with empty strings."""
    filled_df = fill_nulls(records_df, dict.fromkeys(TEXT_COLUMNS, ""))
    return filled_df.withColumns({name: join_entries(name) for name in LIST_COLUMNS})


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add the parsed ``elements``, ``n_records``, ``n_too_long`` and a ``status`` to responses.

    Only responses with status ``ok`` can be loaded. The other statuses are ``no_body``,
    ``malformed`` and ``too_long`` (a value exceeds its column's maximum length).
    """
    too_long_sql = " OR ".join(
        f"length(record.{identifier(name)}) > {limit}"
        for name, limit in MAX_LENGTHS.items()
    )
    with_counts_df = with_parsed_elements(responses_df, RECORD).withColumns(
        {
            "n_records": expr("bigint(array_size(elements))"),
            "n_too_long": expr(
                f"bigint(array_size(filter(elements, record -> {too_long_sql})))"
            ),
        }
    )
    status = (
        when(isnull("body"), "no_body")
        .when(isnull("n_records"), "malformed")
        .when(col("n_too_long") > 0, "too_long")
        .otherwise("ok")
    )
    return with_counts_df.withColumn("status", status)


def validate_and_persist_responses(responses_df: DataFrame) -> DataFrame:
    """Run ``validate_responses`` and materialize the result so the JSON is parsed only once.

    The raw ``body`` is retained only for rejected responses.
    """
    rejected_body = expr("IF(status = 'ok', NULL, body)")
    return materialize(
        validate_responses(responses_df).withColumn("body", rejected_body), "checked"
    )


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their bodies and rejection status."""
    return validated_df.filter("status <> 'ok'").drop("elements")


def get_loadable_rows(validated_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return table rows, without ids, for the responses that passed validation.

    The table stores each list as a single-element array containing the joined entries.
    """
    flat_df = flatten(_to_table_rows(validated_df.filter("status = 'ok'"), keep))
    return flat_df.withColumns({name: array(name) for name in LIST_COLUMNS})


def _to_table_rows(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return rename_columns(explode_elements(parsed_df, keep), COLUMN_OF_FIELD)
