"""Load API responses into the university table by appending or upserting on the institution key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starforge.operators.joins import left_join, anti_join
from starforge.operators.merge import (
    INSERTED,
    KEPT,
    OUTCOME_COLUMN,
    UPDATED,
    get_latest_per_key,
)
from starforge.operators.numbering import (
    get_next_id,
    number_sorted_partitions,
    with_sequential_ids,
    range_partition_and_sort,
)
from starforge.sinks.database import DatabaseTable
from starforge.sinks.scratch import materialize
from starforge.sinks.versioned import VersionedTable
from starforge.university.layouts import (
    COLUMN_OF_FIELD,
    DATA_COLUMNS,
    MAX_LENGTHS,
    UNIVERSITIES,
)
from starforge.university.responses import (
    validate_responses,
    get_loadable_rows,
    get_rejected_responses,
    validate_and_persist_responses,
)

FIRST_ID = 1
INSTITUTION_KEY = ("country", "name")

_FETCH_ORDER = ("fetched_at", "response_id", "element_no")


def create_database_target(
    spark: SparkSession,
    url: str,
    table_name: str,
    options: Mapping[str, str] | None = None,
) -> DatabaseTable:
    """Return a JDBC target for the university table, configured with its VARCHAR lengths."""
    column_types = ", ".join(
        f"{COLUMN_OF_FIELD.get(field, field)} VARCHAR({limit})"
        for field, limit in MAX_LENGTHS.items()
    )
    options = {"createTableColumnTypes": column_types, **(options or {})}
    return DatabaseTable(spark, url, table_name, options, partition_column="id")


def assign_record_ids(validated_df: DataFrame, first_id: int) -> DataFrame:
    """Return the loadable records with sequential ids, ordered by response id and array position."""
    parsed_df = validated_df.select("response_id", "status", "elements")
    sorted_df = range_partition_and_sort(parsed_df, ["response_id"])
    records_df = get_loadable_rows(sorted_df, ["response_id"])
    return number_sorted_partitions(records_df, "id", first_id).select(
        "id", *records_df.columns
    )


def append_responses(
    responses_df: DataFrame, target: VersionedTable | DatabaseTable
) -> DataFrame:
    """Append the responses' records to the target, creating it if it does not exist.

    Ids continue from the current maximum. Each response is loaded in full or not at all. Records
    are not deduplicated, so one that appears twice is loaded twice. Returns the rejected responses.
    """
    target.create_if_absent(UNIVERSITIES.schema)
    validated_df = validate_and_persist_responses(responses_df)
    records_df = assign_record_ids(
        validated_df, get_next_id(target.read(), "id", FIRST_ID)
    )
    target.append(records_df.select(*UNIVERSITIES.columns))
    return get_rejected_responses(validated_df)


def upsert_responses(responses_df: DataFrame, target: VersionedTable) -> DataFrame:
    """Update existing institutions and insert new ones. The operation is idempotent.

    Institutions are keyed by country and name, and the most recently fetched record for each key is
    used. Existing rows keep their ids. Returns the full table with each row's ``outcome``, which is
    not persisted.
    """
    target.create_if_absent(UNIVERSITIES.schema)
    existing_df = target.read(UNIVERSITIES.schema)
    incoming_df = get_loadable_rows(
        validate_responses(responses_df), ["fetched_at", "response_id"]
    )
    latest_df = get_latest_per_key(
        incoming_df.filter("name <> ''"), INSTITUTION_KEY, _FETCH_ORDER
    )
    updates_df = materialize(latest_df.select(*DATA_COLUMNS), "winners")

    unmatched_df = anti_join(
        updates_df, existing_df.select(*INSTITUTION_KEY).distinct(), INSTITUTION_KEY
    )
    with_ids_df = with_sequential_ids(
        unmatched_df, INSTITUTION_KEY, "id", get_next_id(existing_df, "id", FIRST_ID)
    )
    inserted_df = with_ids_df.withColumn(OUTCOME_COLUMN, lit(INSERTED))
    merged_df = _apply_updates(existing_df, updates_df).unionByName(inserted_df)
    target.replace(merged_df.drop(OUTCOME_COLUMN))
    changed_df = merged_df.filter(col(OUTCOME_COLUMN) != KEPT).select(
        "id", OUTCOME_COLUMN
    )
    return left_join(target.read(), changed_df, ["id"]).fillna({OUTCOME_COLUMN: KEPT})


def _apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply each institution's latest values to the existing rows, and flag the changed rows."""
    attributes = struct(*[name for name in DATA_COLUMNS if name not in INSTITUTION_KEY])
    joined_df = left_join(
        existing_df,
        updates_df.select(*INSTITUTION_KEY, attributes.alias("newest")),
        INSTITUTION_KEY,
    )
    current = coalesce("newest", attributes)
    outcome = when(current.eqNullSafe(attributes), KEPT).otherwise(UPDATED)
    merged_df = joined_df.select(
        "id", *INSTITUTION_KEY, current.alias("current"), outcome.alias(OUTCOME_COLUMN)
    )
    return merged_df.select("*", "current.*").select(
        *UNIVERSITIES.columns, OUTCOME_COLUMN
    )
