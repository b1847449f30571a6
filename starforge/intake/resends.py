"""Change detection for re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starforge.operators.joins import left_join
from starforge.operators.numbering import with_sequential_ids
from starforge.sinks.scratch import materialize
from starforge.sources.landing import LandingZone
from starforge.sources.layouts import SourceSchema

_COUNT_COLUMNS = ["n_same", "n_added", "n_removed"]


def compare_resent_files(
    landing: LandingZone, source_schema: SourceSchema
) -> DataFrame:
    """Diff each accepted file of a source against the previous file in the same delivery.

    Typed rows are compared as multisets, so differences in record order, column order, quoting and
    null markers are ignored. Files that were sent only once are not parsed.
    """
    pairs_df = materialize(
        _pair_with_previous_file(landing.accepted_files(source_schema)), "resends"
    )
    file_versions_df = pairs_df.selectExpr(
        "file_id AS pair",
        "source_name",
        "stack(2, true, file_id, header_text, false, previous_file_id, previous_header_text)"
        " AS (is_newer, file_id, header_text)",
    )
    records_df = LandingZone(file_versions_df, landing.records).scan(
        source_schema, keep=["pair", "is_newer"]
    )
    row_counts_df = records_df.groupBy("pair", *source_schema.possible_columns).agg(
        expr("count_if(is_newer) AS newer"), expr("count_if(NOT is_newer) AS older")
    )
    diff_df = row_counts_df.groupBy(col("pair").alias("file_id")).agg(
        expr("sum(least(newer, older)) AS n_same"),
        expr("sum(greatest(newer - older, 0)) AS n_added"),
        expr("sum(greatest(older - newer, 0)) AS n_removed"),
    )
    pair_ids_df = pairs_df.select("file_id", "delivery_id", "previous_file_id")
    return left_join(pair_ids_df, diff_df, ["file_id"]).fillna(0, _COUNT_COLUMNS)


def _pair_with_previous_file(files_df: DataFrame) -> DataFrame:
    """Inner join each file to the id and header of the previous file in its delivery.

    Uses a self-join on a global sequence number. A window partitioned by delivery would cause
    skew by sending all files of a very large delivery to one task.
    """
    sort_columns = ["delivery_id", "landed_at", "file_id"]
    numbered_df = with_sequential_ids(
        files_df.select(*sort_columns, "source_name", "header_text"),
        sort_columns,
        "place",
    )
    previous_df = numbered_df.selectExpr(
        "delivery_id",
        "place + 1 AS place",
        "file_id AS previous_file_id",
        "header_text AS previous_header_text",
    )
    return numbered_df.join(previous_df, ["delivery_id", "place"])
