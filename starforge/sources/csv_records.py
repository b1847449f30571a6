"""Reassemble CSV records from lines that were read in parallel.

All CSV files use this code path, regardless of size or origin. Each file is read once, and only
lines that belong to multiline records are shuffled.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lag,
    last,
    lit,
    max_by,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from starforge.functions.delimited import ends_inside_quotes
from starforge.operators.joins import left_join, inner_join
from starforge.sinks.formats import COMPRESSED_PARQUET
from starforge.sinks.scratch import materialize, new_scratch_path
from starforge.sources import quote_states
from starforge.sources.landing import LandingZone

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(quote_states)


def land_lines(files_df: DataFrame, lines_df: DataFrame, sep: str) -> LandingZone:
    """Build a landing zone from raw lines, adding ``header_text`` and ``unclosed`` to the files.

    ``lines_df`` holds each LF-delimited line's ``text``, its ``file_id`` and the offset of its
    ``block``. All lines of a block must be in order and in the same partition.

    A file is unclosed if it ends inside a quoted field. Everything after the unmatched quote would
    parse as one record, so the file gets no header or records; see ``LandingZone.require_closed``.
    """
    lines_df = COMPRESSED_PARQUET.save(
        _with_quote_transitions(lines_df, sep),
        new_scratch_path(lines_df.sparkSession, "lines"),
    )
    blocks_df = materialize(_compute_block_states(lines_df), "blocks")
    valid_blocks_df = blocks_df.filter("NOT unclosed")

    # The full text column is only needed when a header extends past its file's first block.
    header_start_df = lines_df.filter("first_text IS NOT NULL").withColumn(
        "text", col("first_text")
    )
    continuation_df = _assign_record_numbers(
        lines_df.filter("block > 0"),
        valid_blocks_df.filter("block > 0 AND n_earlier = 0"),
    )
    headers_df = _merge_multiline_records(
        _assign_record_numbers(header_start_df, valid_blocks_df)
        .union(continuation_df)
        .filter("record_no = 0")
    )
    file_status_df = headers_df.selectExpr(
        "file_id", "record_text AS header_text", "false AS unclosed"
    ).union(
        blocks_df.filter("unclosed AND block = 0").selectExpr("file_id", "''", "true")
    )
    files_with_headers_df = left_join(files_df, file_status_df, ["file_id"]).fillna(
        {"header_text": "", "unclosed": False}
    )

    data_lines_df = _assign_record_numbers(lines_df, valid_blocks_df).filter(
        "record_no > 0"
    )
    single_line_df = data_lines_df.filter("NOT is_part").select(
        "file_id", "record_no", _to_record_text(col("line.text"))
    )
    records_df = single_line_df.union(
        _merge_multiline_records(data_lines_df.filter("is_part"))
    )
    return LandingZone(materialize(files_with_headers_df, "files"), records_df, sep)


def _with_quote_transitions(lines_df: DataFrame, sep: str) -> DataFrame:
    """Restore line endings, split on bare CRs and add quote state transitions as ``courses``."""
    terminated_text = concat("text", lit("\n"))
    has_bare_cr = col("text").contains("\r") & replace(
        terminated_text, lit("\r\n")
    ).contains("\r")
    split_lines = when(has_bare_cr, split(terminated_text, r"(?<=\r)(?!\n)")).otherwise(
        array(terminated_text)
    )
    lines_df = lines_df.select("file_id", "block", explode(split_lines).alias("text"))

    transitions_udf = arrow_udf(
        quote_states.follow_quotes, quote_states.BLOCK_TRANSITIONS_TYPE
    ).asNondeterministic()
    end_states = [
        ends_inside_quotes("text", sep, starts_inside=in_quotes)
        for in_quotes in (False, True)
    ]
    transitions_df = lines_df.withColumn(
        "courses", transitions_udf(xxhash64("file_id", "block"), *end_states)
    )
    first_text = expr("IF(block = 0 AND courses.if_outside.n_ended = 0, text, NULL)")
    return transitions_df.withColumn("first_text", first_text)


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``inside``) and record offset (``n_earlier``)."""
    block_summary_df = (
        lines_df.select("file_id", "block", "courses.*")
        .groupBy("file_id", "block")
        .agg(
            max_by("if_outside.ends_inside", "line_no").alias("opens"),
            max_by("if_inside.ends_inside", "line_no").alias("stays_open"),
            count_if(~col("if_outside.ends_inside")).alias("n_if_outside"),
            count_if(~col("if_inside.ends_inside")).alias("n_if_inside"),
        )
    )
    running_window = Window.partitionBy("file_id").orderBy("block")

    # A block either resets the quote state to a fixed value, or preserves or toggles it.
    n_toggles = expr("count_if(opens AND NOT stays_open)").over(running_window)
    reset_state = last(
        expr("IF(opens = stays_open, opens <> flipped, NULL)"), True
    ).over(running_window)
    states_df = (
        block_summary_df.withColumn("flipped", n_toggles % 2 == 1)
        .withColumn("ends", coalesce(reset_state, lit(False)) != col("flipped"))
        .withColumn("inside", lag("ends", 1, False).over(running_window))
    )

    n_records = expr("IF(inside, n_if_inside, n_if_outside)")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return states_df.select(
        "file_id",
        "block",
        "inside",
        (F.sum(n_records).over(running_window) - n_records).alias("n_earlier"),
        last("ends").over(file_window).alias("unclosed"),
    )


def _assign_record_numbers(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Assign each ``line`` a ``record_no``, flagging lines of multiline records as ``is_part``."""
    transition = expr("IF(inside, courses.if_inside, courses.if_outside)")
    return inner_join(lines_df, blocks_df, ["file_id", "block"]).select(
        "file_id",
        (col("n_earlier") + transition["n_ended"]).alias("record_no"),
        (transition["starts_inside"] | transition["ends_inside"]).alias("is_part"),
        struct("block", "courses.line_no", "text").alias("line"),
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list("line"))["text"]
    return lines_df.groupBy("file_id", "record_no").agg(
        _to_record_text(array_join(sorted_lines, ""))
    )


def _to_record_text(text: Column) -> Column:
    return rtrim(text, lit("\r\n")).alias("record_text")
