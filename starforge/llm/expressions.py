"""Column expression helpers for text operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Prepended to each segment before decoding, so the decoder does not strip a BOM in the text itself.
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan, such as a running sum or max, over non-negative integers.

    Each step doubles the range that an element covers. This avoids the quadratic cost of appending
    to an array one element at a time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0))),
        )

    def build_steps(bound: Column) -> Column:
        return sequence(lit(0), log2(size(bound) + 1).cast("int"))

    return bind_once(
        values, lambda bound: aggregate(build_steps(bound), bound, scan_step)
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping regex matches as ``start``, ``end`` and ``value`` structs.

    Positions are zero-based code point offsets, and ``end`` is exclusive.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            matches,
            prefix_scan(end_deltas, lambda left, right: left + right),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans, which must be sorted by ``start``, with ``marker``, merging any overlaps."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        def replace_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            marked_segment = concat(slice_text(prev_end, span["start"]), lit(marker))
            return when(span["start"] >= prev_end, marked_segment)

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, replace_span), ""), tail)

    # UTF-32 is fixed-width, so it allows random access without scanning from the start of the text.
    replaced = bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: rebuild_text(utf32, max_ends),
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
