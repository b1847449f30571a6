"""Serialize and parse string arrays for flat files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat, expr, lit, transform

from starforge.functions.quoting import identifier


def join_entries(name: str) -> Column:
    """Join non-null elements with ``, ``. A null or empty array gives an empty string."""
    return expr(f"concat_ws(', ', {identifier(name)})")


def split_entries(name: str) -> Column:
    """Split array elements on commas into distinct, trimmed, lowercase, non-empty values."""
    tokens = f"split(concat_ws(',', {identifier(name)}), ',')"
    normalized = f"transform({tokens}, piece -> lower(trim(piece)))"
    return expr(f"array_distinct(array_remove({normalized}, ''))")


def list_as_text(name: str) -> Column:
    """Format an array as ``['a', None]`` without escaping. A null array gives null."""
    quote = lit("'")
    entries = transform(
        identifier(name),
        lambda entry: coalesce(concat(quote, entry, quote), lit("None")),
    )
    return concat(lit("["), array_join(entries, ", "), lit("]"))
