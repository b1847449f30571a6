"""Formatting, mapping and normalization of codes and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starforge.functions.quoting import identifier


def zero_pad(name: str, width: int) -> Column:
    """Cast to string and left-pad with zeros after any sign. Longer values are never truncated."""
    text = f"CAST({identifier(name)} AS STRING)"
    zeros = f"repeat('0', greatest({width} - length({text}), 0))"
    return expr(
        f"CASE WHEN left({text}, 1) IN ('+', '-')"
        f" THEN concat(left({text}, 1), {zeros}, substring({text}, 2))"
        f" ELSE concat({zeros}, {text}) END"
    )


def map_codes(name: str, codes: Mapping[str, int], default: int) -> Column:
    """Map labels to codes by exact match, using ``default`` for unmatched and null labels."""
    label_col = col(identifier(name))
    cases = [when(label_col == label, code) for label, code in codes.items()]
    return coalesce(*cases, lit(default)).cast("bigint")


def fold_spelling(name: str) -> Column:
    """Lowercase and trim a string and collapse repeated spaces. Accents are preserved."""
    return expr(f"regexp_replace(trim(lower({identifier(name)})), ' +', ' ')")
