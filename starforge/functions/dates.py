"""Strict date parsing and calendar month arithmetic."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    format_string,
    lit,
    month,
    struct,
    try_to_date,
    when,
    year,
)

from starforge.functions.quoting import identifier, literal

_MONTH_OR_DAY_PATTERN = r"r'^[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\z'"

# Regex for each supported date format token.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MMMM": "[A-Z][a-z]+",
    "MMM": "[A-Z][a-z]{2}",
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d", "H"], "[0-9]{1,2}"),
}


def to_date(name: str) -> Column:
    """Parse ``yyyy-MM-dd``, or ``yyyy-MM`` as the first of the month; otherwise return null."""
    quoted_name = identifier(name)
    return expr(
        f"CASE WHEN {quoted_name} RLIKE {_MONTH_OR_DAY_PATTERN} THEN try_cast({quoted_name} AS DATE) END"
    )


def to_date_or_fail(name: str) -> Column:
    """Like ``to_date``, but fail the job on unparseable values. Nulls are preserved."""
    return coalesce(to_date(name), _raise_parse_error(name))


def parse_first_matching_format(name: str, formats: Sequence[str]) -> Column:
    """Parse with the first format that yields a valid date.

    Returns a struct of the format's zero-based index, ``form_no``, and the ``parsed_date``.

    Formats are Spark datetime patterns, such as ``dd MMM yyyy``, and must match the whole string.
    Month names are English, a missing day defaults to 1, and parsing is time zone independent. A
    value that matches no format fails the job. Nulls are preserved.
    """
    raw_col = col(identifier(name))

    def try_parse(index: int, fmt: str) -> Column:
        date = try_to_date(raw_col, fmt)
        result = struct(
            lit(index).cast("bigint").alias("form_no"), date.alias("parsed_date")
        )
        return when(raw_col.rlike(_format_to_regex(fmt)) & date.isNotNull(), result)

    return coalesce(
        *[try_parse(index, fmt) for index, fmt in enumerate(formats)],
        _raise_parse_error(name),
    )


def year_of(date: Column) -> Column:
    """Return the calendar year as a bigint, matching the ``annee`` columns."""
    return year(date).cast("bigint")


def to_month_index(date: Column) -> Column:
    """Return months since January of year 0, so consecutive months differ by 1 across years."""
    return year_of(date) * 12 + month(date) - 1


def format_month_index(month_index: Column) -> Column:
    """Format a ``to_month_index`` value as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal that is stable across retries."""
    return lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def _raise_parse_error(name: str) -> Column:
    quoted_name = identifier(name)
    message = f"concat({literal(f'{name} is not a readable date: ')}, {quoted_name})"
    return expr(f"CASE WHEN {quoted_name} IS NOT NULL THEN raise_error({message}) END")


def _format_to_regex(fmt: str) -> str:
    """Convert a date format to a regex. A regex check is far cheaper than a failed parse."""

    def token_to_regex(match: re.Match) -> str:
        if match[0].isalpha() and match[0] not in _FORMAT_TOKEN_PATTERNS:
            raise ValueError(
                f"{match[0]} in {fmt} is not one of: {', '.join(_FORMAT_TOKEN_PATTERNS)}"
            )
        return _FORMAT_TOKEN_PATTERNS.get(match[0]) or re.escape(match[0].strip("'"))

    return "^" + re.sub(r"([A-Za-z])\1*|'[^']*'|.", token_to_regex, fmt) + r"\z"
