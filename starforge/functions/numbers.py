"""Numeric parsing for dirty string columns, and null-aware arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from starforge.functions.quoting import identifier, literal

# Spark's built-in casts are more lenient than these patterns: they parse '2F' and '1d' as doubles.
_INTEGER_PATTERN = r"r'^ *[+-]?[0-9]++ *\z'"
_WHOLE_NUMBER_PATTERN = r"r'^ *[+-]?[0-9]++(?:\.0*+)? *\z'"
_FIXED_POINT_PATTERN = r"r'^ *[+-]?[0-9]++(?:\.[0-9]*+)? *\z'"
_DECIMAL_PATTERN = (
    r"r'^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z'"
)


def is_number(name: str) -> Column:
    """Check for a decimal number: digits with optional sign, point, exponent and outer spaces."""
    return expr(f"{identifier(name)} RLIKE {_DECIMAL_PATTERN}")


def is_integer(name: str) -> Column:
    """Check for a 64-bit integer literal: ``01`` matches, ``10.0`` does not."""
    column = identifier(name)
    return expr(
        f"{column} RLIKE {_INTEGER_PATTERN} AND try_cast({column} AS BIGINT) IS NOT NULL"
    )


def to_number(name: str) -> Column:
    """Parse a string as a double, returning null if it is not a decimal number."""
    column = identifier(name)
    return expr(
        f"CASE WHEN {column} RLIKE {_DECIMAL_PATTERN} THEN {_try_cast_double_sql(column)} END"
    )


def to_truncated_number(name: str, default: int | None = None) -> Column:
    """Parse and truncate toward zero, returning ``default`` on invalid input or 64-bit overflow."""
    column = identifier(name)
    truncated = expr(
        f"CASE WHEN {column} RLIKE {_FIXED_POINT_PATTERN} THEN {_integer_part_sql(column)}"
        f" WHEN {column} RLIKE {_DECIMAL_PATTERN} THEN try_cast({_try_cast_double_sql(column)} AS BIGINT) END"
    )
    return truncated if default is None else coalesce(truncated, lit(default))


def to_whole_number(name: str) -> Column:
    """Parse a whole number that fits in 64 bits (``10.0`` gives 10), otherwise return null."""
    column = identifier(name)
    return expr(
        f"CASE WHEN {column} RLIKE {_WHOLE_NUMBER_PATTERN} THEN {_integer_part_sql(column)}"
        f" WHEN {column} RLIKE {_FIXED_POINT_PATTERN} OR {column} NOT RLIKE {_DECIMAL_PATTERN} THEN NULL"
        f" WHEN {_try_cast_double_sql(column)} % 1 = 0 THEN try_cast({_try_cast_double_sql(column)} AS BIGINT) END"
    )


def to_whole_number_or_fail(name: str) -> Column:
    """Like ``to_whole_number``, but fail the job on a fractional number or 64-bit overflow."""
    column = identifier(name)
    message = f"concat({literal(f'{name} is not a whole number: ')}, {column})"
    error_expr = expr(
        f"CASE WHEN {column} RLIKE {_DECIMAL_PATTERN} THEN raise_error({message}) END"
    )
    return coalesce(to_whole_number(name), error_expr)


def safe_ratio(dividend: str, divisor: str) -> Column:
    """Divide two columns, returning 0 when the divisor is 0, even if the dividend is null."""
    numerator = identifier(dividend)
    denominator = identifier(divisor)
    return expr(
        f"CASE WHEN {denominator} = 0 THEN 0D ELSE {numerator} / {denominator} END"
    )


def sum_non_null(names: Sequence[str]) -> Column:
    """Sum columns row-wise, ignoring nulls. The result is null only if all inputs are null."""
    columns = [identifier(name) for name in names]
    total = " + ".join(f"coalesce({column}, 0)" for column in columns)
    return expr(
        f"CASE WHEN coalesce({', '.join(columns)}) IS NOT NULL THEN {total} END"
    )


def _integer_part_sql(column: str) -> str:
    """Build SQL for the integer part. Casting via double would lose precision on 19-digit values."""
    return f"try_cast(substring_index({column}, '.', 1) AS BIGINT)"


def _try_cast_double_sql(column: str) -> str:
    return f"try_cast({column} AS DOUBLE)"
