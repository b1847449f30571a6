"""CSV parsing rules shared by all ingested text.

A field that starts with a double quote extends to the closing quote, with ``""`` as an escaped
quote. Other quotes and backslashes are literal. A line break outside quotes terminates a record.

``from_csv`` is not suitable here: it needs the field count in advance, and cannot distinguish an
empty trailing field from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from starforge.functions.quoting import identifier, literal, to_sql_literals

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Field values treated as null. They must match the entire field, quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers prevent a stack overflow when matching very long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def split_fields(name: str, sep: str = SEPARATOR) -> Column:
    """Split a record into unquoted fields. A field with text after its closing quote is kept as is."""
    return expr(_split(identifier(name), sep))


def header_names(name: str, sep: str = SEPARATOR) -> Column:
    """Parse a header into column names, stripping quotes, the BOM and surrounding spaces."""
    bom = literal(BYTE_ORDER_MARK)
    fields = _split(f"trim(LEADING {bom} FROM {identifier(name)})", sep)
    return expr(f"transform({fields}, name -> trim(trim(LEADING {bom} FROM name)))")


def ends_inside_quotes(name: str, sep: str, *, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    line = col(identifier(name))
    escaped_sep = _escape_separator(sep)
    rest_of_field = f"[^{escaped_sep}]*+{escaped_sep}"
    unclosed_quote = f'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){rest_of_field})*+"{_QUOTED_CONTENT_PATTERN}'
    pattern = (
        f'{_QUOTED_CONTENT_PATTERN}(?:"{rest_of_field}{unclosed_quote})?'
        if starts_inside
        else unclosed_quote
    )
    return when(line.contains('"'), line.rlike(rf"^{pattern}\z")).otherwise(
        starts_inside
    )


def null_if_missing(name: str) -> Column:
    """Replace values in ``NULL_MARKERS`` with null, leaving other values unchanged."""
    column = identifier(name)
    length_check = f"octet_length({column}) <= {max(map(len, NULL_MARKERS))}"
    return expr(
        f"IF({length_check} AND {column} IN ({to_sql_literals(NULL_MARKERS)}), NULL, {column})"
    )


def _split(record: str, sep: str) -> str:
    escaped_sep = _escape_separator(sep)
    field_pattern = literal(
        f'((?:"{_QUOTED_CONTENT_PATTERN}")?[^{escaped_sep}]*+){escaped_sep}'
    )
    raw_fields = (
        f"regexp_extract_all(concat({record}, {literal(sep)}), {field_pattern}, 1)"
    )
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    field_value = f"""IF(field LIKE '"%"', {unquoted}, field)"""
    return (
        f"""CASE WHEN contains({record}, '"') THEN transform({raw_fields}, field -> {field_value})"""
        f" ELSE split({record}, {literal(escaped_sep)}) END"
    )


def _escape_separator(sep: str) -> str:
    if len(sep) != 1 or sep in '"\r\n':
        raise ValueError(f"{sep!r} cannot separate fields")
    return sep if sep.isalnum() else f"\\{sep}"
