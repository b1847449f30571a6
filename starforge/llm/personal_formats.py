"""PII formats for identifiers and dates: how each one is matched, parsed and formatted.

A value is parsed into fields, each an integer within a range. Any combination of integers within
those ranges can be formatted as another valid value of the same format.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    char,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from starforge.llm.expressions import bind_once


@dataclass(frozen=True)
class PiiFormat:
    """A single text format for one kind of PII.

    ``fields`` parses a match of ``pattern`` into fields, or returns null if the value is invalid.
    ``write`` formats a replacement from the match and an array with a new value for each field.
    """

    kind: str
    pattern: str
    fields: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def get_pii_formats(day_first: bool = False) -> tuple[PiiFormat, ...]:
    """Return all formats in priority order. The first format that accepts a match is used.

    ``day_first`` controls how an ambiguous date such as 01/07/2021 is parsed.
    """
    step = -1 if day_first else 1
    padded = ["MM/dd/yyyy", "dd/MM/yyyy"][::step]
    unpadded = ["M/d/yyyy", "d/M/yyyy"][::step]
    month_pattern = f"(?:{'|'.join(_MONTHS)})"
    return (
        PiiFormat("email", _EMAIL_PATTERN, _parse_email, _format_email),
        PiiFormat("iban", _IBAN_PATTERN, _parse_iban, _format_iban),
        PiiFormat("card", _CARD_PATTERN, _parse_card, _format_card),
        PiiFormat("ssn", _SSN_PATTERN, _parse_ssn, _format_ssn),
        PiiFormat(
            "ipv4",
            _IPV4_PATTERN,
            _parse_ipv4,
            lambda _, octets: array_join(octets, "."),
        ),
        PiiFormat(
            "phone",
            _NORTH_AMERICAN_PHONE_PATTERN,
            _parse_north_american_phone,
            _format_phone,
        ),
        PiiFormat(
            "phone",
            _INTERNATIONAL_PHONE_PATTERN,
            _parse_international_phone,
            _format_phone,
        ),
        _make_date_format("[0-9]{4}-[0-9]{2}-[0-9]{2}", "yyyy-MM-dd"),
        _make_date_format("[0-9]{4}/[0-9]{2}/[0-9]{2}", "yyyy/MM/dd"),
        _make_date_format(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "dd.MM.yyyy"),
        *[_make_date_format("[0-9]{2}/[0-9]{2}/[0-9]{4}", fmt) for fmt in padded],
        *[_make_date_format("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", fmt) for fmt in unpadded],
        _make_date_format(f"[1-9][0-9]? {month_pattern} [0-9]{{4}}", "d MMMM yyyy"),
        _make_date_format(f"{month_pattern} [1-9][0-9]?, [0-9]{{4}}", "MMMM d, yyyy"),
    )


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds so the pattern cannot match inside a longer word or dotted number."""
    return rf"(?<![A-Za-z0-9])(?<![0-9]\.)(?:{pattern})(?![A-Za-z0-9]|\.[0-9])"


_EMAIL_PATTERN = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IBAN_PATTERN = _with_boundaries(
    "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
)
_CARD_PATTERN = _with_boundaries(
    "[0-9]{16}|[2-6][0-9]{12,18}|[0-9]{4}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_SSN_PATTERN = _with_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}")
_IPV4_PATTERN = _with_boundaries(r"(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})")
_NORTH_AMERICAN_PHONE_PATTERN = _with_boundaries(
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+1 ?[0-9]{3} ?[0-9]{3}[ -]?[0-9]{4}"
)
_INTERNATIONAL_PHONE_PATTERN = _with_boundaries(
    rf"\+[2-9](?:(?:[ -](?!{_CARD_PATTERN}|{_SSN_PATTERN})| ?\(|\) ?)?[0-9]){{7,14}}"
)

_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# The years 1900 to 2099 span exactly 17 * 4,297 days, so a date splits into a row and a column.
_FIRST_DAY = date(1900, 1, 1)
_DAY_ROWS = 17
_DAY_COLUMNS = 4297


def _make_field(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a field struct for an integer in the range ``[low, low + size)``."""
    columns = {"value": value, "low": low, "size": size}
    return struct(
        *[lit(column).cast("int").alias(name) for name, column in columns.items()]
    )


def _extract_alphanumerics(text: Column) -> Column:
    """Return an array of the letters and digits in the text, dropping separators."""
    return regexp_extract_all(text, lit("[A-Za-z0-9]"), 0)


def _char_to_field(symbol: Column) -> Column:
    """Convert a character to a field that preserves its class: digit, uppercase or lowercase."""
    low = (
        when(symbol <= "9", ord("0")).when(symbol <= "Z", ord("A")).otherwise(ord("a"))
    )
    return _make_field(F.ascii(symbol), low, when(symbol <= "9", 10).otherwise(26))


def _codes_to_chars(codes: Column) -> Column:
    return transform(codes, lambda code: char(code))


def _drop_first(chars: Column, count: Column | int) -> Column:
    return F.filter(chars, lambda _, i: i >= count)


def _apply_separators(template: Column, chars: Column) -> Column:
    """Replace the template's letters and digits with ``chars``, preserving its separators."""
    segments = zip_with(
        split(template, "[A-Za-z0-9]"),
        chars,
        lambda sep, symbol: concat_ws("", sep, symbol),
    )
    return array_join(segments, "")


def _parse_email(match: Column) -> Column:
    return transform(
        _extract_alphanumerics(lower(substring_index(match, "@", 1))), _char_to_field
    )


def _format_email(match: Column, codes: Column) -> Column:
    local_part = _apply_separators(
        substring_index(match, "@", 1), _codes_to_chars(codes)
    )
    return concat_ws("@", local_part, substring_index(match, "@", -1))


def _compute_iban_check_digits(country: Column, account: Column) -> Column:
    def accumulate_mod97(acc: Column, symbol: Column) -> Column:
        shifted = acc * when(symbol <= "9", 10).otherwise(100)
        return (shifted + conv(symbol, 36, 10).cast("int")) % 97

    remainder = aggregate(
        concat(account, country, lit(["0", "0"])), lit(0), accumulate_mod97
    )
    return _extract_alphanumerics(format_string("%02d", 98 - remainder))


def _parse_iban(match: Column) -> Column:
    chars = _extract_alphanumerics(match)
    account = _drop_first(chars, 4)
    is_valid = _compute_iban_check_digits(F.slice(chars, 1, 2), account) == F.slice(
        chars, 3, 2
    )
    return when(is_valid & (F.size(account) >= 11), transform(account, _char_to_field))


def _format_iban(match: Column, codes: Column) -> Column:
    country = F.slice(_extract_alphanumerics(match), 1, 2)
    account = _codes_to_chars(codes)
    return _apply_separators(
        match, concat(country, _compute_iban_check_digits(country, account), account)
    )


def _append_luhn_digit(digits: Column) -> Column:
    def compute_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (2 - i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(digits), compute_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return array_append(digits, pmod(-total, lit(10)).cast("string"))


def _parse_card(match: Column) -> Column:
    """Parse the digits between the first digit (the card network) and the Luhn check digit."""
    digits = _extract_alphanumerics(match)
    payload = F.slice(digits, 1, F.size(digits) - 1)
    is_valid = _append_luhn_digit(payload) == digits
    return when(is_valid, transform(_drop_first(payload, 1), _char_to_field))


def _format_card(match: Column, codes: Column) -> Column:
    digits = concat(
        F.slice(_extract_alphanumerics(match), 1, 1), _codes_to_chars(codes)
    )
    return _apply_separators(match, _append_luhn_digit(digits))


def _parse_ssn(match: Column) -> Column:
    """Parse an SSN. The area must be 1 to 899, excluding 666, and no part may be 0."""
    area, group, serial = (split(match, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_rank = area - (area > 666).cast("int")
    fields = array(
        _make_field(area_rank, 1, 898),
        _make_field(group, 1, 99),
        _make_field(serial, 1, 9999),
    )
    return when(is_valid, fields)


def _format_ssn(_: Column, parts: Column) -> Column:
    area = parts[0] + (parts[0] >= 666).cast("int")
    return format_string("%03d-%02d-%04d", area, parts[1], parts[2])


def _parse_ipv4(match: Column) -> Column:
    def to_same_width_field(octet: Column) -> Column:
        width_1 = _make_field(octet, 0, 10)
        width_2 = _make_field(octet, 10, 90)
        width_3 = _make_field(octet, 100, 156)
        return when(octet < 10, width_1).when(octet < 100, width_2).otherwise(width_3)

    octets = split(match, r"\.").cast("array<int>")
    return when(array_max(octets) <= 255, transform(octets, to_same_width_field))


def _parse_north_american_phone(match: Column) -> Column:
    """Parse the last ten digits. A dialable area code or exchange (200 and up) stays dialable."""

    def digit_to_field(digit: Column, i: Column) -> Column:
        code = F.ascii(digit)
        reserved = _make_field(code, ord("0"), 2)
        dialable = _make_field(code, ord("2"), 8)
        return (
            when(~i.isin(0, 3), _char_to_field(digit))
            .when(digit < "2", reserved)
            .otherwise(dialable)
        )

    return transform(F.slice(_extract_alphanumerics(match), -10, 10), digit_to_field)


def _parse_international_phone(match: Column) -> Column:
    """Parse the digits after the country code, which is assumed to be two digits if undelimited."""
    country_code = regexp_extract(match, r"^\+([0-9]{1,3}(?![0-9])|[0-9]{2})", 1)
    return transform(
        _drop_first(_extract_alphanumerics(match), length(country_code)), _char_to_field
    )


def _format_phone(match: Column, codes: Column) -> Column:
    digits = _extract_alphanumerics(match)
    country_code = F.slice(digits, 1, F.size(digits) - F.size(codes))
    return _apply_separators(match, concat(country_code, _codes_to_chars(codes)))


def _make_date_format(pattern: str, date_format: str) -> PiiFormat:
    part_order = list(dict.fromkeys(filter(str.isalpha, date_format)))

    def to_day_offset(parts: Column) -> Column:
        year, month, day = (parts[part_order.index(letter)] for letter in "yMd")
        month = (
            array_position(lit(list(_MONTHS)), month)
            if "MMMM" in date_format
            else month
        )
        iso_date = concat_ws("-", year, month.cast("string"), day)
        return datediff(iso_date.try_cast("date"), lit(_FIRST_DAY))

    def offset_to_fields(day_offset: Column) -> Column:
        row = _make_field(floor(day_offset / _DAY_COLUMNS), 0, _DAY_ROWS)
        column = _make_field(day_offset % _DAY_COLUMNS, 0, _DAY_COLUMNS)
        return when(
            day_offset.between(0, _DAY_ROWS * _DAY_COLUMNS - 1), array(row, column)
        )

    def parse_date(match: Column) -> Column:
        return bind_once(
            bind_once(split(match, "[^A-Za-z0-9]+"), to_day_offset), offset_to_fields
        )

    def format_date(_: Column, values: Column) -> Column:
        day = date_add(lit(_FIRST_DAY), values[0] * _DAY_COLUMNS + values[1])
        return F.date_format(day.cast("timestamp_ntz"), date_format)

    return PiiFormat(
        "date", f"(?<![A-Za-z0-9]){pattern}(?![0-9])", parse_date, format_date
    )
