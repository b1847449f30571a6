"""Tests for keyed PII pseudonymization. All numbers, dates and addresses are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from starforge.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    table,
    add_conflicting_columns,
)

SECRET_KEY = "a key for tests"

PII_SAMPLES = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "667-45-6789": "ssn",
    "192.0.2.44": "ipv4",
    "+1 (269) 555-3296": "phone",
    "269-555-0100": "phone",
    "+49 30 1234567": "phone",
    "2020-02-29": "date",
    "31.12.1999": "date",
    "07/28/2021": "date",
    "3 March 1987": "date",
    "May 17, 2004": "date",
    "pat.34@mail.example.com": "email",
}


def pseudonymize_texts(spark, texts, key=SECRET_KEY, **options):
    return [
        row.text
        for row in collect_sorted_by_id(
            pseudonymize(make_documents_df(spark, texts), key, **options)
        )
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    weighted_digits = [
        int(digit) << i % 2 for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


def passes_mod_97(text):
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_feistel_network_is_an_invertible_permutation(spark):
    domain = [list(values) for values in product(range(5, 8), range(7), range(1, 11))]
    rows = [[list(zip(values, (5, 0, 1), (3, 7, 10)))] for values in domain]
    fields_df = table(
        spark, rows, "fields array<struct<value: int, low: int, size: int>>"
    )
    permuted_cols = [
        feistel_permute(col("fields"), lit(SECRET_KEY), backwards=inverse)
        for inverse in (False, True)
    ]
    outputs = {
        tuple(row[0]): row[1:]
        for row in fields_df.select("fields.value", *permuted_cols).collect()
    }
    assert sorted(forward for forward, _ in outputs.values()) == domain
    assert all(outputs[tuple(outputs[tuple(x)][0])][1] == x for x in domain)
    assert sum(outputs[tuple(x)][0] == x for x in domain) < 6


def test_every_pii_type_gets_a_valid_reversible_pseudonym(spark):
    text = "𝒜 " + " and ".join(PII_SAMPLES) + "."
    (row,) = pseudonymize(make_documents_df(spark, [text]), SECRET_KEY).collect()
    assert [entry.kind for entry in row.pseudonyms] == list(PII_SAMPLES.values())
    values = [entry.value for entry in row.pseudonyms]
    assert row.text == "𝒜 " + " and ".join(values) + "."
    for (original, kind), pseudonym in zip(PII_SAMPLES.items(), values):
        assert pseudonym != original
        assert kind == "date" or re.sub(r"\w", "x", pseudonym) == re.sub(
            r"\w", "x", original
        )
        assert {"card": passes_luhn, "iban": passes_mod_97, "ipv4": IPv4Address}.get(
            kind, str
        )(pseudonym)
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    assert all(map(datetime.strptime, values[9:14], date_formats))
    assert pseudonymize_texts(spark, [row.text], restore=True) == [text]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 (269) 555-3296",
        "269.555.3296",
    ]
    texts += ["2021-07-01", "01/07/2021", "1/7/2021", "1 July 2021"]
    card, dashed_card, phone, dotted_phone, iso_date, *slash_dates, long_date = (
        pseudonymize_texts(spark, texts, day_first=True)
    )
    assert card == extract_digits(dashed_card) and extract_digits(
        phone
    ) == "1" + extract_digits(dotted_phone)
    expected_date = datetime.fromisoformat(iso_date)
    assert expected_date == datetime.strptime(long_date, "%d %B %Y")
    assert all(
        expected_date == datetime.strptime(value, "%d/%m/%Y") for value in slash_dates
    )
    assert pseudonymize_texts(spark, texts[:1], "another key") != [card]


def test_date_pseudonyms_do_not_collide(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73049, 15), 73048]
    ]
    pseudonyms = set(
        map(date.fromisoformat, pseudonymize_texts(spark, [" ".join(dates)])[0].split())
    )
    assert len(pseudonyms) == len(dates)
    assert {day.year for day in pseudonyms} == set(range(1900, 2100))


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    invalid_values = (
        "4111111111111112 DE88370400440532013000 666-45-6789 000-12-3456 256.1.1.1 1.2.3.4.5 v4.0"
        " 2021-02-29 2100-01-01 13/13/2021 00.00.0000 a4111111111111111f 12345 @ AB12 CDEF GHIJ"
    )
    texts = [invalid_values, *EDGE_CASE_TEXTS * 2]
    rows = collect_sorted_by_id(
        pseudonymize(
            add_conflicting_columns(make_documents_df(spark, texts), "pseudonyms"),
            SECRET_KEY,
        )
    )
    assert [(row.text, row.pseudonyms) for row in rows] == [
        (text, []) for text in texts
    ]
    assert pseudonymize(make_documents_df(spark, []), SECRET_KEY).count() == 0
    with pytest.raises(ValueError):
        pseudonymize(make_documents_df(spark, []), "")


def test_detects_adjacent_values_at_end_of_long_text(spark):
    prefix = prose(random.Random(1), 100_000) + " " + "x" * 100_000
    values = "+49 30 1234567 4111 1111 1111 1111 +1 (269) 555-3296 192.0.2.44 2020-02-29T10:00"
    (row,) = pseudonymize(
        make_documents_df(spark, [f"{prefix} {values}"]), SECRET_KEY
    ).collect()
    assert [entry.kind for entry in row.pseudonyms] == [
        "phone",
        "card",
        "phone",
        "ipv4",
        "date",
    ]
    assert row.text.startswith(f"{prefix} +49 ") and row.text.endswith("T10:00")
