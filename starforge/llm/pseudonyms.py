"""Keyed, format-preserving pseudonymization of PII, using only built-in Spark functions.

Each valid value is permuted within its own format by a Feistel network over its fields, as in
Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). A card number maps to another
card number and a date to another date. Equal values get the same pseudonym in every document,
regardless of punctuation, and distinct values get distinct pseudonyms. No lookup table is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starforge.llm.batches import add_struct_fields
from starforge.llm.expressions import bind_once
from starforge.llm.personal_formats import PiiFormat, get_pii_formats

FEISTEL_ROUNDS = 10


def pseudonymize(
    documents: DataFrame, key: str, *, day_first: bool = False, restore: bool = False
) -> DataFrame:
    """Replace PII throughout ``text`` and list the replacements in a ``pseudonyms`` column.

    That column holds the ``kind`` and new ``value`` of each replacement, in text order. Supported
    kinds are card numbers and IBANs with valid check digits, social security numbers, phone
    numbers, IPv4 addresses, valid dates from 1900 to 2099, and email addresses. A card's first
    digit, country codes and email domains are preserved. Matches that fail validation are left
    unchanged.

    ``restore`` applies the inverse permutation. This recovers the original text, except that email
    local parts are lowercased, and a slash-separated date may gain leading zeros or be misparsed
    if its order did not match ``day_first``. Anyone with access to the key or the query plan can
    restore the original values.

    Null or empty text is unchanged and has no pseudonyms. All rows are preserved, including
    duplicates, and an existing ``pseudonyms`` column is overwritten. No shuffle is required.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    formats = get_pii_formats(day_first)
    pattern = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    text = col("text").cast("string")

    def apply_replacements(replacements: Column) -> Column:
        segments = zip_with(
            split(text, pattern),
            replacements,
            lambda prefix, x: concat_ws("", prefix, x["value"]),
        )
        return struct(
            when(F.size(replacements) > 0, array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(replacements, lambda x: x["kind"].isNotNull()).alias("pseudonyms"),
        )

    # Most prose has no digit or "@", and this prefilter is far cheaper than the full regex search.
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0))
    replacements = transform(
        matches.otherwise(array()),
        lambda match: _pseudonymize_match(match, formats, key_digest, restore),
    )
    return add_struct_fields(
        documents, bind_once(replacements, apply_replacements), ["text", "pseudonyms"]
    )


def feistel_permute(fields: Column, key: Column, *, backwards: bool = False) -> Column:
    """Permute an array of (``value``, ``low``, ``size``) fields and return the new values.

    Even-indexed fields form one half and odd-indexed fields the other. Each round adds an offset
    to every field in one half, modulo the field's size. The offset is derived from the SHA-256 of
    the key and the other half. Every round is invertible, so the network is a permutation of all
    values in those ranges.
    """

    def apply_round(values: Column, round_index: Column) -> Column:
        fixed_half = F.filter(values, lambda _, i: i % 2 != round_index % 2)
        message = concat_ws(
            ":", key, round_index, F.size(values), array_join(fixed_half, ",")
        )

        def shift_values(digest: Column) -> Column:
            def shift_value(value: Column, i: Column) -> Column:
                low, size = fields[i]["low"], fields[i]["size"]
                offset = pmod(xxhash64(digest, i), size).cast("int")
                shifted = low + pmod(
                    value - low + (-offset if backwards else offset), size
                )
                return when(i % 2 == round_index % 2, shifted).otherwise(value)

            return transform(values, shift_value)

        return bind_once(sha2(message, 256), shift_values)

    round_indices = list(range(FEISTEL_ROUNDS))[:: -1 if backwards else 1]
    return aggregate(lit(round_indices), fields["value"], apply_round)


def _pseudonymize_match(
    match: Column, formats: Sequence[PiiFormat], key_digest: str, backwards: bool
) -> Column:
    """Return a match's ``kind`` and new ``value``, or null and the original text if invalid."""

    def parse_as(format_index: int, fmt: PiiFormat) -> Column:
        fields = when(match.rlike(rf"^(?:{fmt.pattern})\z"), fmt.fields(match))
        return struct(
            lit(format_index).alias("number"),
            lit(fmt.kind).alias("kind"),
            fields.alias("fields"),
        )

    def build_replacement(parsed: Column) -> Column:
        def format_values(values: Column) -> Column:
            formatted = (
                when(parsed["number"] == format_index, fmt.write(match, values))
                for format_index, fmt in enumerate(formats)
            )
            return coalesce(*formatted)

        key = concat_ws(":", lit(key_digest), parsed["kind"])
        pseudonym = bind_once(
            feistel_permute(parsed["fields"], key, backwards=backwards), format_values
        )
        value = when(parsed.isNotNull(), pseudonym).otherwise(match)
        return struct(parsed["kind"].alias("kind"), value.alias("value"))

    candidates = array(
        *[parse_as(format_index, fmt) for format_index, fmt in enumerate(formats)]
    )
    return bind_once(
        get(F.filter(candidates, lambda x: x["fields"].isNotNull()), 0),
        build_replacement,
    )
