"""Secret detection and redaction, using only built-in Spark functions.

Known credential formats are detected by regex. Unknown formats are detected by entropy: a window
slides over each long run of key-like characters, and the run is reported if the Shannon entropy of
any window reaches the threshold for its character class. An allow list suppresses false positives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from starforge.llm.batches import add_struct_fields
from starforge.llm.expressions import bind_once, find_match_spans, replace_spans


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose match is a secret if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits, for flagging a window of its characters."""

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20

    @property
    def pattern(self) -> str:
        """Regex matching a run of this alphabet that is at least one window long."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}+"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Ordered by alphabet size. About 95% of random windows in each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base36", string.digits + string.ascii_uppercase, 3.45),
    CharacterClass(
        "entropy_base64", string.digits + string.ascii_letters + "+/_-", 3.7
    ),
)

# A word, acronym or camel-case name with an optional short numeric suffix, or a plain number.
_NAME_PART = "(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+|[A-Z]++)[0-9]{0,4}+|[0-9]++)"

# A run that contains a match for any of these patterns is ignored, regardless of its entropy.
ALLOW_LIST = (
    rf"^[+/_-]*+(?:{_NAME_PART}(?:[+/_-]++|\z))*+\z",  # words, numbers, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",  # UUIDs
    "^sha(?:256|384|512)-",  # Subresource Integrity hashes
    "(?i)example|placeholder|changeme|redacted|x{6}",  # documentation placeholders
    "(?i)abcdefgh|01234567|qwertyui",  # alphabet, digit and keyboard sequences
)

# Sums of c * log2(c) use fixed-point arithmetic in this unit to avoid accumulating rounding error.
_FIXED_POINT_UNIT = 2**-32


def find_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Findings are sorted by start
    and then by kind, in the order of ``patterns`` and ``classes``. Findings of different kinds may
    overlap. The allow list does not apply to ``patterns``. A run that fully matches an earlier
    character class is evaluated against that class only.

    Null or empty text has no findings. All rows are preserved, including duplicates, and an
    existing ``secrets`` column is overwritten. No shuffle is required.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    detectors = [
        (secret_pattern.pattern, _min_length_predicate(secret_pattern))
        for secret_pattern in patterns
    ]
    for i, char_class in enumerate(classes):
        earlier_patterns = [
            rf"^{earlier_class.pattern}\z" for earlier_class in classes[:i]
        ]
        predicate = _high_entropy_predicate(
            char_class, [*allow_list, *earlier_patterns]
        )
        detectors.append((char_class.pattern, predicate))

    findings = [
        _find_matches(text, rank, *detector) for rank, detector in enumerate(detectors)
    ]
    kinds = lit([spec.kind for spec in [*patterns, *classes]])
    secrets = transform(
        sort_array(concat(*findings)),
        lambda finding: struct(
            kinds[finding["rank"]].alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return add_struct_fields(documents, struct(secrets.alias("secrets")), ["secrets"])


def redact_secrets(scanned_df: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Redact the spans from ``find_secrets`` in ``text``. Null or secret-free text is unchanged."""
    return scanned_df.withColumn(
        "text", replace_spans(col("text"), col("secrets"), marker)
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits, of a run of ``char_class``.

    For character counts ``c`` in a window of size ``n``, the entropy is
    ``log2(n) - sum(c * log2(c)) / n``. Each step changes only the counts of the incoming and
    outgoing characters, so the sum is updated incrementally. Returns null if the run is shorter
    than one window.
    """
    window_size = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) / _FIXED_POINT_UNIT)
        for count in range(window_size + 1)
    ]
    term_deltas = lit([after - before for before, after in pairwise(terms)]).cast(
        "array<bigint>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(char_ids: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = char_ids[i]
            outgoing = get(char_ids, i - window_size)
            counts = acc["counts"]
            decrement = coalesce(get(term_deltas, get(counts, outgoing) - 1), lit(0))
            delta = when(incoming == outgoing, 0).otherwise(
                term_deltas[counts[incoming]] - decrement
            )
            total = acc["total"] + delta
            updated_counts = transform(
                counts,
                lambda count, char_id: count
                + (char_id == incoming).cast("int")
                - char_id.eqNullSafe(outgoing).cast("int"),
            )
            return make_state(
                updated_counts,
                total,
                least(acc["lowest"], when(i >= window_size - 1, total)),
            )

        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, lit(0).cast("bigint"), lit(None).cast("bigint")
        )
        return aggregate(
            transform(char_ids, lambda _, i: i), initial_state, slide_window
        )["lowest"]

    chars = regexp_extract_all(run, lit("."), 0)
    char_ids = transform(chars, lambda char: instr(lit(char_class.alphabet), char) - 1)
    return math.log2(window_size) - bind_once(char_ids, compute_min_total) * (
        _FIXED_POINT_UNIT / window_size
    )


def _find_matches(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    matches = F.filter(
        find_match_spans(text, pattern), lambda match: predicate(match["value"])
    )
    return transform(
        matches,
        lambda match: struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
        ),
    )


def _min_length_predicate(secret_pattern: SecretPattern) -> Callable[[Column], Column]:
    def has_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, secret_pattern.pattern, secret_pattern.group))
            >= secret_pattern.min_length
        )

    return has_min_length


def _high_entropy_predicate(
    char_class: CharacterClass, allowed_patterns: Sequence[str]
) -> Callable[[Column], Column]:
    def is_secret(run: Column) -> Column:
        is_allowed = array_contains(
            array(lit(False), *map(run.rlike, allowed_patterns)), True
        )
        return ~is_allowed & (
            max_window_entropy(run, char_class) >= char_class.min_bits
        )

    return is_secret
