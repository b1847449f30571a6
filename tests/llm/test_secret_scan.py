"""Tests for secret detection and redaction. All credentials are dummy test values."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starforge.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    prose,
    add_conflicting_columns,
)

RANDOM_KEY = "q7Zt2LmX9vRb4KwE8nYc1HdJ"

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_shapes(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def plain_entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def scan(spark, texts, **options):
    rows = collect_sorted_by_id(
        find_secrets(make_documents_df(spark, texts), **options)
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def test_pattern_detection_matches_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        *'=" 𝒜',
        ": ",
        "AKIA",
        "Q7Q7Q7Q7",
        "abc123def",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefg", "secret=12345", "secret=123456"]
    assert scan(spark, texts, classes=()) == list(map(plain_shapes, texts))


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    rng = random.Random(2)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[: rng.randint(1, 70)], k=length))
        for length in range(100)
    ]
    rows = collect_sorted_by_id(
        make_documents_df(spark, texts).select(
            "doc_id", max_window_entropy(col("text"), characters)
        )
    )
    windows_per_text = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in texts
    ]
    expected = [
        max(map(plain_entropy, windows), default=None) for windows in windows_per_text
    ]
    assert [row[1] for row in rows] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "kind, alphabet",
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_base36", string.digits + string.ascii_uppercase),
        ("entropy_base64", string.digits + string.ascii_letters + "+/"),
    ],
)
def test_detects_random_keys_by_character_class(spark, kind, alphabet):
    rng = random.Random(3)
    detections = scan(
        spark, [f"é {''.join(rng.choices(alphabet, k=32))}." for _ in range(200)]
    )
    assert detections.count([(kind, 2, 34)]) >= 192


def test_detects_key_inside_long_low_entropy_string(spark):
    assert scan(spark, ["A" * 500 + RANDOM_KEY + "A" * 500]) == [
        [("entropy_base64", 0, 1024)]
    ]


def test_benign_text_is_not_flagged(spark):
    benign_texts = [
        prose(random.Random(4), 2000),
        "Donaudampfschifffahrtsgesellschaft uncopyrightablejumpswivz",
        "QuickBrownFoxJumpsOverLazyDog2 /usr/local/lib/python3/site-packages/quick_fox",
        "123e4567-e89b-42d3-a456-426614174fab 31415926535897932384626433".replace(
            "433", ""
        ),
        f"sha384-{RANDOM_KEY} {RANDOM_KEY}EXAMPLE {string.ascii_letters}",
    ]
    assert scan(spark, benign_texts) == [[]] * len(benign_texts)
    assert all(scan(spark, benign_texts[1:], allow_list=()))


def test_allow_list_does_not_suppress_pattern_matches(spark):
    detections = scan(
        spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], allow_list=[*ALLOW_LIST, "^q7Z"]
    )
    assert detections == [[], [("assign", 0, 30)]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    bom = "\N{BYTE ORDER MARK}"
    texts = [
        f'{bom}𝒜 token = "{"0f1e2d3c4b5a6978" * 2}"{bom} é {RANDOM_KEY}',
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = collect_sorted_by_id(
        redact_secrets(
            find_secrets(
                add_conflicting_columns(make_documents_df(spark, texts), "secrets")
            )
        )
    )
    assert [row.text for row in rows] == [
        f'{bom}𝒜 [SECRET]"{bom} é [SECRET]',
        *EDGE_CASE_TEXTS * 2,
    ]
    assert redact_secrets(find_secrets(make_documents_df(spark, []))).count() == 0


def test_redacts_all_secrets_in_long_text(spark):
    (row,) = redact_secrets(
        find_secrets(make_documents_df(spark, ["é passwd=abcdef " * 50_000]))
    ).collect()
    assert row.text == "é [SECRET] " * 50_000
