"""Tests for tokenization and vector bin packing. All chat turns are synthetic."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starforge.llm import tokenizing
from starforge.llm.bin_packing import SequenceLimits, Segment, pack
from starforge.llm.packing import (
    conversations_to_examples,
    documents_to_examples,
    pack_examples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    add_conflicting_columns,
)

END_TOKEN_ID = 1


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


def make_example(example_id, n_tokens, n_loss_tokens):
    return Segment(
        example_id,
        n_tokens,
        0,
        np.arange(n_tokens),
        np.arange(n_tokens) < n_loss_tokens,
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(path, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 200_000)
    tokenizer_json = Path(path).with_name(name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    caching_tokenizer = tokenizing.CachingTokenizer(tokenizer_json)
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r.,'!s1é大𝒜\0\x1c\x85\xa0\u2003\u3000",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)
        ]
        texts += EDGE_CASE_TEXTS
        token_ids, offsets = caching_tokenizer.encode(pa.array(texts))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_dot_product_heuristic_pairs_complementary_examples():
    examples = [make_example(n, 50, 45 if n < 10 else 5) for n in range(20)]
    sequences = list(
        pack(reversed(examples), SequenceLimits(100, 4, 50), pool_size=20, max_gap=None)
    )
    assert [[segment.demand[2] for segment in sequence] for sequence in sequences] == [
        [45, 5]
    ] * 10


@pytest.mark.parametrize("max_gap", [None, 0])
@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(64, 3, 64), SequenceLimits(64, 9, 20), SequenceLimits(1, 1, 1)],
    ids=str,
)
def test_respects_limits_and_packs_each_token_once(limits, max_gap):
    rng = random.Random(2)
    examples = [
        make_example(n, rng.randint(1, 90), rng.randint(0, 30)) for n in range(200)
    ]
    segments_by_example = defaultdict(list)
    for sequence in pack(examples, limits, pool_size=32, max_gap=max_gap):
        assert (
            np.sum([segment.demand for segment in sequence], axis=0) <= limits.room
        ).all()
        for segment in sequence:
            assert segment.ids[0] == segment.start
            segments_by_example[segment.example_id].append(segment.ids)
    for example in examples:
        assert sorted(np.concatenate(segments_by_example[example.example_id])) == list(
            example.ids
        )
        if max_gap is None and (example.demand <= limits.room).all():
            assert len(segments_by_example[example.example_id]) == 1


def test_splitting_examples_eliminates_padding():
    examples = [make_example(n, 60, 60) for n in range(100)]
    assert (
        len(list(pack(examples, SequenceLimits(100, 9, 100), 32, max_gap=None))) == 100
    )
    assert len(list(pack(examples, SequenceLimits(100, 9, 100), 32, max_gap=0))) == 60


def test_documents_can_be_reconstructed_from_segments(spark, path, tokenizer):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(900)) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 50_000)]
    examples_df = documents_to_examples(
        add_conflicting_columns(make_documents_df(spark, texts), "parts", "task")
    )
    rows = (
        pack_examples(examples_df, path, END_TOKEN_ID, max_gap=16).coalesce(1).collect()
    )

    tokens_by_example = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(tokens_by_example[row.example_id])
        tokens_by_example[row.example_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        assert row.example_tokens == len(tokens_by_example[row.example_id])
        sequence_lengths[row.sequence_id] += row.length
    assert tokens_by_example == {
        n: [*tokenizer.encode(text or "").ids, END_TOKEN_ID]
        for n, text in enumerate(texts)
    }
    assert (
        max(sequence_lengths.values()) == 2048
        and sorted(sequence_lengths.values())[2] >= 2048 - 16
    )


def test_loss_mask_covers_only_assistant_turns(spark, path, tokenizer):
    turns = [
        (1, 1, "assistant", "Blue."),
        (1, 0, "user", "Which colour?"),
        (2, None, None, None),
    ]
    turns_df = table(
        spark,
        turns + turns[:1],
        "conv_id bigint, turn bigint, role string, text string",
    )
    packed_df = pack_examples(conversations_to_examples(turns_df), path, END_TOKEN_ID)
    chat_row, empty_row = packed_df.orderBy("example_id").collect()
    token_ids = np.frombuffer(chat_row.ids, "<u4")
    loss_mask = np.unpackbits(
        np.frombuffer(chat_row.loss_mask, np.uint8),
        count=len(token_ids),
        bitorder="little",
    )
    assert tokenizer.decode(token_ids[:-1]) == "user: Which colour?\nassistant: Blue.\n"
    assert token_ids[loss_mask == 1].tolist() == [
        *tokenizer.encode(" Blue.\n").ids,
        END_TOKEN_ID,
    ]
    assert (chat_row.loss_tokens, empty_row.loss_tokens) == (loss_mask.sum(), 0)


def test_replaces_invalid_utf8_bytes(spark, path, tokenizer):
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF') AS text"
    )
    (row,) = pack_examples(
        documents_to_examples(invalid_utf8_df), path, END_TOKEN_ID
    ).collect()
    assert (
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1])
        == "a\N{REPLACEMENT CHARACTER}"
    )


def test_handles_nulls_duplicates_and_empty_input(spark, path):
    schema = "example_id bigint, parts array<struct<text: string, bears_loss: boolean>>"
    examples_df = table(spark, [(None, None), (1, []), (1, []), (2, [None])], schema)
    rows = (
        pack_examples(examples_df, path, END_TOKEN_ID).orderBy("example_id").collect()
    )
    assert [(row.example_id, row.length) for row in rows] == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 1),
    ]
    assert pack_examples(examples_df.limit(0), path, END_TOKEN_ID).count() == 0
