"""Tests for Wu-Manber decontamination, checked against a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm.decontamination import drop_contaminated, find_contamination
from starforge.llm.words import Words
from starforge.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    lower,
    prose,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def find_overlaps_brute_force(texts, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for words in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("max_shard_bytes", [2**20, 2500])
def test_hits_match_brute_force_search(spark, max_shard_bytes):
    rng = random.Random(1)

    def generate_ab_text(n_words):
        return " ".join(rng.choices(["a", "b"], k=n_words))

    passages = [prose(rng, rng.randint(2, 40)) for _ in range(25)]
    items = [
        *enumerate(passages),
        (100, passages[3]),
        (3, passages[3]),
        (101, generate_ab_text(30)),
    ]
    items += [
        (None, "without an id"),
        (102, None),
        (103, "?!"),
        (104, "ONE"),
        (105, "𝒜𝒜 大"),
    ]
    texts = [generate_ab_text(rng.randrange(40)) for _ in range(60)]
    texts += ["without, an", "ID", "Without an id"]
    for passage in passages * 3:
        excerpt = passage.split()[rng.randrange(3) : rng.randint(8, 40)]
        texts.append(f"{prose(rng, rng.randrange(200))} {'-'.join(excerpt)}")
    texts += [*EDGE_CASE_TEXTS * 2, f"{prose(rng, 100_000)} {passages[0]}"]

    input_df = add_conflicting_columns(
        make_documents_df(spark, texts), "item_ids", "digest", "row"
    )
    result_df = find_contamination(
        input_df, table(spark, items, ITEMS_SCHEMA), max_shard_bytes=max_shard_bytes
    )
    rows = [
        (row.n_words, row.hit_words, row.item_ids)
        for row in collect_sorted_by_id(result_df)
    ]
    assert rows == list(find_overlaps_brute_force(texts, items))


def test_shift_table_skips_most_positions():
    rng = random.Random(2)
    item, text = (Words(pa.array([prose(rng, n_words)])) for n_words in (200, 20_000))
    assert len(WuManber(item, np.arange(191), 10).stops(text.hashes)) < len(text) / 50


def test_drops_only_contaminated_rows(spark):
    rows = [(None, None), (1, "kept"), (1, "kept"), (2, "Has a SECRET answer.")]
    input_df = add_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"), "hit_words", "row"
    )
    clean_df = drop_contaminated(
        input_df, table(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    )
    assert collect_sorted_by_id(clean_df) == collect_sorted_by_id(input_df)[:3]
    assert drop_contaminated(input_df, table(spark, [], ITEMS_SCHEMA)).count() == 4
    assert (
        drop_contaminated(
            input_df.limit(0), table(spark, [(1, "x")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
