"""Tests for the Chosen Path similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import near_duplicates
from starforge.llm.chosen_paths import ChosenPathJoin
from starforge.llm.crowds import deal_into_tiles
from starforge.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_random_words,
    lower,
    prose,
    table,
    add_conflicting_columns,
    words_of,
)


def cluster_brute_force(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, map(lower, texts))
    ]
    components = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if components[i] != components[j] and a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted([components[i], components[j]])
            components = [low if label == high else label for label in components]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(components)
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize(
    "join",
    [ChosenPathJoin(), ChosenPathJoin(shingle_words=2, leaf_size=8, max_depth=2)],
    ids=str,
)
def test_clusters_match_brute_force(spark, join):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(120)] + EDGE_CASE_TEXTS * 2
    for original in [prose(rng, 150) for _ in range(25)]:
        texts += [
            replace_random_words(rng, original, rng.randrange(12)) for _ in range(4)
        ]
    base_text = prose(rng, 150)
    texts += [
        replace_random_words(rng, base_text, rng.choice([0, 1, 1, 2, 4, 8, 9, 10]))
        for _ in range(250)
    ]
    texts += [make_numbered_words(8 * step, 8 * step + 100) for step in range(30)]
    long_text = prose(rng, 100_000)
    texts += [
        long_text,
        long_text.upper().replace("É", "é"),
        f"{long_text} {prose(rng, 60_000)}",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, texts), "sketch", "kept"), join
    )
    assert collect_sorted_by_id(result_df) == cluster_brute_force(
        texts, join.shingle_words
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for pair_index in range(200):
        start = 1000 * pair_index
        texts += [
            make_numbered_words(start, start + 100),
            make_numbered_words(start, start + 80 - pair_index % 2),
        ]
    rows = collect_sorted_by_id(
        find_near_duplicates(
            make_documents_df(spark, texts), ChosenPathJoin(shingle_words=1)
        )
    )
    assert [row.kept for row in rows] == [True, False, True, True] * 100


def test_trees_reach_target_recall_at_max_depth():
    join = ChosenPathJoin(shingle_words=1, recall=0.9)
    texts = [
        make_numbered_words(start, start + size)
        for start in range(0, 200_000, 100)
        for size in (50, 40)
    ]
    paths = np.array(join.sketch(pa.array(texts))["paths"].to_pylist())[:, :, -1]
    assert 0.88 < (paths[0::2] == paths[1::2]).any(axis=1).mean() < 0.95
    assert not (paths[0:-2:2] == paths[2::2]).any()


def test_tree_depth_and_count_scale_with_corpus_size():
    small_join, large_join = (
        ChosenPathJoin().deep_enough_for(n_docs) for n_docs in (0, 10**11)
    )
    assert (small_join.max_depth, large_join.max_depth) == (
        3,
        5,
    ) and large_join.n_trees > 2 * small_join.n_trees


def test_tiles_are_bounded_and_cover_all_cross_component_pairs(spark):
    components = [0] * 500 + [1] * 20 + list(range(2, 22))
    members = [(7, *member) for member in enumerate(components)]
    oversized_bucket_df = table(
        spark, members, "node bigint, set_id bigint, component bigint"
    )
    tiles = defaultdict(set)
    for row in deal_into_tiles(oversized_bucket_df, leaf_size=20).collect():
        tiles[row.node].add(row.set_id)
    assert max(map(len, tiles.values())) <= 60
    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs >= {
        (a, b) for a, b in combinations(range(540), 2) if components[a] != components[b]
    }


def test_star_cluster_and_templated_pages_need_no_tiling(spark, monkeypatch):
    """Each edited copy matches only the original, and the templated pages match nothing."""
    rng, tiled_row_counts = random.Random(2), []
    original = make_numbered_words(0, 200)
    template = make_numbered_words(1000, 1170)
    texts = [replace_random_words(rng, original, 18) for _ in range(1500)] + [original]
    texts += [
        f"{template} {make_numbered_words(start, start + 30)}"
        for start in range(2000, 47_000, 30)
    ]

    def spy_deal_into_tiles(oversized_buckets_df, leaf_size):
        tiled_row_counts.append(
            deal_into_tiles(oversized_buckets_df, leaf_size).count()
        )
        return deal_into_tiles(oversized_buckets_df, leaf_size)

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", spy_deal_into_tiles)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), ChosenPathJoin(shingle_words=1)
    )
    assert [row.component_id for row in collect_sorted_by_id(result_df)] == [
        0
    ] * 1501 + list(range(1501, 3001))
    assert tiled_row_counts == [0]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [(5, "a b"), *[(-3, "A\tb")] * 2, *[(None, "a b")] * 2, (1, None), (2, None)]
    input_df = add_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"), "row", "place", "kept"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        rows[3],
        rows[4],
        rows[1],
        rows[5],
        rows[6],
    ]


ROWS_WITH_DUPLICATE_IDS = [
    (3, "a"),
    (5, "a"),
    (5, "b"),
    (7, "b"),
    (8, "c"),
    (8, "d"),
    (9, "c"),
]


def test_duplicate_ids_do_not_merge_clusters(spark):
    near_duplicate_rows = [
        (1, make_numbered_words(0, 100)),
        (8, make_numbered_words(0, 99)),
    ]
    result_df = find_near_duplicates(
        table(
            spark,
            ROWS_WITH_DUPLICATE_IDS + near_duplicate_rows,
            "doc_id bigint, text string",
        )
    )
    assert sorted(result_df.select("component_id", "doc_id").collect()) == [
        (1, 1),
        (1, 8),
        (3, 3),
        (3, 5),
        (5, 5),
        (5, 7),
        (8, 8),
        (8, 8),
        (8, 9),
    ]


def test_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    versions = [(10, make_numbered_words(0, 100)), (10, make_numbered_words(0, 99))]
    input_df = table(
        spark, ROWS_WITH_DUPLICATE_IDS + versions, "doc_id bigint, text string"
    )
    *retained_rows, retained_version = sorted(drop_near_duplicates(input_df).collect())
    assert (
        retained_rows == [(3, "a"), (5, "b"), (8, "c"), (8, "d")]
        and retained_version in versions
    )


def test_heavily_duplicated_row_is_compared_once(spark, monkeypatch):
    rows = [(1, make_numbered_words(0, 100))] * 3000 + [(2, make_numbered_words(0, 99))]
    text_counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def spy_confirmed_links(members, texts, join):
        text_counts.append(texts.count())
        return original_confirmed_links(members, texts, join)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    )
    assert deduplicated_df.collect() == rows[:1] and set(text_counts) == {2}


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
