"""Tests for text statistics, learned quality rules and the attention classifier."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm.attention import AttentionNetwork
from starforge.llm.passages import PassageBags
from starforge.llm.quality_classifier import fit_quality_model, score_quality
from starforge.llm.quality_rules import (
    DecisionList,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from starforge.llm.sampling import sample_labelled_documents
from starforge.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    junk,
    prose,
    table,
    add_conflicting_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def plain_statistics(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(a == b for a, b in zip(words, words[1:])),
        sum("A" <= char <= "Z" for char in text),
        sum("0" <= char <= "9" for char in text),
        sum(map(text.count, "!?")),
        sum(map(text.count, ".,;:")),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "É",
        "#",
        "long-word-of-many-bytes",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) * 2 for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 100_000) * 2, *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        with_text_statistics(make_documents_df(spark, texts)).select(
            "doc_id", *STATISTIC_COLUMNS
        )
    )
    assert [row[1:] for row in rows] == list(map(plain_statistics, texts))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, map(str, range(2000)))
    labels_df = table(spark, [(n, n % 2) for n in range(-500, 2000)], LABELS_SCHEMA)
    sample = collect_sorted_by_id(sample_labelled_documents(docs_df, labels_df, 50))
    assert len(sample) == 50
    assert sample == collect_sorted_by_id(
        sample_labelled_documents(docs_df.union(docs_df).repartition(5), labels_df, 50)
    )


def test_sampling_deduplicates_labels_and_drops_invalid_ones(spark):
    labels_df = table(
        spark,
        [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (3, 1), (3, 1)],
        LABELS_SCHEMA,
    )
    sample_df = sample_labelled_documents(
        make_documents_df(spark, "abcd"), labels_df, 10
    )
    assert collect_sorted_by_id(sample_df.select("text", "label")) == [
        ("a", 0),
        ("d", 1),
    ]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    def generate_dataset(seed):
        x, y, z, noise = np.random.default_rng(seed).random((4, 3000))
        return {"x": x, "y": y, "z": z, "noise": noise}, (x > 0.7) & (y <= 0.4) | (
            z > 0.9
        )

    train_features, train_labels = generate_dataset(0)
    decision_list = fit_sequential_covering(
        train_features,
        train_labels ^ (np.random.default_rng(1).random(3000) < 0.03),
        0.8,
        20,
    )
    test_features, test_labels = generate_dataset(2)
    rule_matches = [
        np.all([condition.holds(test_features) for condition in rule.conditions], 0)
        for rule in decision_list.rules
    ]
    assert (np.any(rule_matches, axis=0) == test_labels).mean() > 0.98
    assert sum(len(rule.conditions) for rule in decision_list.rules) <= 12


def test_learned_rules_reject_unseen_junk_and_keep_prose(spark):
    rng = random.Random(2)
    labels = [n % 4 > 0 for n in range(600)]
    texts = [
        (prose if is_good else junk)(rng, rng.randint(25, 200)) for is_good in labels
    ]
    docs_df = make_documents_df(spark, texts)
    rules = learn_rules(
        docs_df, table(spark, enumerate(map(int, labels[:300])), LABELS_SCHEMA)
    )
    assert 1 <= len(rules.rules) <= 3 and rules.sql.count("WHEN") == len(rules.rules)
    assert [
        row.kept for row in collect_sorted_by_id(apply_rules(docs_df, rules))
    ] == labels


def test_base_filter_threshold_boundaries(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    repeated_phrase = "a b c d e f g h i"
    texts = [
        make_distinct_words(19),
        make_distinct_words(20),
        *[
            f"{repeated_phrase} {make_distinct_words(n)} {repeated_phrase}"
            for n in (41, 42)
        ],
        None,
    ]
    rows = collect_sorted_by_id(
        apply_rules(make_documents_df(spark, texts), DecisionList())
    )
    assert [row.base_failed for row in rows] == [True, False, True, False, True]
    assert all(row.kept != row.base_failed for row in rows)


def test_rules_handle_empty_input_duplicates_and_conflicting_columns(spark):
    empty_df = make_documents_df(spark, [])
    rules = learn_rules(empty_df, table(spark, [], LABELS_SCHEMA))
    assert rules == DecisionList() and apply_rules(empty_df, rules).count() == 0

    docs_df = table(
        spark, [(None, "a b"), (1, "a"), (1, "a")], "doc_id bigint, text string"
    )
    rows = collect_sorted_by_id(
        apply_rules(add_conflicting_columns(docs_df, "KEPT", "n_words", "label"), rules)
    )
    assert [(row.n_words, row.kept, row["a.b c"]) for row in rows] == [
        (n, False, "extra") for n in (2, 1, 1)
    ]


def test_words_are_split_evenly_across_passages():
    bags = PassageBags.of_texts(
        pa.array([None, "a " * 10, "", "a " * 25]), passage_words=10
    )
    assert np.diff(bags.bounds).tolist() == [1, 1, 1, 3]
    assert np.diff(bags.word_bounds).tolist() == [0, 10, 0, 8, 8, 9]


def test_gradients_match_finite_differences():
    rng = random.Random(3)
    np_rng = np.random.default_rng(3)
    bags = PassageBags.of_texts(
        pa.array([prose(rng, 40), None, junk(rng, 25)]), passage_words=10
    )
    labels = np.array([1, 1, 0])
    network = AttentionNetwork.untrained(bags, np_rng)

    def compute_loss():
        scores = network.evaluate(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        step = np_rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


@pytest.fixture(scope="module")
def needles(spark):
    """Return long documents, their junk passage positions and a model trained on the first half.

    Every third document contains one junk passage; the position is None for the rest.
    """
    rng = random.Random(4)
    junk_positions = [rng.randrange(20) if n % 3 == 0 else None for n in range(600)]
    texts = [
        " ".join((junk if i == position else prose)(rng, 48) for i in range(20))
        for position in junk_positions
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = table(
        spark, [(n, int(junk_positions[n] is None)) for n in range(300)], LABELS_SCHEMA
    )
    return docs_df, junk_positions, fit_quality_model(docs_df, labels_df, steps=200)


def test_attention_locates_junk_passage_in_held_out_documents(needles):
    docs_df, junk_positions, model = needles
    held_out = list(
        zip(collect_sorted_by_id(score_quality(docs_df, model)), junk_positions)
    )[300:]
    assert (
        np.mean(
            [(row.score >= 0.7) == (position is None) for row, position in held_out]
        )
        > 0.98
    )
    hits = [
        abs(np.argmax(row.attention) - position) <= 1
        for row, position in held_out
        if position is not None
    ]
    assert np.mean(hits) > 0.95


def test_edge_case_texts_are_scored_independently_of_adjacent_rows(spark, needles):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 120_000)} {junk(rng, 5000)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        score_quality(
            add_conflicting_columns(make_documents_df(spark, texts), "score"),
            needles[2],
        )
    )
    scores = [row.score for row in rows]
    n = len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in scores) and scores[n] < 0.5
    assert scores[:n] == pytest.approx(scores[-n:])
    assert [sum(row.attention) for row in rows] == pytest.approx([1] * len(rows))
    assert score_quality(make_documents_df(spark, []), needles[2]).count() == 0


@pytest.mark.parametrize(
    "labels, max_words, expected",
    [([], 9, 1), ([(0, 0)], 9, 0), ([(0, 0), (1, 1)], 2, 0)],
)
def test_score_is_constant_when_sample_lacks_a_class(
    spark, labels, max_words, expected
):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [None, "over the word bound"]), "label", "draw"
    )
    model = fit_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_words=max_words
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        expected
    ] * 2
