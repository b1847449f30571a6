"""Tests for the probabilistic suffix tree, checked against a dict-based reference model."""

import math
import random
import time
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starforge.llm.language_model import fit_language_model, score_texts
from starforge.llm.weight_sums import sum_weights
from starforge.sinks.scratch import new_scratch_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    lower,
    prose,
    table,
    add_conflicting_columns,
    words_of,
)

END_TOKEN = " "


class ReferenceContextTree:
    def __init__(self, texts, max_context=3, min_count=4):
        self.max_context = max_context
        self.counts = Counter()
        for text in texts:
            for context, token in self.steps(text):
                self.counts.update(
                    (*context[i:], token) for i in range(len(context) + 1)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.denominator = sum(unigram_counts) + len(unigram_counts) + 1
        self.listed = defaultdict(list)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.listed[ngram[:-1]].append(ngram[-1])
        self.backoffs = {context: self.backoff(context) for context in self.listed}
        retained_contexts = [
            ctx
            for ctx in self.listed
            if self.divergence(ctx) > math.log(sum(unigram_counts)) / 2
        ]
        self.states = {
            context[i:] for context in retained_contexts for i in range(len(context))
        }

    def steps(self, text):
        tokens = [END_TOKEN, *words_of(lower(text)), END_TOKEN]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.max_context) : i]), tokens[i]

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.denominator
        parent_prob = self.probability(context[1:], token)
        if token in self.listed[context]:
            smoothed_count = self.counts[(*context, token)] - 0.9 + 20 * parent_prob
            return smoothed_count / (self.counts[context] + 20)
        return self.backoffs[context] * parent_prob

    def backoff(self, context):
        remaining_mass, parent_remaining_mass = (
            1 - sum(self.probability(ctx, token) for token in self.listed[context])
            for ctx in (context, context[1:])
        )
        return remaining_mass / parent_remaining_mass

    def divergence(self, context):
        counts = {
            token: self.counts[(*context, token)] for token in self.listed[context]
        }
        gain = (self.counts[context] - sum(counts.values())) * math.log(
            self.backoffs[context]
        )
        for token, count in counts.items():
            ratio = self.probability(context, token) / self.probability(
                context[1:], token
            )
            gain += count * math.log(ratio)
        return gain / len(counts)

    def score(self, text):
        n_tokens = n_known = base_score = score = 0
        for context, token in self.steps(text):
            while context and context not in self.states:
                context = context[1:]
            n_tokens = n_tokens + 1
            n_known = n_known + (self.counts[token,] > 0)
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(context, token))
        return n_tokens, n_known, base_score, score


def generate_phrase_texts(rng, n_phrases):
    """Generate text with fixed phrases where the word after "to the" depends on the word before."""
    phrases = ["Back to the start", "down to the sea", "over and out"]
    return " ".join(f"{prose(rng, 3)} {rng.choice(phrases)}" for _ in range(n_phrases))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        generate_phrase_texts(rng, rng.randrange(20)) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 5


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        add_conflicting_columns(make_documents_df(spark, training), "key", "count")
    )


def test_states_and_scores_match_reference_tree(spark, training, model):
    reference = ReferenceContextTree(training)
    rng = random.Random(2)
    assert model.n_states == [
        sum(len(state) == n for state in reference.states) for n in (1, 2, 3)
    ]
    texts = [
        *training[:20],
        *EDGE_CASE_TEXTS,
        "never seen",
        generate_phrase_texts(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        score_texts(
            add_conflicting_columns(make_documents_df(spark, texts), "row", "score"),
            model,
        )
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference.score(text)) for text in texts
    ]


def test_model_beats_unigram_baseline_on_unseen_text_and_uses_long_contexts(
    spark, model
):
    texts = [
        generate_phrase_texts(random.Random(3), 200),
        "x back to the start",
        "x back to the sea",
    ]
    unseen, correct, incorrect = collect_sorted_by_id(
        score_texts(make_documents_df(spark, texts), model)
    )
    assert unseen.score > 0.8 * unseen.base_score
    assert correct.score > incorrect.score + 1


def test_prunes_uninformative_contexts(spark):
    rng = random.Random(4)
    noise = [" ".join(rng.choices("abcdef", k=5000)) for _ in range(4)]
    assert fit_language_model(make_documents_df(spark, noise)).n_states == [0, 0, 0]


def test_learns_phrase_seen_four_times_in_large_corpus(spark):
    filler_df = spark.range(900).selectExpr("repeat('a ', 10000) AS text")
    phrase_df = make_documents_df(spark, ["hocus pocus"] * 4).select("text")
    large_model = fit_language_model(filler_df.union(phrase_df))
    assert large_model.n_tokens > 9_000_000
    correct, incorrect = collect_sorted_by_id(
        score_texts(
            make_documents_df(spark, ["hocus pocus", "pocus hocus"]), large_model
        )
    )
    assert correct.base_score == pytest.approx(incorrect.base_score)
    assert correct.score > incorrect.score + 10


@pytest.mark.parametrize("n_held", [0, 100])
def test_scores_are_independent_of_task_memory_limits(
    spark, training, monkeypatch, n_held
):
    monkeypatch.setattr("starforge.llm.language_model._RUNS_IN_TASKS", n_held)
    monkeypatch.setattr("starforge.llm.key_filter._MAX_CELLS", 1)
    reference = ReferenceContextTree(training)
    fitted_model = fit_language_model(make_documents_df(spark, training))
    texts = [*training[:20], *EDGE_CASE_TEXTS, "never seen"]
    rows = collect_sorted_by_id(
        score_texts(make_documents_df(spark, texts), fitted_model)
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference.score(text)) for text in texts
    ]


def test_scores_are_independent_of_number_of_passes(spark, training, monkeypatch):
    monkeypatch.setattr("starforge.llm.language_model._RUNS_IN_TASKS", 10)
    monkeypatch.setattr("starforge.llm.language_model._TEXT_BYTES_PER_BUCKET", 5000)
    monkeypatch.setattr("starforge.llm.weight_sums._KEYS_PER_BUCKET", 50)
    monkeypatch.setattr("starforge.llm.weight_sums._KEYS_PER_BLOCK", 300)
    reference = ReferenceContextTree(training)
    fitted_model = fit_language_model(make_documents_df(spark, training))
    texts = [*training[:20], *EDGE_CASE_TEXTS, "never seen"]
    rows = collect_sorted_by_id(
        score_texts(make_documents_df(spark, texts), fitted_model)
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference.score(text)) for text in texts
    ]


def test_sum_weights_handles_duplicate_and_unknown_keys(spark):
    key_lists = [(0, [7] * 50_000 + [-8, 9]), (1, []), (2, [9]), (3, [-8, 7, -8])]
    key_lists = table(spark, key_lists, "row bigint, keys array<bigint>")
    weights_df = table(
        spark, [(7, 0.5), (-8, 2.0), (10, 4.0)], "key bigint, weight double"
    )
    assert dict(sum_weights(key_lists, weights_df).collect()) == {0: 25_002.0, 3: 4.5}


def test_fit_leaves_only_model_files_on_disk(spark, training):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(directory) for directory in block_manager.localDirsString()]

    def list_data_files():
        shuffle_files = [
            file
            for directory in local_dirs
            for file in directory.glob("*/shuffle_*.data")
        ]
        return {*shuffle_files, *scratch_dir.rglob("*.parquet")}

    files_before = list_data_files()
    fitted_model = fit_language_model(make_documents_df(spark, training))
    model_files = [
        file
        for df in (fitted_model.weights, *fitted_model.states)
        for file in df.inputFiles()
    ]
    expected_files = {Path(urlparse(file).path) for file in model_files}
    deadline = time.monotonic() + 5
    while (
        list_data_files() - files_before != expected_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert list_data_files() - files_before == expected_files


def test_handles_empty_input_and_null_or_duplicate_ids(spark, model):
    assert score_texts(make_documents_df(spark, []), model).count() == 0
    input_df = table(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id bigint, text string"
    )
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert collect_sorted_by_id(score_texts(input_df, empty_model)) == [
        (None, 3, 0, 0, 0),
        *[(1, 1, 0, 0, 0)] * 2,
    ]
