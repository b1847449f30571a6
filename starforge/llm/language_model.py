"""Train a probabilistic suffix tree language model on a full corpus and use it to score texts.

The tree is built level by level from exact corpus-wide counts. Its levels and states scale with the
corpus, so they remain DataFrames. Tasks hold only the weights of the most frequent n-grams and a
size-capped Bloom filter; all other n-grams are joined to their weights in a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
)

from starforge.frames import union_all
from starforge.llm.arrays import to_list_array, sizes_to_offsets, sum_lists
from starforge.llm.batches import Columns, add_text_columns
from starforge.llm.counting import count_keys
from starforge.llm.key_filter import BloomFilter, key_filter
from starforge.llm.suffix_tree import (
    TokenizedTexts,
    build_next_level,
    prune_contexts,
    compute_ngram_weights,
)
from starforge.llm.weight_sums import sum_weights
from starforge.sinks.formats import PARQUET
from starforge.sinks.scratch import (
    materialize,
    releasing_shuffles,
    new_scratch_path,
    scratch_scope,
)

# A word plus its separator is at least two bytes, so a bucket holds at most four million keys.
_TEXT_BYTES_PER_BUCKET = 8 * 2**20

# Counting a level in two passes halves its shuffle files, at the cost of scanning the texts twice.
_PASSES_PER_LEVEL = 2

# Maximum number of n-gram weights cached in tasks. Reduces shuffle size without affecting scores.
_RUNS_IN_TASKS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: states by context length (from 1), and weights for tokens and n-grams."""

    states: list[DataFrame]
    weights: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def n_states(self) -> list[int]:
        """Number of retained contexts of each length, starting at length 1."""
        return [level_states.count() for level_states in self.states]


def fit_language_model(
    documents: DataFrame,
    *,
    max_context: int = 3,
    min_count: int = 4,
    min_divergence: float | None = None,
) -> LanguageModel:
    """Fit a model with contexts of up to ``max_context`` tokens on each document's full ``text``.

    Tokens are lowercased words split on ASCII whitespace, plus one end-of-text token per text,
    including null and empty texts. An n-gram is a candidate if it occurs at least ``min_count``
    times, regardless of corpus size. A context is retained if its count times the Kullback-Leibler
    divergence from its parent exceeds ``min_divergence`` nats per next token it lists. The default
    is half the logarithm of the corpus size, as in the Bayesian information criterion. Duplicate
    rows are counted each time they occur.
    """
    spark = documents.sparkSession
    texts = documents.select(col("text").cast("string"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    count_ngrams = partial(
        count_keys, texts, n_buckets=n_bytes // _TEXT_BYTES_PER_BUCKET + 1
    )
    model_dir = new_scratch_path(spark, "language_model")

    def save_tables(tables: list[DataFrame], prefix: str) -> list[DataFrame]:
        return [
            PARQUET.save(df, f"{model_dir}/{prefix}-{i}") for i, df in enumerate(tables)
        ]

    # Only tables saved to the model directory outlive this block.
    with releasing_shuffles(spark), scratch_scope(spark):
        vocabulary = count_ngrams(
            lambda text_batch: [TokenizedTexts(text_batch).keys], ["word"]
        ).drop("word")
        n_tokens, n_distinct = vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

        unigram_prob = (col("count") + 1) / (n_tokens + n_distinct + 1)
        null_suffix = expr("bigint(NULL)")
        levels = [
            vocabulary.withColumns({"suffix": null_suffix, "probability": unigram_prob})
        ]
        for depth in range(1, max_context + 1):
            frequent = levels[-1].where(col("count") >= min_count)
            n_frequent = frequent.count()
            if not n_frequent:
                break
            get_candidates = partial(
                _get_candidate_keys, depth, key_filter(frequent, n_frequent)
            )
            path, key_columns = new_scratch_path(spark, "level"), ["context", "suffix"]
            with scratch_scope(spark):
                ngrams = count_ngrams(
                    get_candidates,
                    key_columns,
                    min_count=min_count,
                    max_passes=_PASSES_PER_LEVEL,
                )
                levels.append(PARQUET.save(build_next_level(frequent, ngrams), path))

        if min_divergence is None:
            min_divergence = math.log(max(n_tokens, 1)) / 2
        states = save_tables(prune_contexts(levels, min_divergence), "states")
        weights = union_all(
            save_tables(compute_ngram_weights(levels, states), "weights")
        )
    return LanguageModel(states, weights, n_tokens, n_distinct)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text, with each token conditioned on its longest
    retained context. ``base_score`` uses only the root unigram model, with add-one smoothing and a
    single token for all out-of-vocabulary words. ``n_known`` counts the tokens seen in training.

    A null or empty text consists of just the end-of-text token. A model fitted on an empty corpus
    has only the unknown token and scores every text as 0. Rows with null or duplicate ids are
    scored normally, and other columns are ignored.
    """
    weight_filter = key_filter(model.weights, model.weights.count())
    score_fn = partial(
        _score_batch,
        len(model.states) + 1,
        weight_filter,
        _collect_top_weights(model.weights),
    )
    schema = (
        "n_tokens bigint, n_known bigint, base double, gain double, rare array<bigint>"
    )
    scored = add_text_columns(
        documents.select("doc_id", "text"), "text", score_fn, schema
    )
    scored = scored.drop("text").withColumn("row", monotonically_increasing_id())
    scored = materialize(scored, "scored")

    weights = model.weights.selectExpr(
        "key",
        "double(base > 0) AS rare_known",
        "base AS rare_base",
        "gain AS rare_gain",
    )
    with releasing_shuffles(weights.sparkSession):
        rare_sums = sum_weights(scored.selectExpr("row", "rare AS keys"), weights)
    log_denominator = math.log10(model.n_tokens + model.n_distinct + 1)
    base_score = (
        expr("base + coalesce(rare_base, 0)") - col("n_tokens") * log_denominator
    )
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + coalesce(bigint(rare_known), 0) AS n_known"),
        base_score.alias("base_score"),
        (base_score + expr("gain + coalesce(rare_gain, 0)")).alias("score"),
    )


def _get_candidate_keys(
    depth: int, frequent: BloomFilter, texts: pa.Array
) -> list[np.ndarray]:
    """Return the context and suffix keys of a level's candidate n-grams.

    An n-gram can only be frequent if both its context and its suffix are.
    """
    tokens = TokenizedTexts(texts)
    *_, (suffixes, _) = tokens.runs(depth)
    maybe_frequent = frequent.passes(suffixes)
    positions = np.flatnonzero(
        maybe_frequent & np.roll(maybe_frequent, 1) & tokens.fits(depth)
    )
    return [suffixes[positions - 1], suffixes[positions]]


def _collect_top_weights(weights: DataFrame) -> pd.DataFrame:
    """Collect ``base`` and ``gain`` for the most frequent n-grams, indexed by key."""
    histogram = weights.groupBy("count").agg(count("*").alias("n")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n"].to_numpy()) > _RUNS_IN_TASKS
    ]
    top_weights = weights.where(col("count") > int(excluded_counts.max(initial=0)))
    return (
        top_weights.drop("count").toArrow().to_pandas().groupby("key", sort=False).sum()
    )


def _score_batch(
    n_levels: int, weighted: BloomFilter, held: pd.DataFrame, texts: pa.Array
) -> Columns:
    """Sum each text's n-gram weights cached in ``held``, and return the uncached keys."""
    tokens = TokenizedTexts(texts)
    levels = list(tokens.runs(n_levels))
    is_candidate = np.column_stack(
        [is_valid & weighted.passes(keys) for keys, is_valid in levels]
    )
    keys = np.column_stack([keys for keys, _ in levels])[is_candidate]
    offsets = sizes_to_offsets(
        sum_lists(is_candidate.ravel(), tokens.bounds * n_levels)
    )

    cache_indices = held.index.get_indexer(keys)
    is_cached = cache_indices >= 0
    cached_offsets = sizes_to_offsets(sum_lists(is_cached, offsets))
    base, gain = (
        held[name].to_numpy()[cache_indices[is_cached]] for name in ("base", "gain")
    )
    return {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": sum_lists(base > 0, cached_offsets),
        "base": sum_lists(base, cached_offsets),
        "gain": sum_lists(gain, cached_offsets),
        "rare": to_list_array(keys[~is_cached], offsets - cached_offsets),
    }
