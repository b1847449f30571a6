"""A word-level probabilistic suffix tree, stored as one table per depth.

See Ron, Singer and Tishby, "The Power of Amnesia" (1996). A state is a context, and its parent is
the same context without its oldest token. Level ``d`` holds the frequent n-grams of ``d + 1``
tokens. Each n-gram is both a prediction given its first ``d`` tokens and a context for the next
level. Its key hashes the keys of its ``context`` (all tokens but the last) and its ``suffix`` (all
tokens but the first).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starforge.llm.arrays import get_element_indices
from starforge.llm.counting import pair_keys
from starforge.llm.words import Words
from starforge.sinks.scratch import materialize

# End-of-text token, also used as the context of a text's first word. Word tokens are word hashes.
END_TOKEN = 0

# Smoothing: the absolute discount per stored count, and the pseudo-count of the parent prior.
_DISCOUNT, _PRIOR = 0.9, 20.0


class TokenizedTexts:
    """Lowercased word tokens for a batch of texts, with ``END_TOKEN`` appended to each text."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts, lower_case=True)
        self.keys = np.insert(words.hashes.view(np.int64), words.bounds[1:], END_TOKEN)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        _, self.places = get_element_indices(np.diff(self.bounds))

    def runs(self, n_levels: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the key of the n-gram ending at each token and an in-bounds mask."""
        keys = self.keys
        for depth in range(n_levels):
            if depth:
                keys = pair_keys(np.roll(keys, 1), keys)
            yield keys, self.fits(depth)

    def fits(self, depth: int) -> np.ndarray:
        """Flag tokens with ``depth`` tokens of context, counting the preceding ``END_TOKEN``."""
        return self.places >= depth - 1


def build_next_level(level: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Build the next level from n-gram counts, adding ``probability`` and ``inherited``.

    ``inherited`` is the probability of the same token in the parent context.
    """
    suffixes = level.selectExpr("key AS suffix", "probability AS inherited")
    contexts = level.selectExpr("key AS context", "suffix AS parent", "count AS total")
    smoothed = col("count") - _DISCOUNT + _PRIOR * col("inherited")
    joined = ngram_counts.join(suffixes, "suffix").join(contexts, "context")
    return joined.withColumn("probability", smoothed / (col("total") + _PRIOR))


def prune_contexts(
    levels: Sequence[DataFrame], min_divergence: float
) -> list[DataFrame]:
    """Return, per level from 1, the contexts above ``min_divergence`` and their suffixes."""
    states: list[DataFrame] = []
    for level in reversed(levels[1:]):
        contexts = _compute_context_stats(level)
        is_retained = col("divergence") > min_divergence
        if states:
            required_parents = (
                states[0].selectExpr("parent AS context", "true AS needed").distinct()
            )
            contexts = contexts.join(required_parents, "context", "left")
            is_retained |= col("needed").isNotNull()
        retained = contexts.filter(is_retained).select(
            "context", "parent", "total", "backoff"
        )
        states.insert(0, materialize(retained, "states"))
    return states


def compute_ngram_weights(
    levels: Sequence[DataFrame], states: Sequence[DataFrame]
) -> list[DataFrame]:
    """Return, per level, the ``key``, ``count`` and weights of each n-gram that affects a score.

    ``base`` is the log10 numerator of a token's root probability, and 0 for longer n-grams.
    ``gain`` is the contribution of the states. Every suffix of a state is a state, so a token's
    probability is its root probability times one factor per preceding state: the state's backoff
    weight or, for a token stored under that state, the ratio to the parent's probability. A state
    is always followed by a token, so the backoff weight is applied to the state's own n-gram and
    canceled out in the n-grams stored under it.
    """
    weights = [
        levels[0].selectExpr("key", "count", "log10(count + 1) AS base", "0D AS gain")
    ]
    agg_exprs = [
        F.max("count").alias("count"),
        *(F.sum(name).alias(name) for name in ("base", "gain")),
    ]
    for level, retained in zip(levels[1:], states):
        backoffs = retained.selectExpr("context", "total", "0D", "log10(backoff)")
        weights[-1] = weights[-1].union(backoffs).groupBy("key").agg(*agg_exprs)
        ratios = level.selectExpr(
            "key", "count", "context", "probability / inherited AS ratio"
        )
        retained_ngrams = ratios.join(retained.select("context", "backoff"), "context")
        gain_expr = "log10(ratio / backoff) AS gain"
        weights.append(
            retained_ngrams.selectExpr("key", "count", "0D AS base", gain_expr)
        )
    return weights


def _compute_context_stats(level: DataFrame) -> DataFrame:
    """Compute statistics for each context that has at least one stored token.

    ``backoff`` scales the parent's probability of tokens that are not stored, so the distribution
    sums to 1. ``divergence`` is the log-likelihood gain per stored token.
    """
    stats = level.groupBy("context").agg(
        expr("max(parent) AS parent"),
        expr("max(total) AS total"),
        expr("(1 - sum(probability)) / (1 - sum(inherited)) AS backoff"),
        expr("sum(count * ln(probability / inherited)) AS gain"),
        expr("max(total) - sum(count) AS unlisted"),
        expr("count(*) AS n_listed"),
    )
    return stats.withColumn(
        "divergence", expr("(gain + unlisted * ln(backoff)) / n_listed")
    )
