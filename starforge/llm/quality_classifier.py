"""Document quality scoring with attention-based multiple-instance learning.

A label indicates whether a document is good, but not which part made it bad. Each document is
therefore treated as a bag of passages, and the network in ``attention`` learns from the labels
which passages to attend to. A few bad passages can then give a long document a low score, whereas
mean pooling would mask them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from starforge.llm.arrays import to_list_array
from starforge.llm.attention import AttentionNetwork, train
from starforge.llm.batches import Columns, add_text_columns
from starforge.llm.passages import BAG_SCHEMA, PassageBags
from starforge.llm.sampling import sample_labelled_documents
from starforge.sinks.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class QualityModel:
    """A trained network (about 1 MB), or a constant score if there were fewer than two classes."""

    passage_words: int
    network: AttentionNetwork | None
    constant_score: float = 1.0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_words: int = 6_000_000,
    passage_words: int = 48,
    steps: int = 500,
) -> QualityModel:
    """Train on a sample from ``sample_labelled_documents``, where label 1 means good quality.

    The sample is capped at ``max_documents`` documents and ``max_words`` words, and less than four
    bytes per word are collected to the driver. If the sample has only one class, the model scores
    every document with that label. If the sample is empty, every document scores 1.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return PassageBags.of_texts(texts, passage_words).as_columns()

    with scratch_scope(documents.sparkSession):
        sample_df = sample_labelled_documents(documents, labels, max_documents)
        encoded_df = add_text_columns(sample_df, "text", encode_batch, BAG_SCHEMA).drop(
            "text"
        )
        table = (
            _limit_to_word_budget(materialize(encoded_df, "bags"), max_words)
            .toArrow()
            .sort_by("draw")
        )

    train_labels = table["label"].to_numpy()
    if len(set(train_labels)) < 2:
        return QualityModel(passage_words, None, float(train_labels.min(initial=1)))
    return QualityModel(
        passage_words, train(PassageBags.of_table(table), train_labels, steps)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``attention``, the weight of each passage in ``text``.

    The score depends only on the document's full text. Null or empty text is treated as a single
    empty passage. All rows are preserved, including duplicates, and existing columns with the same
    names are overwritten. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> Columns:
        bags = PassageBags.of_texts(texts, model.passage_words)
        if model.network is None:
            bag_sizes = np.diff(bags.bounds)
            scores = np.full(len(texts), model.constant_score)
            weights = np.repeat(1 / bag_sizes, bag_sizes)
        else:
            result = model.network.evaluate(bags)
            scores, weights = result.scores, result.attention
        return {"score": scores, "attention": to_list_array(weights, bags.bounds)}

    return add_text_columns(
        documents, "text", score_batch, "score double, attention array<double>"
    )


def _limit_to_word_budget(sample_df: DataFrame, max_words: int) -> DataFrame:
    """Keep the documents with the lowest ``draw`` values, up to ``max_words`` words in total."""
    eligible_df = sample_df.withColumn("n_words", size("buckets")).filter(
        col("n_words") <= max_words
    )
    word_counts = eligible_df.select("draw", "n_words").toArrow().sort_by("draw")
    within_budget = np.cumsum(word_counts["n_words"].to_numpy()) <= max_words
    return eligible_df.filter(
        col("draw")
        <= int(word_counts["draw"].to_numpy()[within_budget].max(initial=-1))
    )
