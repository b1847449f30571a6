"""Deterministic, size-limited sampling of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from starforge.sinks.scratch import materialize

_SAMPLING_HASH_RANGE = 2**62


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the ``text``, ``label`` and ``draw`` of at most ``max_documents`` documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); nulls and other values are ignored. Documents
    are deduplicated by ID, and conflicting labels resolve to 0. ``draw`` is a hash of the ID and
    the lowest values are selected, so the sample is independent of partitioning.
    """
    valid_labels_df = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    matched_df = valid_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    labelled_df = materialize(
        matched_df.groupBy("doc_id").agg(F.min("label").alias("label")), "labelled"
    )

    # Prefilter by hash so that each task does not emit its own max_documents candidates.
    fraction = min(1.0, (2 * max_documents + 100) / max(labelled_df.count(), 1))
    hashed_df = labelled_df.withColumn(
        "draw", pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    )
    sample_df = (
        hashed_df.filter(col("draw") <= int(fraction * _SAMPLING_HASH_RANGE))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
