"""Detect benchmark text in a training corpus to prevent test data leakage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from starforge.frames import union_all
from starforge.llm.arrays import to_list_array, sizes_to_offsets, sum_lists
from starforge.llm.batches import Columns, add_text_columns
from starforge.llm.words import NON_ALPHANUMERIC, Words
from starforge.llm.wu_manber import WuManber
from starforge.operators.joins import left_join
from starforge.sinks.scratch import materialize

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` using a Wu-Manber search of all of ``text``.

    Words are sequences of digits, letters and non-ASCII characters; A to Z are lowercased. A window
    is ``window_words`` consecutive words from a benchmark item's ``text``, or the whole item if it
    is shorter. ``hit_words`` holds the zero-based positions of document words covered by a matching
    window. ``item_ids`` holds the distinct ids of the matched items, sorted as strings.

    Null text in either table has no words. Items with a null id can match but are omitted from
    ``item_ids``. All rows are preserved, including duplicates, and existing columns with the same
    name as an output column are overwritten.

    A benchmark of up to ``max_shard_bytes`` is sent to every task, avoiding a shuffle. A larger one
    is split into shards of about that size, each requiring one pass over the documents.
    """
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    items = items.filter("text <> ''")
    n_shards = (items.agg(F.sum(row_bytes)).first()[0] or 0) // max_shard_bytes + 1
    shard_key = pmod(xxhash64("item_id", "text"), lit(n_shards))
    shards = (
        _BenchmarkShard(
            items.filter(shard_key == shard_id).distinct().toArrow(), window_words
        )
        for shard_id in range(n_shards)
    )
    if n_shards == 1:
        return add_text_columns(documents, "text", next(shards).search, _MATCH_SCHEMA)
    return _search_in_passes(documents, shards)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all input columns."""
    rows = documents.select("text", struct("*").alias("row"))
    annotated = find_contamination(rows, benchmark, window_words=window_words)
    return annotated.filter("size(hit_words) = 0").select("row.*")


class _BenchmarkShard:
    """A shard of benchmark items, with one Wu-Manber search table per window length."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = _tokenize_words(items["text"].combine_chunks())
        lengths = np.minimum(np.diff(words.bounds), window_words)[words.owners]
        is_window_start = words.remaining >= lengths
        self._tables = [
            WuManber(
                words,
                np.flatnonzero(is_window_start & (lengths == length)),
                int(length),
            )
            for length in np.unique(lengths)
        ]
        ids = items["item_id"].to_pylist()
        self._ids = pa.array(sorted(set(ids) - {None}), pa.string())
        ranks = {item_id: rank for rank, item_id in enumerate(self._ids.to_pylist())}
        self._rank_of_word = np.array(
            [ranks.get(item_id, -1) for item_id in ids], np.int32
        )[words.owners]

    def search(self, texts: pa.Array) -> Columns:
        words = _tokenize_words(texts)
        is_hit = np.zeros(len(words), bool)
        doc_rank_pairs = [np.zeros((2, 0), np.int64)]
        for table in self._tables:
            starts, patterns = table.search(words)
            is_hit[np.add.outer(starts, np.arange(table.length))] = True
            doc_indices, patterns = np.unique([words.owners[starts], patterns], axis=1)
            match_indices, positions = table.places_of(patterns)
            doc_rank_pairs.append(
                [doc_indices[match_indices], self._rank_of_word[positions]]
            )

        doc_indices, ranks = np.unique(np.hstack(doc_rank_pairs), axis=1)
        n_items = np.bincount(doc_indices[ranks >= 0], minlength=len(texts))
        hits = np.flatnonzero(is_hit)
        hit_positions = (hits - words.bounds[words.owners[hits]]).astype(np.int32)
        return {
            "n_words": np.diff(words.bounds),
            "hit_words": to_list_array(
                hit_positions, sizes_to_offsets(sum_lists(is_hit, words.bounds))
            ),
            "item_ids": to_list_array(
                self._ids.take(ranks[ranks >= 0]), sizes_to_offsets(n_items)
            ),
        }


def _tokenize_words(texts: pa.Array) -> Words:
    return Words(texts, NON_ALPHANUMERIC, lower_case=True)


def _search_in_passes(
    documents: DataFrame, shards: Iterator[_BenchmarkShard]
) -> DataFrame:
    """Materialize each shard's hits by text digest, merge them and join back to the documents."""
    digest = sha2(col("text").cast("string"), 256).alias("digest")
    shard_hits = []
    for shard in shards:
        annotated = add_text_columns(
            documents.select("text"), "text", shard.search, _MATCH_SCHEMA
        )
        hits = annotated.filter("size(hit_words) > 0").select(
            digest, "hit_words", "item_ids"
        )
        shard_hits.append(materialize(hits.distinct(), "hits"))
    merged_hits = (
        union_all(shard_hits)
        .groupBy("digest")
        .agg(
            *[
                sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
                for name in ("hit_words", "item_ids")
            ]
        )
    )

    def count_words(texts: pa.Array) -> Columns:
        return {"n_words": np.diff(_tokenize_words(texts).bounds)}

    with_word_counts = add_text_columns(
        documents, "text", count_words, "n_words bigint"
    )
    joined = left_join(
        with_word_counts.select(digest, struct("*").alias("row")),
        merged_hits,
        ["digest"],
    )
    row = col("row")
    for name in ("hit_words", "item_ids"):
        row = row.withField(name, coalesce(name, array()))
    return joined.select(row.alias("row")).select("row.*")
