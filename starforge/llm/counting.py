"""Exact corpus-wide counts of 64-bit keys, such as hashed words or word pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starforge.llm.arrays import hash64, get_run_offsets, sum_lists
from starforge.llm.batches import iter_text_slices
from starforge.llm.buckets import BucketPass, run_in_passes

# Number of keys a task buffers before flushing their partial counts to the shuffle.
_KEYS_PER_FLUSH = 2_000_000


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each ordered pair of keys."""
    return hash64(hash64(first) + second.view(np.uint64)).view(np.int64)


def count_keys(
    texts: DataFrame,
    parts_of: Callable[[pa.Array], Sequence[np.ndarray]],
    names: Sequence[str],
    n_buckets: int,
    min_count: int = 1,
    max_passes: int = 1,
) -> DataFrame:
    """Return ``key``, ``count`` and key parts for keys seen at least ``min_count`` times.

    ``parts_of`` maps the ``text`` column to one array per entry in ``names``. A single part is used
    directly as the key; multiple parts are hashed with ``pair_keys``.

    Most keys are rare, so many remain after map-side aggregation. They are shuffled as one row of
    arrays per hash bucket instead of one row per key. A hot key contributes at most one entry per
    flush. The caller must choose ``n_buckets`` so that a bucket fits in memory. The texts are
    scanned up to ``max_passes`` times, each time for a subset of the buckets. The result is
    materialized.
    """

    def pre_aggregate(
        bucket_pass: BucketPass, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[Sequence[np.ndarray]] = []
        for batch in batches:
            for parts in map(parts_of, iter_text_slices(batch["text"])):
                indices = np.flatnonzero(bucket_pass.takes(reduce(pair_keys, parts)))
                buffer.append([part[indices] for part in parts])
                if sum(len(chunk[0]) for chunk in buffer) >= _KEYS_PER_FLUSH:
                    yield _flush(buffer, names, bucket_pass)
        if buffer:
            yield _flush(buffer, names, bucket_pass)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts, *parts = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("counts", *names)
        )
        keys = reduce(pair_keys, parts)
        order = np.argsort(keys)
        offsets = get_run_offsets(keys[order])
        totals = sum_lists(counts[order].astype(np.int64), offsets)
        is_frequent = totals >= min_count
        indices = order[offsets[:-1][is_frequent]]
        columns = [
            keys[indices],
            totals[is_frequent],
            *(part[indices] for part in parts),
        ]
        return pa.table(columns, ["key", "count", *names])

    array_fields = ", ".join(f"{name} array<bigint>" for name in names)
    scalar_fields = ", ".join(f"{name} bigint" for name in names)

    def run_pass(bucket_pass: BucketPass) -> DataFrame:
        schema = f"bucket bigint, counts array<int>, {array_fields}"
        by_bucket = texts.mapInArrow(
            partial(pre_aggregate, bucket_pass), schema
        ).groupBy("bucket")
        return by_bucket.applyInArrow(
            merge_counts, f"key bigint, count bigint, {scalar_fields}"
        )

    return run_in_passes(run_pass, n_buckets, max_passes)


def _flush(
    buffer: list[Sequence[np.ndarray]], names: Sequence[str], bucket_pass: BucketPass
) -> pa.RecordBatch:
    """Aggregate the buffered keys into one row per bucket and clear ``buffer``."""
    parts = [np.concatenate(arrays) for arrays in zip(*buffer)]
    keys = np.concatenate([reduce(pair_keys, chunk) for chunk in buffer])
    buffer.clear()
    order = np.argsort(keys)
    offsets = get_run_offsets(keys[order])
    unique_indices, counts = order[offsets[:-1]], np.diff(offsets).astype(np.int32)

    # Sort by the first key part to improve shuffle compression.
    order = np.argsort(parts[0][unique_indices])
    unique_indices = unique_indices[order]
    part_columns = {name: part[unique_indices] for name, part in zip(names, parts)}
    return bucket_pass.pack(
        keys[unique_indices], {"counts": counts[order], **part_columns}
    )
