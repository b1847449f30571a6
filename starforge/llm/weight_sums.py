"""Exact sums of weights over lists of keys, when neither side fits in a single task's memory.

Both sides are shuffled into hash buckets by key as rows of arrays, and the partial sums are
shuffled back in the same format. A task holds one bucket's weights in memory and streams the key
lists, so hot keys need no extra memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, size

from starforge.llm.arrays import to_list_array, hash64, get_run_offsets, sum_lists
from starforge.llm.batches import iter_slice_bounds
from starforge.llm.buckets import BucketPass, run_in_passes

_KEYS_PER_BUCKET = 2_000_000
_KEYS_PER_BLOCK = 2_000_000
_MAX_PASSES = 4


def sum_weights(key_lists: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum each weight column over the ``keys`` of each ``row`` in ``key_lists``, with duplicates.

    ``row`` is a unique bigint. ``weights`` has a ``key`` column, and its other columns are doubles.
    Unmatched keys contribute nothing, and rows with no matching key are omitted. Both inputs are
    scanned several times, so they should be materialized.
    """
    names = [name for name in weights.columns if name != "key"]
    key_lists = key_lists.select("row", "keys").where("size(keys) > 0")
    n_keys = (key_lists.agg(F.sum(size("keys"))).first()[0] or 0) + weights.count()
    array_fields = ", ".join(f"{name} array<double>" for name in names)
    double_fields = ", ".join(f"{name} double" for name in names)

    def run_pass(current: BucketPass) -> DataFrame:
        bucketed_weights = weights.mapInArrow(
            partial(_bucket_weights, current, names),
            f"bucket bigint, keys array<bigint>, {array_fields}",
        )
        bucketed_lookups = key_lists.mapInArrow(
            partial(_bucket_lookup_keys, current),
            "bucket bigint, keys array<bigint>, rows array<bigint>, times array<int>, block bigint",
        )
        combined = bucketed_weights.unionByName(
            bucketed_lookups, allowMissingColumns=True
        ).repartition("bucket")
        partial_sums = combined.sortWithinPartitions(
            "bucket", asc_nulls_first("block")
        ).mapInArrow(
            partial(_compute_partial_sums, names),
            f"block bigint, rows array<bigint>, {array_fields}",
        )
        return partial_sums.groupBy("block").applyInArrow(
            merge_partial_sums, f"row bigint, {double_fields}"
        )

    def merge_partial_sums(block: pa.Table) -> pa.Table:
        codes, row_ids = pd.factorize(_flatten_to_numpy(block["rows"]))
        sums = {
            name: np.bincount(codes, _flatten_to_numpy(block[name])) for name in names
        }
        return pa.table({"row": row_ids, **sums})

    pass_sums = run_in_passes(run_pass, n_keys // _KEYS_PER_BUCKET + 1, _MAX_PASSES)
    return pass_sums.groupBy("row").agg(*(F.sum(name).alias(name) for name in names))


def _bucket_weights(
    current: BucketPass, names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group weights by bucket, buffering input batches to avoid emitting short arrays."""
    buffer: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        keys = combined["key"].to_numpy()
        values = (combined[name].to_numpy() for name in names)
        return current.pack(keys, {"keys": keys, **dict(zip(names, values))})

    for batch in batches:
        buffer.append(batch.filter(current.takes(batch["key"].to_numpy())))
        if sum(map(len, buffer)) * (1 + len(names)) >= _KEYS_PER_BLOCK:
            yield flush()
    if buffer:
        yield flush()


def _bucket_lookup_keys(
    current: BucketPass, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each row's distinct keys and their counts (``times``) by bucket and row ``block``."""
    for batch in batches:
        sizes = pc.list_value_length(batch["keys"]).to_numpy()
        for start, end in iter_slice_bounds(sizes, _KEYS_PER_BLOCK):
            block_row_ids = batch["row"][start:end].to_numpy()
            keys = _flatten_to_numpy(batch["keys"][start:end])
            in_pass = current.takes(keys)
            keys = keys[in_pass]
            row_ids = np.repeat(block_row_ids, sizes[start:end])[in_pass]

            order = np.argsort(keys + hash64(row_ids).view(np.int64))
            is_new_group = (np.diff(keys[order]) != 0) | (np.diff(row_ids[order]) != 0)
            group_starts = np.flatnonzero(np.append(True, is_new_group)[: len(keys)])
            counts = np.zeros(len(keys), np.int32)
            counts[order[group_starts]] = np.diff(group_starts, append=len(keys))

            has_count = counts > 0
            columns = {
                "keys": keys[has_count],
                "rows": row_ids[has_count],
                "times": counts[has_count],
            }
            packed = current.pack(columns["keys"], columns)
            yield packed.append_column(
                "block", pa.array(np.full(len(packed), block_row_ids[0]))
            )


def _compute_partial_sums(
    names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-row partial sums by block and bucket. A bucket's weights must sort first."""
    entries = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for _, bucket in groupby(entries, lambda entry: entry["bucket"][0].as_py()):
        key_index = pd.Index([], dtype=np.int64)
        for is_lookup, group in groupby(
            bucket, lambda entry: entry["block"][0].is_valid
        ):
            if not is_lookup:
                weight_table = pa.Table.from_batches(group)
                codes, key_index = pd.Index(
                    _flatten_to_numpy(weight_table["keys"])
                ).factorize()
                weights = [
                    np.bincount(codes, _flatten_to_numpy(weight_table[name]))
                    for name in names
                ]
                continue
            for lookup in group:
                codes = key_index.get_indexer(_flatten_to_numpy(lookup["keys"]))
                matched = codes >= 0
                if matched.any():
                    row_ids, counts = (
                        _flatten_to_numpy(lookup[name])[matched]
                        for name in ("rows", "times")
                    )
                    offsets = get_run_offsets(row_ids)
                    sums = (
                        sum_lists(column[codes[matched]] * counts, offsets)
                        for column in weights
                    )
                    list_arrays = [
                        to_list_array(values, [0, len(values)])
                        for values in (row_ids[offsets[:-1]], *sums)
                    ]
                    yield pa.record_batch(
                        [lookup["block"], *list_arrays], ["block", "rows", *names]
                    )


def _flatten_to_numpy(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()
