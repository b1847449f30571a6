"""Multi-pass shuffle of 64-bit keys, processing a subset of the hash buckets in each pass.

The keys of a corpus are larger than its compressed text. Materializing each pass before starting
the next means a job only needs enough disk space for one pass's shuffle data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.frames import union_all
from starforge.llm.arrays import to_list_array, hash64, get_run_offsets
from starforge.sinks.scratch import materialize

# Fewer buckets would leave cores idle and would not justify the overhead of a separate pass.
_BUCKETS_PER_PASS = 8


@dataclass(frozen=True)
class BucketPass:
    """One of ``n_passes`` passes, each covering a disjoint subset of ``n_buckets`` hash buckets."""

    number: int
    n_passes: int
    n_buckets: int

    def takes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys whose buckets are assigned to this pass."""
        return self._buckets(keys) % self.n_passes == self.number

    def pack(
        self, keys: np.ndarray, columns: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Return one row per ``bucket``, collecting each column into a list in input order."""
        buckets = self._buckets(keys)
        order = np.argsort(buckets, kind="stable")
        offsets = get_run_offsets(buckets[order])
        list_columns = {
            name: to_list_array(values[order], offsets)
            for name, values in columns.items()
        }
        return pa.record_batch(
            {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **list_columns}
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (hash64(keys) % np.uint64(self.n_buckets)).astype(
            np.min_scalar_type(self.n_buckets)
        )


def run_in_passes(
    job: Callable[[BucketPass], DataFrame], n_buckets: int, max_passes: int
) -> DataFrame:
    """Run ``job`` in passes that cover each bucket exactly once, and union the materialized results."""
    n_passes = min(math.ceil(n_buckets / _BUCKETS_PER_PASS), max_passes)
    passes = (
        BucketPass(pass_index, n_passes, n_buckets) for pass_index in range(n_passes)
    )
    return union_all(materialize(job(bucket_pass), "pass") for bucket_pass in passes)
