"""Helpers for running vectorized code on size-bounded Arrow slices inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starforge.functions.quoting import identifier
from starforge.llm.arrays import get_run_offsets

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Vectorized code uses tens of times its input size in memory, and is fastest when that fits in cache.
MAX_SLICE_BYTES = 2**19

Columns = Mapping[str, np.ndarray | pa.Array | list]


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each one text plus at most ``MAX_SLICE_BYTES``."""
    for start, end in iter_slice_bounds(byte_lengths(texts), MAX_SLICE_BYTES):
        yield texts[start:end]


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose total size, excluding the first item, is at most ``limit``."""
    return pairwise(get_run_offsets(np.cumsum(sizes) // limit).tolist())


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def add_text_columns(
    df: DataFrame,
    text_col: str,
    compute_fn: Callable[[pa.Array], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute_fn`` to each slice of ``text_col``.

    Only ``text_col`` is sent to the Python workers. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(compute_fn, iter_text_slices(batch)):
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    struct_col = arrow_udf(process_batches, schema)(
        col(identifier(text_col)).cast("string")
    )
    return add_struct_fields(df, struct_col, schema.names)


def add_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns with the same names."""
    replaced_names = {name.lower() for name in field_names}
    retained_cols = [
        identifier(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*retained_cols, inline(array(struct_col)))


def peek_task_id(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int | None, Iterator[pa.RecordBatch]]:
    """Return the first ``task`` value (None for empty input) and an iterator over all batches."""
    peeked = list(islice(batches, 1))

    def replay_batches() -> Iterator[pa.RecordBatch]:
        # Pop the first batch instead of holding a reference so its memory can be freed.
        while peeked:
            yield peeked.pop()
        yield from batches

    return peeked[0]["task"][0].as_py() if peeked else None, replay_batches()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = get_run_offsets(combined[key].to_numpy())[-2]
        pending = [combined[last_run_start:]]
        if last_run_start:
            yield combined[:last_run_start]
    yield from pending
