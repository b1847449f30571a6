"""NumPy helpers for ragged arrays, stored as a flat array of values plus list offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct values never collide."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(_GOLDEN)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(_FIRST)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(_SECOND)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_element_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's parent list index and position within that list."""
    offsets = sizes_to_offsets(sizes)
    parent_indices = get_parent_indices(offsets)
    return parent_indices, np.arange(offsets[-1]) - offsets[parent_indices]


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0, and booleans count as 0 or 1."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def find_duplicates(
    hashes: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of hashes duplicated within a list: all occurrences, and all but one."""
    keys = hashes + hash64(parent_indices)
    order = np.argsort(keys)
    match_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[match_indices]] = True
    return is_duplicate, is_redundant


def get_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
