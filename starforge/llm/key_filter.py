"""A Bloom filter for dropping keys that are definitely absent from a table before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_KEYS_PER_CELL, _MAX_CELLS = 4, 2**22

# Keys are already hashes. The low bits select a cell, and the six bits starting at each of these
# offsets select a bit within that cell.
_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most 32 MB, with no false negatives; false positives rise with load."""

    cells: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table."""
        cells = self.cells[keys & (len(self.cells) - 1)]
        mask = np.ones(len(keys), np.int64)
        for shift in _HASH_SHIFTS:
            mask &= cells >> ((keys >> shift) & 63)
        return mask.astype(bool)


def key_filter(table: DataFrame, n_keys: int) -> BloomFilter:
    """Build a Bloom filter over the ``key`` column of a table with ``n_keys`` rows."""
    cells = np.zeros(
        min(1 << (n_keys // _KEYS_PER_CELL).bit_length(), _MAX_CELLS), np.int64
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _HASH_SHIFTS
    )
    by_cell = table.groupBy(expr(f"int(key & {len(cells) - 1})").alias("cell"))
    cell_bits = by_cell.agg(expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return BloomFilter(cells)
