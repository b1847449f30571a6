"""Multi-pattern search over word sequences.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with words as the
symbols. The block of words at the cursor determines how far the cursor can shift without skipping
the end of a pattern. When the shift is zero, the block's hash selects the candidate patterns.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from starforge.llm.arrays import get_element_indices, get_run_offsets
from starforge.llm.words import Words

_BLOCK_WORDS = 2

# Words scanned per cursor. All cursors of a slice advance together in one vectorized step.
_LANE_WORDS = 128

_SLOTS_PER_BLOCK = 16
_BLOCK_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BITS = np.uint64(32)


class WuManber:
    """Shift and hash tables for the ``length``-word patterns at ``start_positions`` in ``source``.

    The shortest pattern bounds every shift, so each pattern length needs its own tables.
    """

    def __init__(self, source: Words, start_positions: np.ndarray, length: int) -> None:
        self.length = length
        self._block = min(_BLOCK_WORDS, length)
        self._spellings = source.spelled(np.arange(len(source)))

        # Deduplicate the patterns. The source positions of each one are stored contiguously.
        pattern_hashes = source.window_hashes(length)[start_positions]
        order = np.argsort(pattern_hashes)
        self._places = start_positions[order]
        self._place_bounds = get_run_offsets(pattern_hashes[order])
        self._starts = self._places[self._place_bounds[:-1]]

        max_shift = length - self._block + 1
        n_slots = _SLOTS_PER_BLOCK * min(len(source), len(self._starts) * max_shift) + 1
        self._shifts = np.full(n_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[
                self._slots(source.hashes, self._starts + length - 1 - shift)
            ] = shift

        keys = self._bucket_keys(source.hashes, self._starts)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, including overlapping ones."""
        starts = self.stops(words.hashes) - self.length + 1
        starts = starts[words.remaining[starts] >= self.length]

        keys = self._bucket_keys(words.hashes, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        candidate_indices, bucket_offsets = get_element_indices(
            np.searchsorted(self._keys, keys, side="right") - bucket_starts
        )
        starts = starts[candidate_indices]
        pattern_ids = self._bucketed[bucket_starts[candidate_indices] + bucket_offsets]

        word_offsets = np.arange(self.length)
        candidate_words = words.spelled(np.add.outer(starts, word_offsets).ravel())
        pattern_words = self._spellings.take(
            np.add.outer(self._starts[pattern_ids], word_offsets).ravel()
        )
        is_equal = pc.equal(candidate_words, pattern_words).to_numpy(
            zero_copy_only=False
        )
        is_match = is_equal.reshape(-1, self.length).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions where a pattern may end. The shift table skips most of the others."""
        cursors = np.arange(self.length - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def places_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``pattern_ids`` and the start position of each source occurrence."""
        run_starts = self._place_bounds[pattern_ids]
        pattern_indices, run_offsets = get_element_indices(
            self._place_bounds[pattern_ids + 1] - run_starts
        )
        return pattern_indices, self._places[run_starts[pattern_indices] + run_offsets]

    def _slots(self, hashes: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        """Return the shift table slots of the blocks that end at ``end_positions``."""
        block_hashes = hashes[end_positions]
        for offset in range(1, self._block):
            block_hashes = (
                block_hashes * _BLOCK_HASH_MULTIPLIER + hashes[end_positions - offset]
            )
        return block_hashes % np.uint64(len(self._shifts))

    def _bucket_keys(
        self, hashes: np.ndarray, start_positions: np.ndarray
    ) -> np.ndarray:
        """Pack the bucket (the last block's slot) and the first word's hash prefix into one key."""
        buckets = self._slots(hashes, start_positions + self.length - 1)
        return (buckets << _PREFIX_BITS) | (hashes[start_positions] >> _PREFIX_BITS)
