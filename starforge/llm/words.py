"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts.

Words, lines and n-grams are compared by 64-bit hash, with a pairwise collision probability of
about 2 ** -64.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from starforge.llm.arrays import (
    sizes_to_offsets,
    get_element_indices,
    hash64,
    get_parent_indices,
    sum_lists,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """Word spans for a batch of texts. A null text has no words.

    ``data`` holds the newline-terminated texts, and ``text_bounds`` holds their byte offsets. Word
    ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]`` up to
    ``bounds[t + 1]``. Lowercasing applies only to ASCII letters.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITESPACE,
        *,
        lower_case: bool = False,
    ) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*encoded, b""])
        self.data = joined.lower() if lower_case else joined
        self.text_bounds = sizes_to_offsets([len(text) + 1 for text in encoded])

        in_word = self.data.translate(
            bytes(code not in separators for code in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(in_word, bool), prepend=False)
        )
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return get_parent_indices(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.owners] - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = np.zeros(len(self), np.uint64)
        for offset, multiplier in enumerate(hash64(np.arange(size)) | np.uint64(1)):
            shifted = self.hashes[offset:] * multiplier
            shifted[self.remaining[: len(shifted)] <= offset] = 0
            ngram_hashes[: len(shifted)] += shifted
        return ngram_hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(2 * indices)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return hash64(
            hash64(uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices, block_indices = get_element_indices(n_extra_blocks)
    offsets = starts[long_spans][span_indices] + 8 * (block_indices + 1)
    hashes[long_spans] += sum_lists(
        hash_blocks(offsets, ends[long_spans][span_indices] - offsets),
        sizes_to_offsets(n_extra_blocks),
    )
    return hashes
