"""Represent documents as bags of passages, each with hashed words and a few surface features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starforge.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    get_element_indices,
    get_parent_indices,
    find_duplicates,
    sum_lists,
)
from starforge.llm.batches import Columns
from starforge.llm.text_statistics import (
    REPEAT_WINDOW,
    count_byte_classes,
    in_repeated_window,
    is_consecutive_duplicate,
)
from starforge.llm.words import Words

WORD_BUCKETS = 2**15

_CHARACTER_CLASSES = (
    "line_feed",
    "lower",
    "upper",
    "digit",
    "symbol",
    "exclamation",
    "pause",
    "other_ascii",
    "beyond_ascii",
)
N_FEATURES = len(_CHARACTER_CLASSES) + 7

BAG_SCHEMA = "features array<float>, passage_words array<int>, buckets array<smallint>"


@dataclass(frozen=True)
class PassageBags:
    """A batch of documents in flat arrays. Each has at least one passage, which may be empty.

    ``bounds`` holds each document's row offsets into ``features``, and ``word_bounds`` holds each
    passage's offsets into the hashed words in ``buckets``.
    """

    bounds: np.ndarray
    features: np.ndarray
    word_bounds: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, passage_words: int) -> PassageBags:
        """Split each full text into evenly sized passages of at most ``passage_words`` words."""
        words = Words(texts)
        n_words = np.diff(words.bounds)
        n_passages = np.maximum(1, -(-n_words // passage_words))
        text_indices, positions = get_element_indices(n_passages)
        word_starts = (
            words.bounds[text_indices]
            + positions * n_words[text_indices] // n_passages[text_indices]
        )
        byte_starts = words.text_bounds[text_indices]
        byte_starts[positions > 0] = words.starts[word_starts[positions > 0]]

        word_offsets = np.append(word_starts, len(words))
        features = _compute_passage_features(
            words, word_offsets, np.append(byte_starts, len(words.data))
        )
        buckets = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int16)
        return cls(sizes_to_offsets(n_passages), features, word_offsets, buckets)

    @classmethod
    def of_table(cls, table: pa.Table) -> PassageBags:
        """Build bags from the ``BAG_SCHEMA`` columns of an Arrow table."""
        features, word_counts, buckets = (
            table[name].combine_chunks()
            for name in ("features", "passage_words", "buckets")
        )
        return cls(
            sizes_to_offsets(word_counts.value_lengths().to_numpy()),
            features.flatten().to_numpy().reshape(-1, N_FEATURES),
            sizes_to_offsets(word_counts.flatten().to_numpy()),
            buckets.flatten().to_numpy(),
        )

    def as_columns(self) -> Columns:
        """Return the ``BAG_SCHEMA`` columns, with one row per document."""
        return {
            "features": to_list_array(self.features.ravel(), self.bounds * N_FEATURES),
            "passage_words": to_list_array(
                np.diff(self.word_bounds).astype(np.int32), self.bounds
            ),
            "buckets": to_list_array(self.buckets, self.word_bounds[self.bounds]),
        }

    def take(self, document_indices: np.ndarray) -> PassageBags:
        """Return the bags of the documents at the given indices."""
        offsets, passage_indices = _take_lists(self.bounds, document_indices)
        word_offsets, word_indices = _take_lists(self.word_bounds, passage_indices)
        return PassageBags(
            offsets,
            self.features[passage_indices],
            word_offsets,
            self.buckets[word_indices],
        )


def _take_lists(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = offsets[indices + 1] - offsets[indices]
    parent_indices, positions = get_element_indices(sizes)
    return sizes_to_offsets(sizes), offsets[indices][parent_indices] + positions


def _compute_passage_features(
    words: Words, word_offsets: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    class_counts = count_byte_classes(words.data, byte_offsets)
    n_words = np.maximum(np.diff(word_offsets), 1)
    n_characters = np.maximum(np.diff(byte_offsets) - class_counts["continuation"], 1)
    word_flags = [
        is_consecutive_duplicate(words),
        find_duplicates(words.hashes, get_parent_indices(word_offsets))[1],
        in_repeated_window(words, REPEAT_WINDOW),
        words.ends - words.starts == 1,
        words.ends - words.starts <= 3,
    ]
    ratios = [class_counts[name] / n_characters for name in _CHARACTER_CLASSES]
    ratios += [sum_lists(flags, word_offsets) / n_words for flags in word_flags]
    length_features = [np.log(n_words), np.log1p(class_counts["word_chars"] / n_words)]
    # The square root spreads out small ratios, where most of the variation is.
    return np.column_stack([*np.sqrt(ratios), *length_features]).astype(np.float32)
