"""Text quality signals: counts of symbols, uppercase letters, and repeated words and lines."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.arrays import get_parent_indices, find_duplicates, sum_lists
from starforge.llm.batches import Columns, add_text_columns
from starforge.llm.words import Words, hash_spans

REPEAT_WINDOW = 8

# Each byte belongs to the first matching class. Each non-continuation byte counts as one character.
BYTE_CLASSES = {
    "line_feed": b"\n",
    "space": b" \t\v\f\r",
    "continuation": bytes(range(0x80, 0xC0)),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!?",
    "pause": b".,;:",
    "other_ascii": bytes(range(0x80)),
    "beyond_ascii": bytes(range(0x100)),
}
_NON_WORD_CLASSES = ("line_feed", "space", "continuation")

_BYTE_TO_CLASS = bytes(
    next(
        class_index
        for class_index, members in enumerate(BYTE_CLASSES.values())
        if code in members
    )
    for code in range(256)
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_upper",
    "n_digits",
    "n_exclamations",
    "n_pauses",
)


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the following counts over the full ``text``, splitting words on ASCII whitespace.

    - ``n_words``, and ``word_chars``, the number of code points in those words;
    - ``n_symbols`` (``#*$%&|<>``), ``n_upper``, ``n_digits``, ``n_exclamations`` (``!?``) and
      ``n_pauses`` (``.,;:``);
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    - ``n_repeat_words``, the words in any 8-gram that occurs more than once in the text;
    - ``n_echo_words``, the words that equal the previous word.

    All counts are 0 for null or empty text. All rows are preserved, including duplicates, and
    existing columns with these names are overwritten.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    return add_text_columns(documents, "text", _count, schema)


def count_byte_classes(data: bytes, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Count the bytes in each of ``BYTE_CLASSES``, plus ``word_chars``, per span of ``data``."""
    shape = (len(offsets) - 1, len(BYTE_CLASSES))
    flat_indices = get_parent_indices(offsets) * shape[1] + np.frombuffer(
        data.translate(_BYTE_TO_CLASS), np.uint8
    )
    histogram = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)
    counts = dict(zip(BYTE_CLASSES, histogram.T))
    word_chars = sum(
        count for name, count in counts.items() if name not in _NON_WORD_CLASSES
    )
    return {**counts, "word_chars": word_chars}


def in_repeated_window(words: Words, size: int) -> np.ndarray:
    """Flag words covered by an n-gram of ``size`` words that occurs more than once in its text."""
    starts = np.flatnonzero(words.remaining >= size)
    repeated, _ = find_duplicates(
        words.window_hashes(size)[starts], words.owners[starts]
    )
    deltas = np.zeros(len(words) + 1, np.int64)
    deltas[starts[repeated]] += 1
    deltas[starts[repeated] + size] -= 1
    return np.cumsum(deltas[:-1]) > 0


def is_consecutive_duplicate(words: Words) -> np.ndarray:
    """Flag words that equal the previous word in the same text."""
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    return is_duplicate


def _count(texts: pa.Array) -> Columns:
    words = Words(texts)
    class_counts = count_byte_classes(words.data, words.text_bounds)
    n_lines, n_dup_lines = _count_lines(words)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": class_counts["word_chars"],
        "n_symbols": class_counts["symbol"],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": sum_lists(
            in_repeated_window(words, REPEAT_WINDOW), words.bounds
        ),
        "n_lines": n_lines,
        "n_echo_words": sum_lists(is_consecutive_duplicate(words), words.bounds),
        "n_upper": class_counts["upper"],
        "n_digits": class_counts["digit"],
        "n_exclamations": class_counts["exclamation"],
        "n_pauses": class_counts["pause"],
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.text_bounds)
    _, is_duplicate = find_duplicates(
        hash_spans(words.data, starts, ends), get_parent_indices(offsets)
    )
    return np.diff(offsets), sum_lists(is_duplicate, offsets)
