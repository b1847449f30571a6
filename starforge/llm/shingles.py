"""Word shingle sets, MinHash signatures, and exact Jaccard comparison of small candidate groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starforge.llm.arrays import sizes_to_offsets, hash64, find_duplicates, sum_lists
from starforge.llm.batches import iter_text_slices
from starforge.llm.words import Words

SIGNATURE_SIZE = 256

# Multiplying by an odd number is a permutation of the 32-bit hash space.
_PERMUTATIONS = hash64(np.arange(SIGNATURE_SIZE)).astype(np.uint32) | np.uint32(1)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct lowercase shingles, and the count per text.

    A text shorter than ``shingle_words`` has one shingle containing all of its words. A text with
    no words has no shingles.
    """
    words = Words(texts, lower_case=True)
    shingle_lengths = np.minimum(np.diff(words.bounds), shingle_words)
    starts = np.flatnonzero(words.remaining >= shingle_lengths[words.owners])
    hashes = hash64(words.window_hashes(shingle_words)[starts])
    text_indices = words.owners[starts]
    _, is_duplicate = find_duplicates(hashes, text_indices)
    return hashes[~is_duplicate], np.bincount(
        text_indices[~is_duplicate], minlength=len(texts)
    )


def compute_minhash_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature: a hash of its minimum shingle under each permutation.

    The probability that two signatures match at a position is the Jaccard similarity of the sets.
    """
    hashes32 = shingles.astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.zeros((len(sizes), SIGNATURE_SIZE), np.uint64)
    min_hashes[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ]
    )
    return hash64(min_hashes + hash64(np.arange(SIGNATURE_SIZE)))


def merge_similar_clusters(
    texts: pa.Array, labels: np.ndarray, shingle_words: int, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Merge clusters by exact Jaccard similarity, yielding ``(old_label, new_label)`` pairs.

    Texts with the same label are already in one cluster and need no comparison with each other.
    Each iteration compares one text with all the others, starting with the smallest clusters, so
    a few outliers among many duplicates take only a few iterations.
    """
    batch_results = [
        compute_shingle_sets(batch, shingle_words) for batch in iter_text_slices(texts)
    ]
    shingles, sizes = map(np.concatenate, zip(*batch_results))
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    offsets = sizes_to_offsets(sizes)

    unique_labels, first_indices, cluster_ids, cluster_sizes = np.unique(
        labels, return_index=True, return_inverse=True, return_counts=True
    )
    pending = np.argsort(cluster_sizes[cluster_ids], kind="stable")
    while np.ptp(cluster_ids[pending]) > 0:
        text_index, pending = pending[0], pending[1:]
        in_text = np.zeros(len(unique_shingles), bool)
        in_text[shingle_ids[offsets[text_index] : offsets[text_index + 1]]] = True
        n_shared = sum_lists(in_text[shingle_ids], offsets)
        is_similar = (n_shared > 0) & (
            100 * n_shared >= min_percent * (sizes + sizes[text_index] - n_shared)
        )
        if is_similar.any():
            cluster_ids[np.isin(cluster_ids, cluster_ids[is_similar])] = cluster_ids[
                is_similar
            ].min()

    new_labels = unique_labels[cluster_ids[first_indices]]
    yield from zip(
        unique_labels[unique_labels != new_labels].tolist(),
        new_labels[unique_labels != new_labels].tolist(),
    )
