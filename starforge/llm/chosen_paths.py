"""Task-level steps of a chosen-path similarity join: sketching, pair search and verification.

See ``near_duplicates`` for the Spark pipeline that combines these steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from starforge.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    hash64,
    get_run_offsets,
    sum_lists,
)
from starforge.llm.batches import Columns, rebatch_by_key
from starforge.llm.shingles import (
    SIGNATURE_SIZE,
    merge_similar_clusters,
    compute_shingle_sets,
    compute_minhash_signatures,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint bigint, sketch binary, paths array<array<int>>"
)
NEIGHBOUR_SCHEMA = "nearest bigint, distance bigint, earliest bigint, spread double"

# Acceptable probability that the sketch filter rejects a pair at the similarity threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-6

_TOKENS_PER_BRANCH = 2

# Unrelated documents fall below this similarity, so their MinHash values rarely collide.
_BACKGROUND_SIMILARITY = 0.1


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration and task-level operations for a chosen-path similarity join.

    Two documents match if the Jaccard similarity of their shingles is at least ``min_percent``
    percent. Nodes with more than ``leaf_size`` documents are split, up to ``max_depth`` times. The
    join uses enough trees for a pair at the threshold to share a leaf with probability ``recall``
    even at maximum depth. Most pairs stop after one split and almost certainly share a leaf.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    leaf_size: int = 128
    max_depth: int = 3

    def __post_init__(self) -> None:
        if not (50 <= self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must be from 50 to 100, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.leaf_size, self.max_depth) < 1:
            raise ValueError("shingle_words, leaf_size and max_depth must be positive")

    def deep_enough_for(self, n_documents: int) -> ChosenPathJoin:
        """Return a copy, raising ``max_depth`` if unrelated documents would overfill the leaves."""
        reduction_per_level = _BACKGROUND_SIMILARITY**-_TOKENS_PER_BRANCH
        required_depth = math.ceil(
            math.log(max(n_documents, 1) / self.leaf_size, reduction_per_level)
        )
        return replace(self, max_depth=max(self.max_depth, required_depth))

    @property
    def n_trees(self) -> int:
        """Minimum number of trees to reach ``recall``, given that they share one signature."""
        pmf = _binomial_pmf(SIGNATURE_SIZE, self.min_percent / 100)
        collision_probs = np.linspace(0, 1, SIGNATURE_SIZE + 1) ** (
            _TOKENS_PER_BRANCH * self.max_depth
        )
        return next(
            n for n in count(1) if pmf @ (1 - collision_probs) ** n <= 1 - self.recall
        )

    @property
    def likely_distance(self) -> float:
        """Expected Hamming distance between the sketches of a pair at the similarity threshold."""
        return SIGNATURE_SIZE * (1 - self.min_percent / 100) / 2

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance between sketches for a pair to qualify for exact comparison."""
        pmf = _binomial_pmf(SIGNATURE_SIZE, self.likely_distance / SIGNATURE_SIZE)
        return int(np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_FALSE_NEGATIVE_RATE))

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute ``SKETCH_SCHEMA``: shingle count, set hash, 1-bit MinHash and a path per tree."""
        shingles, sizes = compute_shingle_sets(texts, self.shingle_words)
        signatures = compute_minhash_signatures(shingles, sizes)
        bits = np.packbits((signatures & np.uint64(1)).astype(bool), axis=1)
        paths = self._trace(signatures)
        tree_paths = to_list_array(
            paths.ravel(), np.arange(0, paths.size + 1, self.max_depth)
        )
        return {
            "n_shingles": sizes,
            "fingerprint": sum_lists(shingles, sizes_to_offsets(sizes)).view(np.int64),
            "sketch": [row.tobytes() for row in bits],
            "paths": to_list_array(
                tree_paths, np.arange(0, len(tree_paths) + 1, paths.shape[1])
            ),
        }

    def find_neighbours(
        self, leaves: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield rows with a candidate match in their node, adding the ``NEIGHBOUR_SCHEMA`` columns.

        ``nearest`` is the closest candidate and ``distance`` is its Hamming distance. ``earliest``
        is the smallest id among candidates within ``likely_distance``, or null if there are none.
        ``spread`` is the mean distance to the node's members, each capped at ``max_distance``.
        """
        for batch in rebatch_by_key(leaves, "node"):
            left, right, distances = self._close_pairs(batch)
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            distances = np.tile(distances, 2)
            ids = batch["set_id"]
            n_rows = len(batch)

            nearest = np.full(n_rows, np.iinfo(np.int64).max)
            earliest = np.full(n_rows, n_rows)
            np.minimum.at(nearest, src, distances * n_rows + dst)
            is_likely_match = distances <= self.likely_distance
            np.minimum.at(earliest, src[is_likely_match], dst[is_likely_match])

            node_sizes = np.diff(get_run_offsets(batch["node"].to_numpy()))
            closeness = np.bincount(
                src, self.max_distance - distances, minlength=n_rows
            )
            spread = self.max_distance - closeness / np.repeat(node_sizes, node_sizes)

            matched = np.unique(src)
            neighbour_columns = {
                "nearest": ids.take(nearest[matched] % n_rows),
                "distance": nearest[matched] // n_rows,
                "earliest": ids.take(
                    pa.array(earliest[matched], mask=earliest[matched] == n_rows)
                ),
                "spread": spread[matched],
            }
            matched_rows = batch.take(matched)
            yield pa.record_batch(
                {
                    **dict(zip(matched_rows.column_names, matched_rows.columns)),
                    **neighbour_columns,
                }
            )

    def find_unsettled(
        self, leaves: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Cluster each node's cross-component candidate pairs and yield their ``members``."""
        for batch in rebatch_by_key(leaves, "node"):
            left, right, _ = self._close_pairs(batch)
            components = batch["component"].to_numpy()
            is_cross_component = components[left] != components[right]
            left = left[is_cross_component]
            right = right[is_cross_component]

            clusters = np.arange(len(batch))
            while (clusters[left] != clusters[right]).any():
                np.minimum.at(clusters, left, clusters[right])
                np.minimum.at(clusters, right, clusters[left])
            members = np.union1d(left, right)
            members = members[np.argsort(clusters[members], kind="stable")]
            member_ids = to_list_array(
                batch["set_id"].take(members), get_run_offsets(clusters[members])
            )
            yield pa.record_batch({"members": member_ids})

    def confirm(self, cells: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each cell's full texts and yield verified ``high``-``low`` component edges."""
        for batch in rebatch_by_key(cells, "cell"):
            texts, components = batch["text"], batch["component"].to_numpy()
            edges = [
                edge
                for start, end in pairwise(
                    get_run_offsets(batch["cell"].to_numpy()).tolist()
                )
                for edge in merge_similar_clusters(
                    texts[start:end],
                    components[start:end],
                    self.shingle_words,
                    self.min_percent,
                )
            ]
            high, low = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"high": high, "low": low})

    def _trace(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the branch for each document, tree and depth.

        A node's hash determines which signature positions it splits on, so all of its documents
        use the same positions without having to be colocated.
        """
        nodes = np.tile(hash64(np.arange(self.n_trees)), (len(signatures), 1))
        branches = []
        for _ in range(self.max_depth):
            for _ in range(_TOKENS_PER_BRANCH):
                positions = (nodes % np.uint64(SIGNATURE_SIZE)).astype(np.intp)
                nodes = hash64(
                    nodes + np.take_along_axis(signatures, positions, axis=1)
                )
            branches.append(nodes >> np.uint64(32))
        return np.stack(branches, axis=2).astype(np.int32)

    def _close_pairs(self, leaves: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Compare all pairs within each node and return candidate row indices and distances."""
        nodes = leaves["node"].to_numpy()
        sizes = leaves["n_shingles"].to_numpy()
        packed = b"".join(leaves["sketch"].to_numpy(zero_copy_only=False))
        sketches = np.frombuffer(packed, np.uint64).reshape(len(leaves), -1).T.copy()
        max_distance = self.max_distance

        pairs, left = [], np.arange(len(leaves))
        for offset in count(1):
            left = left[left + offset < len(leaves)]
            left = left[nodes[left] == nodes[left + offset]]
            right = left + offset
            distances = np.zeros(len(left), np.int64)
            for chunk in sketches:
                distances += np.bitwise_count(chunk[left] ^ chunk[right])
            is_close = distances <= max_distance
            pairs.append((left[is_close], right[is_close], distances[is_close]))
            if not len(left):
                break

        left, right, distances = map(np.concatenate, zip(*pairs))
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        size_mask = 100 * smaller >= self.min_percent * larger
        return left[size_mask], right[size_mask], distances[size_mask]


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    """Return the binomial probability of each success count from 0 to ``trials``."""
    successes = np.arange(trials + 1)
    coefficients = np.array([math.comb(trials, k) for k in range(trials + 1)], float)
    return (
        coefficients
        * probability**successes
        * (1 - probability) ** (trials - successes)
    )
