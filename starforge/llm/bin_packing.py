"""Training sequence packing under three simultaneous limits, using the dot-product heuristic.

See Panigrahy et al., "Heuristics for Vector Bin Packing" (2011). Sequences are filled one at a
time. Each step adds the segment that fits and whose demand vector has the largest weighted dot
product with the remaining capacity. A sequence that is low on one resource therefore prefers
segments that use little of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if self.room.min() < 1:
            raise ValueError("every limit must be at least 1")

    @property
    def room(self) -> np.ndarray:
        """The capacity vector of an empty sequence."""
        return np.array([self.tokens, self.segments, self.loss_tokens])


@dataclass(frozen=True, slots=True)
class Segment:
    """A contiguous span of an example's tokens, beginning at ``start``, with its loss mask."""

    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        """The capacity this segment uses, as (tokens, segments, loss tokens)."""
        return len(self.ids), 1, np.count_nonzero(self.bears_loss)

    def cut(self, capacity: np.ndarray) -> tuple[Segment, Segment]:
        """Split into the longest prefix whose tokens fit ``capacity`` and the remainder."""
        max_tokens, _, max_loss_tokens = capacity
        size = int(
            np.searchsorted(
                np.cumsum(self.bears_loss[:max_tokens]), max_loss_tokens, side="right"
            )
        )
        head = replace(self, ids=self.ids[:size], bears_loss=self.bears_loss[:size])
        tail = replace(self, ids=self.ids[size:], bears_loss=self.bears_loss[size:])
        return head, replace(tail, start=self.start + size)


def pack(
    examples: Iterable[Segment],
    limits: SequenceLimits,
    pool_size: int,
    max_gap: int | None,
) -> Iterator[list[Segment]]:
    """Pack examples into sequences, one pool at a time, placing every token exactly once.

    An example is split if it exceeds the sequence limits. With ``max_gap``, an example is also
    split to fill a sequence that would otherwise have more than ``max_gap`` unused tokens.
    """
    segments = (
        segment for example in examples for segment in _split_to_fit(example, limits)
    )
    open_sequence: list[Segment] = []
    while new_segments := list(islice(segments, pool_size)):
        *closed_sequences, open_sequence = _pack_pool(
            open_sequence + new_segments, limits, max_gap
        )
        yield from closed_sequences
    if open_sequence:
        yield open_sequence


def _split_to_fit(segment: Segment, limits: SequenceLimits) -> Iterator[Segment]:
    while len(segment.ids) > limits.tokens or segment.demand[2] > limits.loss_tokens:
        head, segment = segment.cut(limits.room)
        yield head
    yield segment


def _pack_pool(
    pool: list[Segment], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[Segment]]:
    demands = np.array([segment.demand for segment in pool], float).T.copy()
    # Normalize demand and capacity by their limits, and give scarcer resources more weight.
    weights = demands.mean(axis=1) / limits.room.astype(float) ** 3
    pending = np.ones(len(pool), bool)
    while pending.any():
        sequence, capacity = [], limits.room
        while capacity[0] and capacity[1]:
            scores = (weights * capacity) @ demands * pending
            fits = pending & (demands[0] <= capacity[0]) & (demands[2] <= capacity[2])
            best_idx = (scores * fits).argmax()
            if fits[best_idx]:
                segment, pending[best_idx] = pool[best_idx], False
            elif (
                max_gap is not None
                and capacity[0] > max_gap
                and capacity[2]
                and pending.any()
            ):
                best_idx = scores.argmax()
                segment, pool[best_idx] = pool[best_idx].cut(capacity)
                demands[:, best_idx] = pool[best_idx].demand
            else:
                break
            sequence.append(segment)
            capacity = capacity - segment.demand
        yield sequence
