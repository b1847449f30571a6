"""Track CSV quote state across lines, within the task that reads them.

A task that reads a block from the middle of a file cannot know whether the block starts inside a
quoted field. It therefore tracks both cases, and ``csv_records`` later selects the correct one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# For each line: whether it starts and ends inside quotes, and the number of records completed
# earlier in its block.
QUOTE_TRANSITION_TYPE = (
    "struct<starts_inside: boolean, ends_inside: boolean, n_ended: bigint>"
)
BLOCK_TRANSITIONS_TYPE = f"struct<line_no: bigint, if_outside: {QUOTE_TRANSITION_TYPE}, if_inside: {QUOTE_TRANSITION_TYPE}>"


def follow_quotes(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute a ``BLOCK_TRANSITIONS_TYPE`` struct for each line. Lines must arrive in block order.

    Each line is described by its block key and two flags: whether it ends inside quotes when it
    starts outside them, and whether it does when it starts inside them.
    """
    last_block_key, n_lines = None, 0
    carry_over = {False: (False, 0), True: (True, 0)}
    for batch in batches:
        block_keys, opens_quote, stays_open = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        is_block_start = np.append(
            block_keys[0] != last_block_key, block_keys[1:] != block_keys[:-1]
        )
        line_no = _count_preceding_events(
            np.ones(len(block_keys), bool), is_block_start, n_lines
        )
        last_block_key = block_keys[-1]
        n_lines = line_no[-1] + 1

        transitions = []
        for assume_inside, (was_inside, n_ended) in carry_over.items():
            # A line resets the state (a block's first line always does), preserves it or toggles it.
            is_reset = np.append(True, is_block_start | (opens_quote == stays_open))
            reset_states = np.append(
                was_inside,
                np.where(is_block_start & assume_inside, stays_open, opens_quote),
            )
            n_toggles = np.cumsum(~is_reset & np.append(False, opens_quote))
            last_reset = _latest(is_reset)
            states = reset_states[last_reset] ^ (
                (n_toggles - n_toggles[last_reset]) % 2 == 1
            )

            transition = {
                "starts_inside": np.where(is_block_start, assume_inside, states[:-1]),
                "ends_inside": states[1:],
                "n_ended": _count_preceding_events(
                    ~states[1:], is_block_start, n_ended
                ),
            }
            carry_over[assume_inside] = states[-1], transition["n_ended"][-1] + (
                not states[-1]
            )
            transitions.append(pa.record_batch(transition).to_struct_array())
        field_names = ["line_no", "if_outside", "if_inside"]
        yield pa.StructArray.from_arrays([line_no, *transitions], field_names)


def _latest(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last True value at or before each position, or 0 if there is none."""
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


def _count_preceding_events(
    events: np.ndarray, is_block_start: np.ndarray, initial_count: int
) -> np.ndarray:
    """Count events on earlier lines of the same block, with ``initial_count`` from prior batches."""
    counts = initial_count + np.cumsum(events) - events
    return counts - np.where(is_block_start, counts, 0)[_latest(is_block_start)]
