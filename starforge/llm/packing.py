"""Tokenize examples and pack them into training sequences with little padding.

Each task packs its own partition using a bounded pool, so tokens are never shuffled and a failed
task can simply be retried. At most one sequence per task is underfilled because input ran out.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starforge.llm.arrays import sizes_to_offsets, sum_lists
from starforge.llm.batches import byte_lengths, iter_slice_bounds, peek_task_id
from starforge.llm.bin_packing import SequenceLimits, Segment, pack
from starforge.llm.tokenizing import CachingTokenizer

_INTEGER_COLUMNS = (
    "example_id",
    "start",
    "length",
    "example_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
)
_SEGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_INTEGER_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)

_TEXT_BYTES_PER_CALL = 2 * 2**20
_TOKENS_PER_BATCH = 2**20
_SEQUENCES_PER_TASK = 2**32


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    max_gap: int | None = None,
    pool_size: int = 1024,
) -> DataFrame:
    """Pack examples, given as ``example_id`` and ``parts`` with ``text`` and ``bears_loss`` fields.

    Parts are encoded with the ``tokenizers`` file at ``tokenizer_path`` and followed by
    ``eos_token_id``, which inherits the last part's loss flag. An example is split only if it
    cannot fit in any sequence or, when ``max_gap`` is set, to fill a sequence that would otherwise
    have more than ``max_gap`` padding tokens.

    Returns one row per segment: ``example_id``, its ``start`` position within ``example_tokens``,
    ``length``, ``loss_tokens``, ``sequence_id``, its ``offset`` in that sequence, ``ids`` as
    little-endian 32-bit integers, and ``loss_mask`` with one bit per token, least significant bit
    first. Offsets are contiguous. Sequence ids are not, and depend on the input partitioning.

    Null texts and null parts are treated as empty, so such an example contains only the EOS token.
    A null ``bears_loss`` is treated as false. Rows with a null or duplicate id are packed normally,
    ties go to the earlier segment, and other columns are ignored. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_id, batches = peek_task_id(batches)
        if task_id is None:
            return
        tokenized = _tokenize(batches, CachingTokenizer(tokenizer_json), eos_token_id)
        first_sequence_id = task_id * _SEQUENCES_PER_TASK
        sequences = enumerate(
            pack(tokenized, limits, pool_size, max_gap), first_sequence_id
        )
        while chunk := list(islice(sequences, _TOKENS_PER_BATCH // limits.tokens + 1)):
            yield _to_record_batch(chunk)

    parts = transform(
        "parts",
        lambda part: struct(
            make_valid_utf8(part["text"].cast("string")).alias("text"),
            coalesce(part["bears_loss"], lit(False)).alias("bears_loss"),
        ),
    )
    normalized_examples = examples.select(
        col("example_id").cast("bigint"),
        coalesce(parts, array()).alias("parts"),
        spark_partition_id().alias("task"),
    )
    return normalized_examples.mapInArrow(
        pack_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def documents_to_examples(documents: DataFrame) -> DataFrame:
    """Convert each ``doc_id`` and ``text`` to an example with loss computed on every token."""
    part = struct("text", lit(True).alias("bears_loss"))
    return documents.select(
        col("doc_id").alias("example_id"), array(part).alias("parts")
    )


def conversations_to_examples(
    turns: DataFrame,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Convert each ``conv_id`` to an example, with one ``role: text`` line per ``turn``.

    Only text from ``loss_roles`` contributes to the loss. Null roles and texts are treated as
    empty, and duplicate rows are dropped. A conversation is split into one example per
    ``max_turns`` turn numbers, so no task has to hold an unbounded conversation in memory.
    """
    unique_turns = turns.select("conv_id", "turn", "role", "text").distinct()
    conversations = unique_turns.groupBy("conv_id", floor(col("turn") / max_turns)).agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )

    def turn_to_parts(turn: Column) -> Column:
        role_part = struct(concat_ws("", turn["role"], lit(":")), lit(False))
        message = concat_ws("", lit(" "), turn["text"], lit("\n"))
        message_part = struct(message, turn["role"].isin(*loss_roles))
        part_type = "struct<text: string, bears_loss: boolean>"
        return array(role_part.cast(part_type), message_part.cast(part_type))

    parts = flatten(transform("turns", turn_to_parts))
    return conversations.select(
        col("conv_id").alias("example_id"), parts.alias("parts")
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: CachingTokenizer, eos_token_id: int
) -> Iterator[Segment]:
    for batch in batches:
        offsets = sizes_to_offsets(batch["parts"].value_lengths().to_numpy())
        byte_sizes = sum_lists(
            byte_lengths(batch["parts"].flatten().field("text")), offsets
        )
        for start, end in iter_slice_bounds(byte_sizes, _TEXT_BYTES_PER_CALL):
            yield from _tokenize_batch(batch[start:end], tokenizer, eos_token_id)


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer: CachingTokenizer, eos_token_id: int
) -> Iterator[Segment]:
    parts = batch["parts"].flatten()
    n_parts = batch["parts"].value_lengths().to_numpy()
    token_ids, part_offsets = tokenizer.encode(parts.field("text"))
    loss_flags = parts.field("bears_loss").to_numpy(zero_copy_only=False)

    cumulative_parts = np.cumsum(n_parts)
    eos_positions = part_offsets[cumulative_parts]
    eos_loss_flags = np.append(False, loss_flags)[cumulative_parts] & (n_parts > 0)
    token_ids = np.insert(token_ids, eos_positions, eos_token_id).astype(
        "<u4", copy=False
    )
    loss_mask = np.insert(
        np.repeat(loss_flags, np.diff(part_offsets)), eos_positions, eos_loss_flags
    )
    example_offsets = [
        0,
        *(eos_positions + np.arange(1, len(eos_positions) + 1)).tolist(),
    ]
    for example_id, (start, end) in zip(
        batch["example_id"].to_pylist(), pairwise(example_offsets)
    ):
        yield Segment(
            example_id, end - start, 0, token_ids[start:end], loss_mask[start:end]
        )


def _to_record_batch(sequences: Iterable[tuple[int, list[Segment]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, segments in sequences:
        offset = 0
        for segment in segments:
            length, _, loss_tokens = segment.demand
            rows.append(
                {
                    "example_id": segment.example_id,
                    "start": segment.start,
                    "length": length,
                    "example_tokens": segment.example_tokens,
                    "loss_tokens": loss_tokens,
                    "sequence_id": sequence_id,
                    "offset": offset,
                    "ids": segment.ids.tobytes(),
                    "loss_mask": np.packbits(
                        segment.bears_loss, bitorder="little"
                    ).tobytes(),
                }
            )
            offset += length
    return pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
