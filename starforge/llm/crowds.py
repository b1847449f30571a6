"""Skew handling for chosen-path tree nodes that remain oversized after repeated splitting.

An oversized node (a ``crowd`` in column names) is a large group of near-duplicates or of pages
built from one template. All-pairs comparison is the last resort. Each member is first compared with
the node's most central member, and members that provably have no match are pruned. Both steps take
linear time.

Oversized nodes are represented as rows of ``node``, ``set_id`` and ``n_shingles``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starforge.llm.arrays import to_list_array, sizes_to_offsets
from starforge.llm.batches import Columns, add_text_columns
from starforge.llm.chosen_paths import ChosenPathJoin
from starforge.llm.shingles import compute_shingle_sets
from starforge.operators.joins import left_join, inner_join, semi_join
from starforge.sinks.scratch import materialize


def assign_random_block(n_blocks: Column) -> Column:
    """Hash each member into one of ``n_blocks`` blocks within its node."""
    return pmod(xxhash64("node", "set_id"), n_blocks)


def add_hubs(neighbours: DataFrame) -> DataFrame:
    """Add ``hub``: the ``spread`` and id of the most central member of each row's ``crowd``."""
    oversized_rows = neighbours.filter("crowd IS NOT NULL")
    hubs = oversized_rows.groupBy("crowd").agg(
        F.min(struct("spread", "set_id")).alias("hub")
    )
    other_rows = neighbours.filter("crowd IS NULL")
    return inner_join(oversized_rows, hubs, ["crowd"]).unionByName(
        other_rows, allowMissingColumns=True
    )


def drop_isolated_members(
    oversized_nodes: DataFrame, texts: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    """Drop members that cannot match any other member of their node.

    A shingle unique to one document across all oversized nodes counts towards a pair's union but
    not its intersection. This gives an upper bound on a document's Jaccard similarity, even with
    the member of its node that has the fewest unique shingles.
    """

    def compute_shingles(text_batch: pa.Array) -> Columns:
        hashes, sizes = compute_shingle_sets(text_batch, join.shingle_words)
        return {
            "shingles": to_list_array(hashes.view("int64"), sizes_to_offsets(sizes))
        }

    member_texts = semi_join(
        texts, oversized_nodes.select("set_id").distinct(), ["set_id"]
    )
    shingle_sets = add_text_columns(
        member_texts, "text", compute_shingles, "shingles array<bigint>"
    )
    shingle_id_ranges = (
        shingle_sets.select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    )
    unique_counts = (
        shingle_id_ranges.filter("set_id = last")
        .groupBy("set_id")
        .agg(count("*").alias("n_own"))
    )
    members = left_join(
        oversized_nodes, materialize(unique_counts, "own_shingles"), ["set_id"]
    ).fillna({"n_own": 0})

    min_unique_counts = members.groupBy("node").agg(F.min("n_own").alias("fewest_own"))
    may_match = (
        f"100 * (n_shingles - n_own) >= {join.min_percent} * (n_shingles + fewest_own)"
    )
    return (
        inner_join(members, min_unique_counts, ["node"])
        .filter(may_match)
        .select(*oversized_nodes.columns)
    )


def deal_into_tiles(oversized_nodes: DataFrame, leaf_size: int) -> DataFrame:
    """Split oversized nodes into small tiles so that every cross-component pair shares a tile.

    Minority members (those outside the node's largest ``component``) are assigned to the first
    blocks, and the largest component to the rest. A tile is a pair of blocks, at least one of which
    is a minority block.
    """
    component_sizes = oversized_nodes.groupBy("node", "component").count()
    minority_block_count = ceil((F.sum("count") - F.max("count")) / leaf_size)
    layouts = component_sizes.groupBy("node").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        minority_block_count.alias("n_stray_blocks"),
        (minority_block_count + ceil(F.max("count") / leaf_size)).alias("n_blocks"),
    )
    members = inner_join(
        oversized_nodes, layouts.filter("n_stray_blocks > 0"), ["node"]
    )

    is_minority = col("component") != col("largest")
    n_minority = col("n_stray_blocks")
    n_total = col("n_blocks")
    block = when(is_minority, assign_random_block(n_minority)).otherwise(
        n_minority + assign_random_block(n_total - n_minority)
    )
    paired_blocks = sequence(
        lit(0), when(is_minority, n_total).otherwise(n_minority) - 1
    )
    replicated = members.withColumn("own", block).withColumn(
        "other", explode(paired_blocks)
    )
    tile_id = xxhash64("node", least("own", "other"), greatest("own", "other"))
    return replicated.withColumn("node", tile_id)
