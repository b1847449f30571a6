"""Cluster near-duplicate documents with a chosen-path set similarity join.

The method follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Compute a MinHash signature for each text. Documents with identical shingle sets are collapsed
   under a surrogate ``set_id``, so document ids do not need to be unique.
2. In each of several independent trees, split oversized nodes on the values of selected signature
   tokens. Within small nodes, compare all pairs by their sketches.
3. Verify each document's few best candidates against the full shingle sets. This connects almost
   all of a duplicate cluster at a cost linear in its size.
4. Verify the remaining pairs that are similar within a node but are in different components.

A node that is still oversized at the maximum depth is split into blocks without losing any edges;
see ``crowds``. Only the texts of documents that have a neighbour are moved more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starforge.frames import union_all
from starforge.llm.batches import add_text_columns
from starforge.llm.chosen_paths import NEIGHBOUR_SCHEMA, SKETCH_SCHEMA, ChosenPathJoin
from starforge.llm.crowds import (
    deal_into_tiles,
    assign_random_block,
    add_hubs,
    drop_isolated_members,
)
from starforge.operators.components import find_connected_components
from starforge.operators.joins import left_join, inner_join, semi_join, anti_join
from starforge.sinks.formats import PARQUET
from starforge.sinks.scratch import materialize, new_scratch_path, scratch_scope

_MEMBER_COLUMNS = ("set_id", "n_shingles", "sketch")
_SET_DEDUP_KEY = ("fingerprint", "n_shingles", "sketch")

# The hash distinguishes different texts that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_near_duplicates(
    documents: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked as kept. Texts are compared in full, lowercased and split on ASCII whitespace. The
    similarity threshold is inclusive.

    Null texts and texts without words never match. Rows with a null id never match either, and are
    kept with a null ``component_id``. Duplicate rows get identical results, and rows that share
    only an id are each evaluated on their own text. Other columns are ignored, and empty input
    produces empty output.
    """
    component_id = coalesce("leader.doc_id", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return _assign_representatives(documents, join).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns.

    The row with the smallest id is kept, with ties broken by text hash. Rows with no words or a
    null id belong to no cluster and are always kept.
    """
    is_representative = (struct(*_DOCUMENT_KEY) == col("leader")).alias("leads")
    key_counts = (
        _assign_representatives(documents, join)
        .groupBy(*_DOCUMENT_KEY, is_representative)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR (leads AND count > 1)"), "surplus"
    )
    repeated_representatives = materialize(duplicate_keys.filter("leads"), "repeated")

    keyed_rows = documents.select(*_document_key_columns(), struct("*").alias("row"))
    deduplicated = anti_join(keyed_rows, duplicate_keys, _DOCUMENT_KEY)
    if not repeated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            semi_join(
                keyed_rows, repeated_representatives, _DOCUMENT_KEY
            ).dropDuplicates(_DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")


def _document_key_columns() -> list[Column]:
    text = col("text").cast("string")
    return [col("doc_id").cast("bigint"), xxhash64(text).alias("text_hash")]


def _assign_representatives(documents: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Return each row's document key, ``n_shingles`` and ``leader``, its cluster's smallest key."""
    spark = documents.sparkSession
    texts = documents.select(*_document_key_columns(), col("text").cast("string"))
    join = join.deep_enough_for(texts.count())
    output_path = new_scratch_path(spark, "near_duplicates")
    with scratch_scope(spark):
        sketches = add_text_columns(texts, "text", join.sketch, SKETCH_SCHEMA).drop(
            "text"
        )
        sketches = materialize(sketches, "sketches")
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sets = eligible.groupBy(*_SET_DEDUP_KEY).agg(
            F.min(struct(*_DOCUMENT_KEY)).alias("holder"), first("paths").alias("paths")
        )
        sets = materialize(
            sets.withColumn("set_id", monotonically_increasing_id()), "sets"
        )

        representatives = _get_set_representatives(
            sets, _find_connected_components(sets, texts, join)
        )
        ineligible = sketches.filter("n_shingles = 0 OR doc_id IS NULL")
        assignments = union_all(
            [inner_join(eligible, representatives, _SET_DEDUP_KEY), ineligible]
        )
        return PARQUET.save(
            assignments.select(*_DOCUMENT_KEY, "n_shingles", "leader"), output_path
        )


def _get_set_representatives(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each set with its ``leader``, the smallest ``holder`` key in its component."""
    labelled_sets = materialize(
        _with_component(sets.drop("paths"), components), "labelled"
    )
    by_component = labelled_sets.groupBy("component")
    multi_set_components = by_component.agg(
        F.min("holder").alias("leader"), count("*").alias("n")
    ).filter("n > 1")
    representative = coalesce("leader", "holder").alias("leader")
    return left_join(labelled_sets, multi_set_components, ["component"]).select(
        *_SET_DEDUP_KEY, representative
    )


def _get_one_text_per_set(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one ``set_id`` and ``text`` row per set, even if the source row is duplicated."""
    document_keys = materialize(sets.select("set_id", "holder.*"), "holders")
    # Join the full corpus against the ids only, which stay broadcastable at the largest scale.
    doc_ids = materialize(document_keys.select("doc_id"), "wanted")
    unique_texts = semi_join(texts, doc_ids, ["doc_id"]).dropDuplicates(_DOCUMENT_KEY)
    return materialize(
        unique_texts.join(document_keys, _DOCUMENT_KEY).select("set_id", "text"),
        "texts",
    )


def _find_connected_components(
    sets: DataFrame, texts: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    """Return the set id and component id of each set connected to a set with a smaller id."""
    leaves, oversized_members = _build_trees(sets, join)
    neighbours = materialize(
        _find_neighbours(leaves, oversized_members, join), "neighbours"
    )
    candidate_ids = (
        neighbours.select("set_id").union(oversized_members.select("set_id")).distinct()
    )
    texts = _get_one_text_per_set(semi_join(sets, candidate_ids, ["set_id"]), texts)

    candidates = _explode_cell_members(
        _generate_candidates(neighbours, join)
    ).withColumn("component", col("set_id"))
    components = find_connected_components(_confirmed_links(candidates, texts, join))

    leaf_members = _with_component(neighbours.filter("crowd IS NULL"), components)
    oversized_members = materialize(
        _with_component(
            drop_isolated_members(oversized_members, texts, join), components
        ),
        "crowds",
    )
    tile_members = deal_into_tiles(oversized_members, join.leaf_size)
    members = union_all([leaf_members, tile_members]).select(
        "node", *_MEMBER_COLUMNS, "component"
    )
    unresolved_cells = _partition_by_node(members).mapInArrow(
        join.find_unsettled, "members array<bigint>"
    )
    remaining_candidates = _with_component(
        _explode_cell_members(unresolved_cells), components
    )
    merged_components = find_connected_components(
        _confirmed_links(remaining_candidates, texts, join)
    )

    relabelled = left_join(components, merged_components.toDF("low", "lower"), ["low"])
    return relabelled.select("high", coalesce("lower", "low")).union(merged_components)


def _build_trees(sets: DataFrame, join: ChosenPathJoin) -> tuple[DataFrame, DataFrame]:
    """Return the members of the leaf nodes and of the nodes still oversized at maximum depth."""
    members = sets.select(*_MEMBER_COLUMNS, posexplode("paths").alias("node", "path"))
    leaves = []
    for depth in range(join.max_depth):
        members = members.select(
            *_MEMBER_COLUMNS, "path", xxhash64("node", col("path")[depth]).alias("node")
        )
        node_sizes = members.groupBy("node").agg(count("*").alias("size"))
        oversized_nodes = materialize(
            node_sizes.filter(col("size") > join.leaf_size), "crowded"
        )
        leaves.append(anti_join(members, oversized_nodes, ["node"]))
        members = materialize(members.join(oversized_nodes, "node"), "branching")
    return union_all(leaves), members


def _find_neighbours(
    leaves: DataFrame, oversized_members: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    """Compare sketches within each leaf node and within random blocks of each oversized node."""
    block = assign_random_block(ceil(col("size") / join.leaf_size))
    members = leaves.select(
        "node", *_MEMBER_COLUMNS, lit(None).cast("bigint").alias("crowd")
    ).union(oversized_members.select(xxhash64("node", block), *_MEMBER_COLUMNS, "node"))
    member_schema = ", ".join(f"{name} {dtype}" for name, dtype in members.dtypes)
    return _partition_by_node(members).mapInArrow(
        join.find_neighbours, f"{member_schema}, {NEIGHBOUR_SCHEMA}"
    )


def _generate_candidates(neighbours: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Group sets into cells, each holding a candidate match and the sets that selected it.

    Across all trees, each set selects its nearest likely neighbour, its earliest likely neighbour,
    and the best hub of its oversized nodes.
    """
    is_likely_match = col("distance") <= join.likely_distance
    nearest = F.min(when(is_likely_match, struct("distance", "nearest")))["nearest"]
    candidate_ids = array_distinct(
        array(nearest, F.min("earliest"), F.min("hub")["set_id"])
    )
    candidates = (
        add_hubs(neighbours).groupBy("set_id").agg(candidate_ids.alias("partners"))
    )
    pairs = candidates.select("set_id", explode("partners").alias("node")).filter(
        "node <> set_id"
    )
    pairs = materialize(pairs, "proposals")

    pairs_with_counts = inner_join(pairs, pairs.groupBy("node").count(), ["node"])
    cells = pairs_with_counts.groupBy(
        "node", assign_random_block(ceil(col("count") / join.leaf_size))
    )
    members = sort_array(array_append(collect_list("set_id"), col("node")))
    return cells.agg(members.alias("members")).select("members")


def _partition_by_node(members: DataFrame) -> DataFrame:
    return members.repartition("node").sortWithinPartitions("node", "set_id")


def _explode_cell_members(cells: DataFrame) -> DataFrame:
    """Return one row per ``cell`` and ``set_id``, deduplicating cells found by multiple trees."""
    return cells.distinct().selectExpr(
        "xxhash64(members) AS cell", "explode(members) AS set_id"
    )


def _confirmed_links(
    members: DataFrame, texts: DataFrame, join: ChosenPathJoin
) -> DataFrame:
    cells = (
        members.join(texts, "set_id").repartition("cell").sortWithinPartitions("cell")
    )
    return cells.mapInArrow(join.confirm, "high bigint, low bigint").distinct()


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = left_join(rows, components.toDF("set_id", "component"), ["set_id"])
    return joined.withColumn("component", coalesce("component", "set_id"))
