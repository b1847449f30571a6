"""Connected components of rows that are linked by shared values.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in a component's
size, regardless of its diameter, and the edge count never grows. Each step joins a per-node
minimum back to the edges, so a node's adjacency list is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starforge.operators.columns import filter_not_null
from starforge.operators.joins import left_join
from starforge.sinks.scratch import iterate_until, materialize


def group_by_shared_values(
    df: DataFrame, node_col: str, value_col: str, group_col: str
) -> DataFrame:
    """Map each node that shares a value with another to the smallest node in its component.

    ``df`` pairs nodes with non-null values. Each shared value is represented by its hub, the
    smallest node with that value, and only hubs connected through some node enter the iterations.
    A heavily skewed value therefore costs one join rather than an edge per node or pair.
    """
    pairs = df.select(node_col, value_col).toDF("node", "value")
    hubs = pairs.groupBy("value").agg(
        expr("min(node) AS hub"), expr("max(node) AS last")
    )
    shared_pairs = filter_not_null(
        left_join(pairs, hubs.filter("hub < last"), ["value"]), "hub"
    )
    node_hubs = materialize(shared_pairs.select("node", "hub"), "spokes")

    min_hubs = node_hubs.groupBy("node").agg(expr("min(hub) AS home"))
    hub_edges = (
        left_join(node_hubs, min_hubs, ["node"])
        .filter("hub > home")
        .select("hub", "home")
    )
    roots = find_connected_components(hub_edges.distinct()).toDF("home", "root")
    components = left_join(min_hubs, roots, ["home"]).select(
        "node", coalesce("root", "home")
    )
    return components.toDF(node_col, group_col)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce distinct (larger node, smaller node) edges to one star graph per component.

    In the result, every node except a component's smallest has a single edge to that smallest node.
    """
    return iterate_until(
        edges.toDF("high", "low"),
        lambda df: _apply_small_star(_apply_large_star(df)),
        _has_converged,
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    return left_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lower, low) AS low"
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS lowest"))
    relinked_edges = left_join(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
    return relinked_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND bool_or(is_high) AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
