"""Null-safe equi-joins.

No join uses a broadcast hint, because dimensions grow with the data. Spark broadcasts a side that
is smaller than ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both. A null-safe
join key gives each side its own exchange directly under the join, which is the plan shape that
adaptive query execution needs to split a skewed key across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from starforge.frames import union_all
from starforge.functions.quoting import identifier


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on null-safe keys, adding the non-key columns of ``right`` (null if unmatched)."""
    joined_df, right_keys = _join(left, right, on, "left")
    return joined_df.drop(*right_keys.values())


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like ``left_join``, but drop unmatched rows."""
    joined_df, right_keys = _join(left, right, on, "inner")
    return joined_df.drop(*right_keys.values())


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no match in ``right``."""
    return _join(left, right.select(*map(identifier, on)), on, "left_anti")[0]


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a match in ``right``, without fan-out."""
    return _join(left, right.select(*map(identifier, on)), on, "left_semi")[0]


def full_outer_natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on all common columns.

    Spark cannot split a skewed key in a full outer join, so reduce each side to one row per key
    first, or use ``sum_tables_by_key``.
    """
    join_keys = [name for name in left.columns if name in right.columns]
    joined_df, right_keys = _join(left, right, join_keys, "full")
    coalesced_keys = {
        name: coalesce(identifier(name), alias) for name, alias in right_keys.items()
    }
    return joined_df.withColumns(coalesced_keys).drop(*right_keys.values())


def sum_tables_by_key(tables: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the tables and sum every non-key column by key.

    This is equivalent to a null-safe full outer join of the per-table aggregates, but needs only
    one shuffle of partial sums. A sum is null if its table has no value for the key.
    """
    unioned_df = union_all(tables)
    sum_exprs = [
        expr(f"sum({identifier(name)}) AS {identifier(name)}")
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*sum_exprs)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the joined DataFrame and a mapping from each join key to its right-side alias."""
    if not on:
        raise ValueError("a join needs at least one key column")
    right_keys = {name: f"_right_key_{i}" for i, name in enumerate(on)}
    condition = " AND ".join(
        f"{identifier(name)} <=> {alias}" for name, alias in right_keys.items()
    )
    return (
        left.join(right.withColumnsRenamed(right_keys), expr(condition), how),
        right_keys,
    )
