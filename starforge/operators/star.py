"""Joins between source rows and the dimensions of a star schema.

A dimension may hold several members for one code, such as the two names of a renamed department.
A left join then fans out to one row per member, and the fan-out multiplies across dimensions.
Rather than carry these duplicates through every later join, each row stores its multiplicity in
the ``copies`` column. Reports use it as a row weight; a fact is only expanded when it is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.operators.dimensions import find_ambiguous_codes
from starforge.operators.joins import left_join

COPIES_COLUMN = "copies"


@dataclass(frozen=True)
class DimensionJoin:
    """A null-safe left join to the named dimension on the join key ``on``.

    ``take`` is the column to select from the dimension, if any. ``unique`` declares that the join
    key is unique in the dimension by construction.
    """

    dimension: str
    on: str
    take: str | None = None
    unique: bool = False


def star_join(
    df: DataFrame, joins: Iterable[DimensionJoin], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each join's ``take`` column, and record the fan-out of joins without one in ``copies``.

    The latter join only a dimension's ambiguous codes, which are few even in a large dimension.
    """
    fanout_cols = []
    for join in joins:
        dimension = dimensions[join.dimension]
        if join.take:
            lookup_df = dimension.select(join.on, join.take)
        else:
            fanout_cols.append(f"_members_{len(fanout_cols)}")
            lookup_df = find_ambiguous_codes(dimension, join.on).toDF(
                join.on, fanout_cols[-1]
            )
        df = left_join(df, lookup_df, [join.on])
    fanout_sql = " * ".join(["1L", *(f"coalesce({name}, 1)" for name in fanout_cols)])
    return df.withColumn(COPIES_COLUMN, expr(fanout_sql)).drop(*fanout_cols)


def count_join_fanout(
    df: DataFrame, joins: Iterable[DimensionJoin], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each row once, with the number of rows the joins would produce for it in ``copies``."""
    non_unique_joins = [replace(join, take=None) for join in joins if not join.unique]
    return star_join(df, non_unique_joins, dimensions)


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    exploded_df = df.withColumn(
        COPIES_COLUMN, expr(f"explode(array_repeat(true, int({COPIES_COLUMN})))")
    )
    return exploded_df.drop(COPIES_COLUMN)
