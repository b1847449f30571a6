"""Scalable assignment of gapless sequential ids in a given sort order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, monotonically_increasing_id

from starforge.functions.quoting import identifier
from starforge.sinks.scratch import materialize

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits,
# and the partition id in the upper bits.
_PARTITION_ID_SQL = "shiftright(_place, 33)"
_PARTITION_OFFSET_SQL = f"(_place & {2**33 - 1})"


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, start: int = 0
) -> DataFrame:
    """Add ids ``start``, ``start + 1``, ... in ascending order of ``order_by``, nulls last.

    A global ``row_number`` would sort the table in a single task. Instead, the rows are range
    partitioned, numbered from 0 in each partition, and offset by the preceding partitions' sizes.
    """
    return number_sorted_partitions(
        range_partition_and_sort(df, order_by), id_col, start
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows in ascending order, nulls last, across and within partitions."""
    sort_exprs = [asc_nulls_last(identifier(column)) for column in order_by]
    return df.repartitionByRange(*sort_exprs).sortWithinPartitions(*sort_exprs)


def number_sorted_partitions(
    sorted_df: DataFrame, id_col: str, start: int
) -> DataFrame:
    """Add ids to the output of ``range_partition_and_sort``, even if since filtered or exploded.

    The input is materialized first: range bounds are sampled, so recomputation could change them.
    """
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "ranges"
    )
    id_expr = expr(
        f"{_partition_start_id_sql(indexed_df, start)} + {_PARTITION_OFFSET_SQL}"
    )
    return indexed_df.withColumn(id_col, id_expr).drop("_place")


def get_next_id(df: DataFrame, id_col: str, first: int) -> int:
    """Return the maximum id plus one, or ``first`` if the table is empty."""
    max_id = df.agg(F.max(identifier(id_col))).first()[0]
    return first if max_id is None else max_id + 1


def _partition_start_id_sql(indexed_df: DataFrame, start: int) -> str:
    """Build SQL for the first id in a row's partition, from one row count per shuffle partition."""
    if len(indexed_df.inputFiles()) == 1:
        return f"{start}L"
    partition_sizes = dict(
        indexed_df.groupBy(expr(_PARTITION_ID_SQL)).count().collect()
    )
    preceding_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    start_ids = ", ".join(
        f"{start_id}L" for start_id in accumulate(preceding_sizes, initial=start)
    )
    return f"array({start_ids})[int({_PARTITION_ID_SQL})]"
