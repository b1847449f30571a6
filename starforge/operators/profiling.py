"""Exact column-level profiling for a set of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.frames import create_literal_df, union_all
from starforge.functions.quoting import identifier, to_sql_literals

# SQL for the measure computed from each value, keyed by the type its column is cast to.
_MEASURES_BY_TYPE = {
    "bigint": "double(value) AS number",
    "double": "value AS number",
    "string": "bigint(length(value)) AS length",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, numeric range and maximum length for every column.

    Cells are unpivoted and counted per distinct value, so frequent values are reduced before the
    shuffle, and the statistics are derived from those counts. Each type is unpivoted separately:
    values need no conversion, and each column of a columnar source is still read only once.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    column_ids = {column: column_id for column_id, column in enumerate(columns)}

    # Seed every column with a zero count so that empty tables still appear in the output.
    seed_rows = [(column_id, 0, None, None) for column_id in column_ids.values()]
    schema = {"column_no": "int", "n": "bigint", "number": "double", "length": "bigint"}
    count_dfs = [create_literal_df(spark, seed_rows, **schema)]
    for profile_type, measure_sql in _MEASURES_BY_TYPE.items():
        unpivoted_dfs = [
            _unpivot_cells(table, df, profile_type, column_ids)
            for table, df in tables.items()
        ]
        if any(unpivoted_dfs):
            value_counts = (
                union_all(filter(None, unpivoted_dfs))
                .groupBy("column_no", "value")
                .count()
            )
            count_dfs.append(
                value_counts.selectExpr(
                    "column_no", "count AS n", "isnull(value) AS missing", measure_sql
                )
            )

    stats_df = (
        union_all(count_dfs)
        .groupBy("column_no")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(IF(missing, n, 0)) AS n_missing"),
            expr("count_if(NOT missing) AS n_distinct"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
            expr("max(length) AS max_length"),
        )
    )
    table_names, column_names = zip(*columns)
    return stats_df.selectExpr(
        f"array({to_sql_literals(table_names)})[column_no] AS table_name",
        f"array({to_sql_literals(column_names)})[column_no] AS column_name",
        *stats_df.columns[1:],
    )


def _unpivot_cells(
    table: str,
    df: DataFrame,
    profile_type: str,
    column_ids: Mapping[tuple[str, str], int],
) -> DataFrame | None:
    """Unpivot the columns of ``profile_type`` to one row per cell. Return None if there are none."""
    stack_args = [
        f"{column_ids[table, name]}, CAST({identifier(name)} AS {profile_type})"
        for name, column_type in df.dtypes
        if _get_profile_type(column_type) == profile_type
    ]
    if not stack_args:
        return None
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
    )


def _get_profile_type(column_type: str) -> str:
    if column_type in ("tinyint", "smallint", "int", "bigint"):
        return "bigint"
    return "double" if column_type in ("float", "double") else "string"
