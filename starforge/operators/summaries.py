"""Summary statistics and previews for a set of tables, each computed in a single query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    expr,
    row_number,
    when,
)

from starforge.frames import create_literal_df, union_all
from starforge.functions.quoting import identifier, literal


def null_count_sql(df: DataFrame) -> str:
    """Build a SQL expression that counts the nulls in each row."""
    return " + ".join(f"int(isnull({identifier(name)}))" for name in df.columns)


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``column_names``, ``n_rows`` and ``n_null_cells`` per table, including empty ones."""
    totals = _sum_per_table(
        {
            name: df.selectExpr(
                "1L AS n_rows", f"bigint({null_count_sql(df)}) AS n_null_cells"
            )
            for name, df in tables.items()
        }
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {literal(','.join(df.columns))}"
        for name, df in tables.items()
    )
    return totals.selectExpr(
        "table_name",
        f"CASE table_name {when_clauses} END AS column_names",
        "n_rows",
        "n_null_cells",
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` per table, including empty ones."""
    return _sum_per_table(
        {name: df.selectExpr("1L AS n_rows") for name, df in tables.items()}
    )


def count_distinct_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` and null-safe ``n_distinct_rows`` per table, including empty ones."""
    return _sum_per_table(
        {
            name: df.groupBy(*map(identifier, df.columns))
            .agg(expr("count(*) AS _repeats"))
            .selectExpr("_repeats AS n_rows", "1L AS n_distinct_rows")
            for name, df in tables.items()
        }
    )


def get_head_and_tail_rows(tables: Mapping[str, DataFrame], n: int) -> DataFrame:
    """Return the first and last ``n`` rows of each table, with a zero-based ``row_no``.

    The tables must have the same columns, and are ordered by all of them, nulls last. To avoid a
    full sort, duplicate rows are counted in one scan and the top and bottom ``n`` are taken from
    those counts. The windows therefore process at most ``n * n`` rows per head or tail.
    """
    columns = next(iter(tables.values())).columns
    sort_orders = {
        "first": [asc_nulls_last(name) for name in columns],
        "last": [desc_nulls_first(name) for name in columns],
    }
    dfs = []
    for name, df in tables.items():
        row_counts = df.groupBy(*columns).agg(expr("count(*) AS _repeats"))
        table_name_sql = f"{literal(name)} AS table_name"
        dfs.append(row_counts.selectExpr(table_name_sql, "sum(_repeats) AS _n_rows"))
        for end, sort_exprs in sort_orders.items():
            explode_sql = f"explode(sequence(1, least(_repeats, {n}))) AS _repeat"
            top_n_df = row_counts.orderBy(*sort_exprs).limit(n)
            dfs.append(
                top_n_df.selectExpr(
                    table_name_sql, f"'{end}' AS _end", "*", explode_sql
                )
            )

    table_window = Window.partitionBy("table_name")
    end_window = Window.partitionBy("table_name", "_end")
    n_rows = F.max("_n_rows").over(table_window)
    head_row_no = row_number().over(end_window.orderBy(*sort_orders["first"])) - 1
    tail_row_no = n_rows - row_number().over(end_window.orderBy(*sort_orders["last"]))
    numbered_df = union_all(dfs).withColumn(
        "row_no", when(col("_end") == "first", head_row_no).otherwise(tail_row_no)
    )
    preview_df = numbered_df.withColumn("_n_rows", n_rows).filter(
        f"_end = 'first' AND row_no < {n}"
        f" OR _end = 'last' AND row_no >= greatest({n}, _n_rows - {n})"
    )
    return preview_df.select("table_name", "row_no", *columns)


def _sum_per_table(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Sum the columns of each table, seeding with zeros so that empty tables still get a row."""
    first_df = next(iter(counts.values()))
    measure_types = dict.fromkeys(first_df.columns, "bigint")
    seed_rows = [(name, *[0] * len(measure_types)) for name in counts]
    dfs = [
        create_literal_df(
            first_df.sparkSession, seed_rows, table_name="string", **measure_types
        )
    ]
    dfs += [
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in counts.items()
    ]
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in measure_types]
    return union_all(dfs).groupBy("table_name").agg(*sum_exprs)
