"""Order-insensitive assertions that compare Spark results with expected rows or DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Floating-point tolerances, since sums can differ depending on the order of addition.
_RELATIVE, _ABSOLUTE = 1e-9, 1e-7

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the query's column names, types and rows, including duplicates."""
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"CREATE TABLE wanted AS {query}")
        connection.register("actual", result_df.toArrow())
        expected = connection.table("wanted")
        expected_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))

        exact_columns = [
            f'"{name}"' for name, dtype in result_df.dtypes if dtype != "double"
        ]
        double_columns = [
            f'"{name}"' for name, dtype in result_df.dtypes if dtype == "double"
        ]
        match_conditions = [
            f"a.{name} IS NOT DISTINCT FROM w.{name}"
            for name in [*exact_columns, "is_row"]
        ]
        match_conditions += [
            f"(a.{name} IS NOT DISTINCT FROM w.{name} OR isfinite(w.{name}) AND"
            f" abs(a.{name} - w.{name}) <= {_ABSOLUTE} + {_RELATIVE} * abs(w.{name}))"
            for name in double_columns
        ]
        order_by = ", ".join(exact_columns + double_columns)
        mismatches = connection.sql(
            f"""SELECT a, w FROM (SELECT *, true AS is_row FROM actual ORDER BY {order_by}) a
                POSITIONAL JOIN (SELECT *, true AS is_row FROM wanted ORDER BY {order_by}) w
                WHERE ({" AND ".join(match_conditions)}) IS NOT TRUE LIMIT 1"""
        ).fetchall()
        assert (
            not mismatches
        ), f"first actual and wanted rows that differ: {mismatches[0]}"


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result has exactly these rows, including duplicates, within float tolerance."""
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=_RELATIVE, abs_tol=_ABSOLUTE)
    return actual == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot misalign rows."""
    exact_values = [repr(0.0 if isinstance(value, float) else value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]
