"""Cleaning transformations that validate column names.

Spark silently ignores unknown columns in ``drop``, ``withColumnsRenamed`` and similar methods,
which would let schema drift in a source file go unnoticed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit

from starforge.errors import MissingColumnsError
from starforge.functions.quoting import identifier, literal


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any column is missing. The check is case-sensitive."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_columns)}")


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, raising if any is missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising if any is missing."""
    require_columns(df, column_mapping)
    return df.withColumnsRenamed(dict(column_mapping))


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from the column names."""
    trimmed_names = [name.strip() for name in df.columns]
    return df if trimmed_names == df.columns else df.toDF(*trimmed_names)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to Parquet."""
    return df.filter(
        " AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns)
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, int | str]) -> DataFrame:
    """Fill nulls with a value cast to the column's type: -1 becomes ``'-1'`` in a string column."""
    require_columns(df, fill_values)
    return df.withColumns(
        {
            name: coalesce(identifier(name), lit(value).cast(df.schema[name].dataType))
            for name, value in fill_values.items()
        }
    )


def replace_values(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace exact matches in a string column, preserving nulls."""
    require_columns(df, [column])
    return df.replace(dict(replacements), subset=[identifier(column)])


def unpivot_groups(
    df: DataFrame,
    keep: Sequence[str],
    groups: Mapping[str, Sequence[str]],
    label: str,
    values: Sequence[str],
) -> DataFrame:
    """Unpivot each column group into its own row, with the group name in ``label``. Keeps nulls."""
    require_columns(df, [name for group in groups.values() for name in group])
    stack_args = [
        ", ".join([literal(name), *map(identifier, group)])
        for name, group in groups.items()
    ]
    aliases = ", ".join(map(identifier, [label, *values]))
    stack_sql = f"stack({len(groups)}, {', '.join(stack_args)}) AS ({aliases})"
    return df.selectExpr(*map(identifier, keep), stack_sql)


def with_column_evaluated_once(df: DataFrame, column: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a regular column's expression into each filter, which repeats
    expensive work such as parsing. A filter on a generator's output cannot be pushed below it.
    """
    return df.withColumn(column, explode(array(expr)))
