"""Source schema definitions, with helpers that conform typed or raw text input to them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starforge.errors import MissingColumnsError
from starforge.functions.delimited import null_if_missing
from starforge.functions.numbers import to_number, to_whole_number
from starforge.functions.quoting import identifier, literal, to_sql_literals
from starforge.operators.columns import trim_column_names

TEXT, WHOLE, REAL = "string", "bigint", "double"

_NUMERIC_PARSERS = {WHOLE: to_whole_number, REAL: to_number}


@dataclass(frozen=True)
class AlternateColumn:
    """A column that a publisher may send in place of a declared one."""

    name: str
    type: str


@dataclass(frozen=True)
class SourceSchema:
    """A source's required columns, in order, with their Spark SQL types."""

    name: str
    columns: Mapping[str, str]
    substitutes: Mapping[str, AlternateColumn] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The declared columns as a DDL string."""
        return ", ".join(
            f"{identifier(name)} {data_type}"
            for name, data_type in self.columns.items()
        )

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        return StructType.fromDDL(self.ddl)

    @property
    def possible_columns(self) -> dict[str, str]:
        """The declared columns followed by their alternates."""
        return {
            **self.columns,
            **{
                alternate.name: alternate.type
                for alternate in self.substitutes.values()
            },
        }

    @property
    def possible_schema(self) -> StructType:
        """``possible_columns`` as a Spark schema."""
        return SourceSchema(self.name, self.possible_columns).schema

    @property
    def text_columns(self) -> list[str]:
        """The names of the string columns in ``possible_columns``."""
        return [
            name
            for name, data_type in self.possible_columns.items()
            if data_type == TEXT
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by trimmed name, converting NaN to null. Raise if any is missing."""
        df = trim_column_names(df)
        input_types = dict(df.dtypes)
        missing = [
            name for name in self.columns if not self._is_covered(name, input_types)
        ]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks columns: {', '.join(missing)}"
            )
        target_types = {
            name: data_type
            for name, data_type in self.possible_columns.items()
            if name in input_types
        }
        string_inputs = {
            name: data_type
            for name, data_type in target_types.items()
            if input_types[name] == TEXT
        }
        return _parse_numeric_columns(df, string_inputs).selectExpr(
            *map(_cast_expr, target_types, target_types.values())
        )

    def pick(self, records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns, then extract each of ``possible_columns`` from ``fields``.

        Indexes come from the ``positions`` column if present; otherwise declared order is assumed.
        """
        index_template = "positions[{}]" if "positions" in records_df.columns else "{}"
        field_exprs = [
            f"get(fields, {index_template.format(index)}) AS {identifier(name)}"
            for index, name in enumerate(self.possible_columns)
        ]
        return records_df.selectExpr(*map(identifier, keep), *field_exprs)

    def parse(self, raw_df: DataFrame) -> DataFrame:
        """Cast the output of ``pick``. Missing-value markers and invalid numbers become null."""
        cleaned_df = raw_df.withColumns(
            {name: null_if_missing(name) for name in self.text_columns}
        )
        return _parse_numeric_columns(cleaned_df, self.possible_columns)

    def missing_from(self, header_col: str) -> Column:
        """Return the declared columns missing from the array of names in ``header_col``."""
        expected_sql = f"array({to_sql_literals(sorted(self.columns))})"
        return expr(f"array_except({expected_sql}, {self._as_declared(header_col)})")

    def extra_in(self, header_col: str) -> Column:
        """Return the header's distinct undeclared column names, sorted by code point."""
        expected_sql = f"array({to_sql_literals(self.columns)})"
        return expr(
            f"sort_array(array_except({self._as_declared(header_col)}, {expected_sql}))"
        )

    def positions_in(self, header_col: str, excluded: Collection[str] = ()) -> Column:
        """Return the first header index of each of ``possible_columns``; -1 if absent or unused."""
        names_sql = identifier(header_col)
        positions = [
            "0" if name in excluded else f"array_position({names_sql}, {literal(name)})"
            for name in self.columns
        ]
        positions += [
            f"IF(array_contains({names_sql}, {literal(declared)}), 0,"
            f" array_position({names_sql}, {literal(alternate.name)}))"
            for declared, alternate in self.substitutes.items()
        ]
        return expr(
            f"array({', '.join(f'int({position} - 1)' for position in positions)})"
        )

    def _is_covered(self, name: str, available_columns: Collection[str]) -> bool:
        alternate = self.substitutes.get(name)
        return name in available_columns or (
            alternate is not None and alternate.name in available_columns
        )

    def _as_declared(self, header_col: str) -> str:
        """Build SQL that renames each alternate in a header to its declared name, if that is absent."""
        names_sql = identifier(header_col)
        when_clauses = " ".join(
            f"WHEN sent = {literal(alternate.name)}"
            f" AND NOT array_contains({names_sql}, {literal(declared)}) THEN {literal(declared)}"
            for declared, alternate in self.substitutes.items()
        )
        return (
            f"transform({names_sql}, sent -> CASE {when_clauses} ELSE sent END)"
            if when_clauses
            else names_sql
        )


def _parse_numeric_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    parsed_columns = {
        name: _NUMERIC_PARSERS[data_type](name)
        for name, data_type in column_types.items()
        if data_type in _NUMERIC_PARSERS
    }
    return df.withColumns(parsed_columns) if parsed_columns else df


def _cast_expr(name: str, kind: str) -> str:
    cast_sql = f"CAST({identifier(name)} AS {kind})"
    if kind == REAL:
        cast_sql = f"nanvl({cast_sql}, NULL)"
    return f"{cast_sql} AS {identifier(name)}"
