"""Quote identifiers and string literals for use in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Backtick-quote a column or table name so that names such as ``conso / pdl`` are valid."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))
