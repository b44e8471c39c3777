"""Helpers for building SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for use as ``agg(*exprs(...))``."""
    return [expr(expression) for expression in expressions]


def text_literal(value: str) -> str:
    """Format any string as a SQL literal, hex-encoded so that no escaping is needed."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def isin_sql(column: str, values: Iterable[str]) -> str:
    """Return a SQL predicate that is true where ``column`` equals one of ``values``."""
    literals = ", ".join(map(text_literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def quoted(name: str) -> str:
    """Quote any column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name
