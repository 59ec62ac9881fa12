"""Type aliases and helpers for passing columns and expressions to operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

ColumnNames = str | Sequence[str]
"""A column name or a sequence of column names."""

Expression = Column | str
"""A Column or a Spark SQL expression string."""


def names(columns: ColumnNames) -> list[str]:
    """Normalise one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column. A Column is returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def holds(condition: Expression) -> Column:
    """Return the condition as a boolean Column, treating null as false."""
    return coalesce(as_column(condition), lit(False))
