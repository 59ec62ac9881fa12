"""Monetary types and aggregations. Decimals keep totals exact and independent of summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY = "decimal(18,2)"

MONEY_TOTAL = "decimal(28,2)"
"""Data type for sums and differences of monetary amounts."""


def money_total(amount_sql: str, alias: str) -> Column:
    """Return the exact sum of the SQL expression ``amount_sql`` as a column named ``alias``."""
    return expr(f"CAST(sum({amount_sql}) AS {MONEY_TOTAL}) AS {alias}")
