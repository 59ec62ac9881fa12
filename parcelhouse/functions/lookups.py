"""Lookups against small mappings inlined in the query plan. Use a join for mappings stored in tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from parcelhouse.functions.columns import Expression, as_column

Scalar = str | int | float | None


def lookup(code: Expression, mapping: Mapping[str, Scalar], default: Scalar) -> Column:
    """Look up ``code`` by exact match, returning ``default`` if it is null or not found."""
    if not mapping:
        return lit(default)
    lookup_map = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(lookup_map, as_column(code)), lit(default))


def lookup_prefix(
    code: Expression, mapping: Mapping[str, Scalar], default: Scalar
) -> Column:
    """Return the value for the first prefix in ``mapping`` that matches ``code``, or ``default`` if none does."""
    code = as_column(code)
    matches = [
        when(code.startswith(prefix), value) for prefix, value in mapping.items()
    ]
    return coalesce(*matches, lit(default))


def convert_currency(
    amount: Expression,
    currency: Expression,
    rates: Mapping[str, float],
    default_rate: float = 1.0,
) -> Column:
    """Multiply ``amount`` by its currency's exchange rate, without rounding. Null amounts stay null."""
    return as_column(amount) * lookup(currency, rates, default_rate)
