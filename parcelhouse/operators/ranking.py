"""Ranking operators for per-key deduplication and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from parcelhouse.functions.columns import ColumnNames, names


def _first_per_key(
    df: DataFrame, key: ColumnNames, order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by ``order``.

    Spark runs ``row_number() = 1`` as a partial top-1 before the shuffle and a final one after it,
    so each input partition shuffles at most one row per key, even for hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*names(key)).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_per_key(df: DataFrame, key: ColumnNames, order: ColumnNames) -> DataFrame:
    """Return the latest row per key by ``order``. Nulls sort lowest; null keys form their own group."""
    return _first_per_key(df, key, [desc(column) for column in names(order)])


def earliest_per_key(df: DataFrame, key: ColumnNames, order: ColumnNames) -> DataFrame:
    """Return the earliest row per key by ``order``. Nulls sort lowest; null keys form their own group."""
    return _first_per_key(df, key, [asc(column) for column in names(order)])


def dedup_by_key(
    df: DataFrame,
    key: ColumnNames,
    prefer: ColumnNames = (),
    keep: ColumnNames | None = None,
) -> DataFrame:
    """Deduplicate by key deterministically, keeping the highest row by ``prefer``, then by the remaining columns.

    ``keep`` selects which of the remaining columns to return. Columns after the last selected one could only
    break ties between rows with identical output, so they are neither read nor shuffled.
    """
    leading_columns = [*names(key), *names(prefer)]
    remaining_columns = [
        column for column in df.columns if column not in leading_columns
    ]
    selected_columns = remaining_columns if keep is None else names(keep)
    tie_breakers = remaining_columns[
        : max(
            (remaining_columns.index(column) + 1 for column in selected_columns),
            default=0,
        )
    ]
    order = [*names(prefer), *tie_breakers]
    deduped_df = (
        latest_per_key(df, key, order)
        if order
        else df.select(*leading_columns).distinct()
    )
    return deduped_df.select(
        *[
            column
            for column in df.columns
            if column in leading_columns or column in selected_columns
        ]
    )


def get_top_n(
    df: DataFrame, n: int, order: Sequence[Column], rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each partition contributes only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    )
