"""Skew-aware lead and as-of join operators.

A window partitioned by key sorts all of a key's rows in one task. To avoid skew, detected hot keys are split into
buckets that are processed independently, then linked using one or two boundary rows each. Other keys use one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from parcelhouse.functions.columns import ColumnNames, names
from parcelhouse.functions.dates import time_bucket
from parcelhouse.operators.joins import compute_salt_counts

BUCKET_SECONDS = 900
"""Limits a hot key's window partition to 15 minutes of data or its boundary rows (at most about 70,000 per year)."""


def _bucket_hot_keys(
    df: DataFrame, key: ColumnNames, bucket_expr: Column, key_source: DataFrame | None
) -> DataFrame:
    """Add the bucket column ``_slice``, which is null unless the key is hot in ``key_source`` (default: ``df``)."""
    hot_keys_df = broadcast(
        compute_salt_counts(df if key_source is None else key_source, key)
    )
    joined_df = df.join(hot_keys_df, struct(*names(key)) == col("_hot_key"), "left")
    return joined_df.withColumn(
        "_slice", when(isnotnull("_hot_key"), bucket_expr)
    ).drop(*hot_keys_df.columns)


def with_next_value(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    value_column: str,
    output_column: str,
    bucket_expr: Column,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the next row's ``value_column`` within each key, or null for the key's last row.

    ``order`` must be unique within a key, ``value_column`` non-null, and ``bucket_expr`` non-decreasing in ``order``.
    ``key_source`` is an optional DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys.
    """
    bucket_window = Window.partitionBy(*names(key), "_slice").orderBy(*names(order))
    lead_df = _bucket_hot_keys(df, key, bucket_expr, key_source).withColumns(
        {
            output_column: lead(value_column).over(bucket_window),
            "_position": row_number().over(bucket_window),
        }
    )
    # A single IF prevents pushdown of the _slice predicate below the window, so both branches reuse the same shuffle.
    is_boundary = (
        f"IF(_slice IS NULL, false, _position = 1 OR `{output_column}` IS NULL)"
    )
    key_window = Window.partitionBy(*names(key)).orderBy(*names(order))
    boundary_df = lead_df.filter(is_boundary).withColumn(
        output_column, coalesce(output_column, lead(value_column).over(key_window))
    )
    return (
        lead_df.filter(f"NOT {is_boundary}")
        .union(boundary_df)
        .drop("_slice", "_position")
    )


def with_next_time(
    df: DataFrame,
    key: ColumnNames,
    time_column: str,
    output_column: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the next row's timestamp within each key. Timestamps must be unique per key."""
    return with_next_value(
        df,
        key,
        time_column,
        time_column,
        output_column,
        time_bucket(time_column, BUCKET_SECONDS),
        key_source,
    )


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key: ColumnNames,
    row_time: str,
    event_time: str,
    value_columns: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``event_time`` and ``value_columns`` from the latest event with the same key at or before ``row_time``.

    The added columns are null if no event matches or the row's key or timestamp is null. Event timestamps must be
    unique per key. Rows and events are unioned and sorted together, which avoids a many-to-many join.
    """
    key = names(key)
    right_df = events_df.dropna(subset=[*key, event_time]).select(
        *key,
        col(event_time).alias("_time"),
        struct(event_time, *value_columns).alias("_event"),
    )
    left_df = df.select(
        *key, col(row_time).alias("_time"), struct(*df.columns).alias("_row")
    )
    combined_df = right_df.unionByName(left_df, allowMissingColumns=True)
    bucketed_df = _bucket_hot_keys(
        combined_df, key, time_bucket("_time", BUCKET_SECONDS), key_source
    )

    last_event = last("_event", ignorenulls=True)
    prior_buckets_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        bucketed_df.filter("_slice IS NOT NULL")
        .groupBy(*key, "_slice")
        .agg(max_by("_event", f"_event.`{event_time}`").alias("_event"))
        .withColumn("_event", last_event.over(prior_buckets_window))
    )

    # Events carried forward from prior buckets have a null _time and sort first. On ties, events precede left-side rows.
    forward_fill_window = (
        Window.partitionBy(*key, "_slice")
        .orderBy("_time", isnotnull("_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = bucketed_df.unionByName(
        carry_forward_df, allowMissingColumns=True
    ).withColumn("_event", last_event.over(forward_fill_window))
    return filled_df.filter("_row IS NOT NULL").select("_row.*", "_event.*")
