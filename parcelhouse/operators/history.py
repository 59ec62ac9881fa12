"""SCD Type 2 history tables: one row per version of a key, valid over ``[valid_from, valid_to)``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lag,
    lead,
    least,
    lit,
    struct,
)

from parcelhouse.operators.cdc import DELETE, EventColumns, select_events
from parcelhouse.operators.cleaning import add_load_timestamp
from parcelhouse.operators.joins import lookup_join, split_by_bloom_filter
from parcelhouse.operators.ranking import latest_per_key
from parcelhouse.operators.timeline import as_of_join, with_next_time


def _to_version_boundaries(events: DataFrame, columns: EventColumns) -> DataFrame:
    """Convert CDC events to open versions. A delete is a boundary that only closes the previous version."""
    return select_events(events, columns).selectExpr(
        columns.key,
        *columns.attributes,
        f"{columns.time} AS valid_from",
        f"CAST(NULL AS {dict(events.dtypes)[columns.time]}) AS valid_to",
        f"{columns.op} = '{DELETE}' AS _ends",
        f"{columns.sequence} AS _sequence",
    )


def _build_validity_intervals(
    boundaries: DataFrame, key: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Deduplicate boundaries by key and time, then close each version at the key's next boundary."""
    deduplicated = latest_per_key(boundaries, [key, "valid_from"], tiebreakers).drop(
        *tiebreakers
    )
    versions = with_next_time(
        deduplicated, key, "valid_from", "_next", key_source=boundaries
    ).filter("NOT _ends")
    intervals = versions.withColumn("valid_to", least("valid_to", "_next")).drop(
        "_ends", "_next"
    )
    return intervals.withColumn("is_current", isnull("valid_to"))


def build_history_from_events(events: DataFrame, columns: EventColumns) -> DataFrame:
    """Build history from CDC events: each insert or update opens a version, and the key's next event closes it.

    Only the last event per key and timestamp is used, so versions are never zero-length or overlapping.
    """
    return _build_validity_intervals(
        _to_version_boundaries(events, columns), columns.key, ["_sequence"]
    )


def extend_history(
    history: DataFrame | None,
    events: DataFrame,
    columns: EventColumns,
    inserted_at: datetime,
) -> DataFrame:
    """Close the open versions of changed keys and append new versions from ``events``, with ``_inserted_at``.

    ``history`` must contain all versions that are open or were closed after the batch's first event. Existing
    versions are not duplicated, so a batch can be safely replayed, even with newer events added.
    """
    boundaries = add_load_timestamp(
        _to_version_boundaries(events, columns), "_inserted_at", inserted_at
    )
    if history is None:
        return _build_validity_intervals(boundaries, columns.key, ["_sequence"]).select(
            columns.key,
            *columns.attributes,
            "valid_from",
            "valid_to",
            "is_current",
            "_inserted_at",
        )
    # Bloom filter false positives are harmless: rebuilding intervals is a no-op for keys without events.
    candidates, unaffected = split_by_bloom_filter(history, boundaries, columns.key)
    stored_boundaries = candidates.drop("is_current").withColumns(
        {"_ends": lit(False), "_stored": lit(True)}
    )
    all_boundaries = stored_boundaries.unionByName(boundaries, allowMissingColumns=True)
    return unaffected.unionByName(
        _build_validity_intervals(all_boundaries, columns.key, ["_stored", "_sequence"])
    )


def rebuild_history_for_keys(
    history: DataFrame,
    events: DataFrame,
    keys: DataFrame,
    columns: EventColumns,
    inserted_at: datetime | None = None,
) -> DataFrame:
    """Rebuild history for the given distinct keys from the full CDC feed, leaving other keys unchanged.

    Use this for late-arriving events, which may fall before, between or exactly on existing versions. If the
    history has an ``_inserted_at`` column, it is set to ``inserted_at`` for the rebuilt versions.
    """
    rebuilt = build_history_from_events(
        lookup_join(events, keys, columns.key, "left_semi"), columns
    )
    timestamped = add_load_timestamp(rebuilt, "_inserted_at", inserted_at).select(
        *history.columns
    )
    return lookup_join(history, keys, columns.key, "left_anti").unionByName(timestamped)


def join_version_as_of(
    df: DataFrame,
    time_column: str,
    events: DataFrame,
    columns: EventColumns,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the attributes and ``valid_from`` of the version valid as of ``time_column``, or nulls if there is none.

    ``key_source`` is an optional DataFrame with the same keys as ``df`` that is cheaper to scan.
    """
    boundaries = latest_per_key(
        _to_version_boundaries(events, columns),
        [columns.key, "valid_from"],
        "_sequence",
    )
    keys = (
        (df if key_source is None else key_source)
        .select(columns.key)
        .union(events.select(columns.key))
    )
    joined = as_of_join(
        df,
        boundaries,
        columns.key,
        time_column,
        "valid_from",
        [*columns.attributes, "_ends"],
        keys,
    )
    null_if_deleted = {
        name: expr(f"IF(_ends, NULL, {name})")
        for name in ("valid_from", *columns.attributes)
    }
    return joined.withColumns(null_if_deleted).drop("_ends")


def apply_snapshots(
    open_versions: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    date_column: str,
    dates: Sequence[date],
) -> DataFrame:
    """Apply full snapshots, taken on the ascending ``dates``, to the open versions and return the resulting history.

    A new key opens a version, a change in ``tracked_columns`` closes one and opens the next, and a key missing
    from a snapshot is closed. All snapshots are applied in one shuffle. Each must have one row per key, so the
    size of a window partition is bounded by the number of dates.
    """
    date_array = lit(list(dates)).cast("array<date>")
    snapshot_date = col(date_column)
    snapshot_number = array_position(date_array, snapshot_date)
    snapshot_rows = snapshots.select(
        key,
        *tracked_columns,
        snapshot_date.alias("valid_from"),
        snapshot_number.alias("_no"),
    )
    if open_versions is not None:
        snapshot_rows = snapshot_rows.unionByName(
            open_versions.selectExpr(key, *tracked_columns, "valid_from", "0L AS _no")
        )

    key_window = Window.partitionBy(key).orderBy("_no")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*tracked_columns)
    compared = snapshot_rows.withColumns(
        {
            "_seen_before": lag("_no").over(key_window),
            "_seen_last": F.max("_no").over(unbounded_window),
            "_unchanged": lag(values).over(key_window).eqNullSafe(values),
        }
    )
    version_starts = compared.filter("NOT (_unchanged AND _seen_before <=> _no - 1)")

    # A version closes at the snapshot after the last one containing it. Snapshot numbers are 1-based, F.get is 0-based.
    last_snapshot_number = coalesce(lead("_seen_before").over(key_window), "_seen_last")
    versions = version_starts.withColumn(
        "valid_to", get(date_array, last_snapshot_number.cast("int"))
    )
    return versions.selectExpr(
        key,
        *tracked_columns,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
