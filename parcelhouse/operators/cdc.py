"""Operators for applying change data capture (CDC) events to current-state tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from parcelhouse.functions.columns import Expression
from parcelhouse.operators.merge import (
    Delete,
    ChangeSet,
    Insert,
    Update,
    delete_keys,
    merge,
    merge_distinct,
)
from parcelhouse.operators.ranking import earliest_per_key, latest_per_key

INSERT, UPDATE, DELETE = "I", "U", "D"

SNAPSHOT_OP = "R"
"""The operation code for rows read during the initial snapshot of the source table."""

AuditColumns = Mapping[str, Expression] | None
"""Audit column values, such as a load timestamp, set only on rows changed by an event."""


@dataclass(frozen=True)
class EventColumns:
    """The column mapping for a CDC feed. Events for each key are ordered by ``time``, then by ``sequence``."""

    key: str
    attributes: Sequence[str]
    op: str
    time: str
    sequence: str

    @property
    def order(self) -> list[str]:
        """The columns used to order events within a key."""
        return [self.time, self.sequence]


def select_events(
    feed: DataFrame,
    columns: EventColumns,
    ops: Sequence[str] = (INSERT, UPDATE, DELETE),
) -> DataFrame:
    """Uppercase the operation column and keep the rows whose operation is in ``ops``."""
    return feed.withColumn(columns.op, upper(columns.op)).filter(
        col(columns.op).isin(*ops)
    )


def get_latest_events(feed: DataFrame, columns: EventColumns) -> DataFrame:
    """Return the latest insert, update or delete event for each key."""
    return latest_per_key(select_events(feed, columns), columns.key, columns.order)


def get_latest_changes(feed: DataFrame, columns: EventColumns) -> DataFrame:
    """Return the attributes, ``updated_at``, sequence number and ``is_deleted`` flag of each key's latest event."""
    return get_latest_events(feed, columns).selectExpr(
        columns.key,
        *columns.attributes,
        f"{columns.time} AS updated_at",
        columns.sequence,
        f"{columns.op} = '{DELETE}' AS is_deleted",
    )


def get_first_changes(
    feed: DataFrame, columns: EventColumns, batch: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest update or delete for each combination of key and ``batch`` columns."""
    return earliest_per_key(
        select_events(feed, columns, (UPDATE, DELETE)),
        [*batch, columns.key],
        columns.order,
    )


def active_rows(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows using the ``is_deleted`` flag."""
    return df.filter("NOT is_deleted")


def apply_strict_merge(
    target: DataFrame,
    batch: DataFrame,
    columns: EventColumns,
    one_per_key: bool = False,
) -> ChangeSet:
    """Merge a batch, applying updates and deletes only to existing keys and inserts only to new keys.

    The job fails if two batch rows would change the same key. Set ``one_per_key`` for a cheaper plan on unique keys.
    """
    clauses = [
        Delete(when=f"s.{columns.op} = '{DELETE}'"),
        Update(when=f"s.{columns.op} = '{UPDATE}'"),
        Insert(when=f"s.{columns.op} = '{INSERT}'"),
    ]
    if one_per_key:
        return merge_distinct(
            target, select_events(batch, columns), columns.key, clauses
        )
    return merge(
        target, select_events(batch, columns), columns.key, clauses, unique_inserts=True
    )


def build_initial_state(feed: DataFrame, columns: EventColumns) -> DataFrame:
    """Build a target for ``apply_updates`` and ``soft_delete`` from each key's earliest snapshot or insert event.

    Each row stores the time and sequence number of its last applied event so that stale events are ignored.
    """
    earliest_events = earliest_per_key(
        select_events(feed, columns, (SNAPSHOT_OP, INSERT)), columns.key, columns.order
    )
    return earliest_events.selectExpr(
        columns.key,
        *columns.attributes,
        *columns.order,
        "false AS is_deleted",
        f"CAST(NULL AS {dict(feed.dtypes)[columns.time]}) AS deleted_at",
    )


def _apply_last(
    target: DataFrame,
    feed: DataFrame,
    columns: EventColumns,
    op: str,
    values: dict | None,
) -> DataFrame:
    """Apply each key's latest ``op`` event if newer than the target row: set ``values``, or delete the row if None."""
    latest_events = latest_per_key(
        select_events(feed, columns, (op,)), columns.key, columns.order
    )
    is_newer = f"(s.{columns.time}, s.{columns.sequence}) > (t.{columns.time}, t.{columns.sequence})"
    order_values = {name: f"s.{name}" for name in columns.order}
    clause = (
        Delete(is_newer) if values is None else Update(values | order_values, is_newer)
    )
    return merge_distinct(target, latest_events, columns.key, [clause]).result()


def apply_updates(
    target: DataFrame,
    feed: DataFrame,
    columns: EventColumns,
    stamp: AuditColumns = None,
) -> DataFrame:
    """Apply the latest update to each existing row, restoring the row if it was soft-deleted."""
    values = {name: f"s.{name}" for name in columns.attributes} | {
        "is_deleted": "false",
        "deleted_at": "NULL",
    }
    return _apply_last(target, feed, columns, UPDATE, values | dict(stamp or {}))


def soft_delete(
    target: DataFrame,
    feed: DataFrame,
    columns: EventColumns,
    stamp: AuditColumns = None,
) -> DataFrame:
    """Apply updates and deletes as if replayed in order. Deletes set ``is_deleted`` and preserve the attributes."""
    delete_values = {"is_deleted": "true", "deleted_at": f"s.{columns.time}"} | dict(
        stamp or {}
    )
    return _apply_last(
        apply_updates(target, feed, columns, stamp),
        feed,
        columns,
        DELETE,
        delete_values,
    )


def delete_for_good(
    target: DataFrame,
    feed: DataFrame,
    columns: EventColumns,
    stamp: AuditColumns = None,
) -> DataFrame:
    """Apply updates and deletes as if replayed in order. Deletes remove the row, and updates cannot restore it."""
    return apply_updates(
        _apply_last(target, feed, columns, DELETE, None), feed, columns, stamp
    )


def hard_delete(target: DataFrame, feed: DataFrame, columns: EventColumns) -> DataFrame:
    """Remove every key that has a delete event, regardless of event order."""
    deleted_keys = (
        select_events(feed, columns, (DELETE,)).select(columns.key).distinct()
    )
    return delete_keys(target, deleted_keys, columns.key)
