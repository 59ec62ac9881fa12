"""Apply CDC events to account tables using a strict merge, soft deletes or hard deletes."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from parcelhouse.functions.dates import timestamp_literal, utc_now
from parcelhouse.models.customers import CAPTURED_CHANGES, CHANGE_MESSAGES
from parcelhouse.operators.cdc import (
    active_rows,
    apply_strict_merge,
    apply_updates,
    delete_for_good,
    build_initial_state,
    hard_delete,
    soft_delete,
)
from parcelhouse.operators.cleaning import add_load_timestamp
from parcelhouse.operators.incremental import LoadWindow
from parcelhouse.sources.logged import VersionedTable
from parcelhouse.sources.upserts import KeyedTable

log = logging.getLogger(__name__)

DELETE_POLICIES = {"soft": soft_delete, "hard": delete_for_good}


def merge_change_batch(table: VersionedTable, batch: DataFrame) -> int:
    """Merge a CDC batch with one change per customer, log its row counts, and return the committed version."""
    changes = batch.withColumn("updated_at", batch[CAPTURED_CHANGES.time])
    version = table.commit(
        apply_strict_merge(table.read(), changes, CAPTURED_CHANGES, one_per_key=True)
    )
    log.info("Merged a batch of changes: %s", table.history(version).first())
    return version


class AccountTable(KeyedTable):
    """A table with one row per customer, maintained from parsed CDC events."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "customer_id")

    def start(
        self, events: DataFrame, with_updates: bool = False, at: datetime | None = None
    ) -> None:
        """Initialise the table from each customer's first snapshot or insert event, optionally applying later updates."""
        accounts = build_initial_state(events, CHANGE_MESSAGES)
        if with_updates:
            accounts = apply_updates(accounts, events, CHANGE_MESSAGES)
        self.overwrite(add_load_timestamp(accounts, "_ingest_at", at))

    def apply(
        self, events: DataFrame, policy: str, window: LoadWindow = LoadWindow()
    ) -> None:
        """Apply the updates and deletes in ``window``. The ``soft`` policy flags deleted rows; ``hard`` removes them.

        ``_ingest_at`` is set on changed rows only, to the window's cutoff or the current time if there is none.
        Events that are not newer than the stored row are ignored, so reruns are idempotent.
        """
        audit_columns = {"_ingest_at": timestamp_literal(window.cutoff or utc_now())}
        self.rewrite(
            window.slice(events, CHANGE_MESSAGES.time),
            lambda target, batch, _key: DELETE_POLICIES[policy](
                target, batch, CHANGE_MESSAGES, audit_columns
            ),
        )

    def remove_deleted(self, events: DataFrame) -> None:
        """Hard-delete customers that have a delete event, purging them from the table's data files."""
        self.rewrite(
            events,
            lambda target, batch, _key: hard_delete(target, batch, CHANGE_MESSAGES),
        )

    def active(self) -> DataFrame:
        """Return the customers that are not soft-deleted."""
        return active_rows(self.read())

    def figures(self, cutoff: datetime) -> DataFrame:
        """Return one row of table metrics after the run ending at ``cutoff``."""
        return self.read().agg(
            timestamp_literal(cutoff).alias("cutoff"),
            expr("count(*) AS stored_rows"),
            expr("count_if(NOT is_deleted) AS active_rows"),
            expr(
                "coalesce(sum(credit_limit) FILTER (WHERE NOT is_deleted), 0) AS active_credit"
            ),
            count_if(col("_ingest_at") == timestamp_literal(cutoff)).alias(
                "stamped_rows"
            ),
        )
