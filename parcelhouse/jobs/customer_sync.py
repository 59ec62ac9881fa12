"""Sync the customer current-state and history tables from CDC events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from parcelhouse.functions.dates import month_sql, timestamp_literal
from parcelhouse.models.customers import CAPTURED_CHANGES
from parcelhouse.models.extracts import build_customer_versions, get_extract_dates
from parcelhouse.operators.cdc import get_latest_changes, select_events
from parcelhouse.operators.cleaning import add_load_timestamp
from parcelhouse.operators.history import extend_history, rebuild_history_for_keys
from parcelhouse.operators.incremental import LoadWindow
from parcelhouse.operators.joins import lookup_join
from parcelhouse.operators.merge import upsert_or_delete
from parcelhouse.session import cached
from parcelhouse.sources.control import SUCCESS, ControlTable
from parcelhouse.sources.tables import Partitioning, StoredTable
from parcelhouse.sources.upserts import KeyedTable, append_if_absent

VALUES = "customer_values"
HISTORY = "customer_history"
LATE_CHANGES = "late_changes"
RUNS = "customer_sync_runs"
LATE_VALUES = "late_values"
TABLES_WITH_LATE_CHANGES = (VALUES, HISTORY, LATE_CHANGES, RUNS)

_OPEN_PARTITION = "open"


class HistoryTable(StoredTable):
    """SCD Type 2 customer history, partitioned by closing month (or ``open``) so loads can prune old versions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            Partitioning(
                "closed_in", f"coalesce({month_sql('valid_to')}, '{_OPEN_PARTITION}')"
            ),
        )

    def load_changes(self, changes: DataFrame, window: LoadWindow) -> None:
        """Apply the CDC events in ``window``, which must follow the windows already loaded."""
        first_month = window.start.isoformat()[:7] if window.start else ""
        partitions, existing_history = set(), None
        if self.exists():
            partitions = {
                name
                for name in self.partitions()
                if name == _OPEN_PARTITION or name >= first_month
            }
            existing_history = self.read(partitions=partitions)
        batch = window.slice(changes, CAPTURED_CHANGES.time)
        self.replace_partitions(
            partitions,
            extend_history(existing_history, batch, CAPTURED_CHANGES, window.cutoff),
        )

    def repair(
        self,
        all_changes: DataFrame,
        late_changes: DataFrame,
        loaded_at: datetime | None = None,
    ) -> None:
        """Rebuild history for customers with late-arriving changes, rewriting only the affected partitions."""
        late_events = select_events(late_changes, CAPTURED_CHANGES)
        with cached(late_events.select("customer_id").distinct()) as customer_ids:
            partitions = self.partitions_of(
                lookup_join(self.read(), customer_ids, "customer_id", "left_semi")
            )
            repaired = rebuild_history_for_keys(
                self.read(partitions=partitions),
                all_changes,
                customer_ids,
                CAPTURED_CHANGES,
                loaded_at,
            )
            self.replace_partitions(partitions, repaired)

    def load_extracts(self, extracts: DataFrame) -> None:
        """Apply raw full customer extracts, ignoring any that are not newer than the latest stored change.

        Reads only the open partition and the latest closed partition. Earlier extracts are not required.
        """
        open_versions = None
        if self.exists():
            open_versions = self.read([_OPEN_PARTITION])
            recent_versions = self.read(
                [_OPEN_PARTITION, *sorted(self.partitions() - {_OPEN_PARTITION})[-1:]]
            )
            (last_change_date,) = recent_versions.agg(
                F.max(greatest("valid_from", "valid_to"))
            ).first()
            if last_change_date:
                extracts = extracts.filter(f"extract_date > DATE '{last_change_date}'")
        self.replace_partitions(
            [_OPEN_PARTITION],
            build_customer_versions(
                extracts, get_extract_dates(extracts), open_versions
            ),
        )


class CustomerSync:
    """Incrementally loads CDC ``changes`` into the tables under ``folder``, using event-time windows."""

    def __init__(self, changes: DataFrame, folder: str):
        spark = changes.sparkSession
        self.changes = changes
        self.values = KeyedTable(spark, f"{folder}/{VALUES}", "customer_id")
        self.history = HistoryTable(spark, f"{folder}/{HISTORY}")
        self.runs = StoredTable(spark, f"{folder}/{RUNS}")
        self.control = ControlTable(spark, f"{folder}/control", job="customer_sync")

    def run(
        self, cutoff: datetime, targets: Sequence[str] = (VALUES, HISTORY, RUNS)
    ) -> None:
        """Load each target up to ``cutoff``. Safe to rerun on failure."""
        loaders = {
            VALUES: self.merge_values,
            HISTORY: self.merge_history,
            LATE_CHANGES: self.repair_late,
            LATE_VALUES: partial(self.repair_late, in_history=False),
            RUNS: self.record_run,
        }
        self.control.load_up_to(cutoff, {target: loaders[target] for target in targets})

    def merge_values(self, window: LoadWindow) -> None:
        """Upsert or delete each customer according to its latest change in the window."""
        self._apply_last(
            window.slice(self.changes, CAPTURED_CHANGES.time), window.cutoff
        )

    def merge_history(self, window: LoadWindow) -> None:
        """Apply all changes in the window to the history table."""
        self.history.load_changes(self.changes, window)

    def repair_late(self, ingest_window: LoadWindow, in_history: bool = True) -> None:
        """Rebuild customers with changes that arrived after their event-time window was loaded."""
        watermark = self.control.marks().get(VALUES)
        if watermark is None:
            return
        ingested_changes = ingest_window.slice(self.changes, "ingested_at")
        late_changes = LoadWindow(cutoff=watermark).slice(
            ingested_changes, CAPTURED_CHANGES.time
        )
        changes_to_cutoff = LoadWindow(cutoff=ingest_window.cutoff).slice(
            self.changes, CAPTURED_CHANGES.time
        )
        customer_ids = late_changes.select("customer_id").distinct()
        self._apply_last(
            lookup_join(changes_to_cutoff, customer_ids, "customer_id", "left_semi"),
            ingest_window.cutoff,
        )
        if in_history:
            self.history.repair(changes_to_cutoff, late_changes, ingest_window.cutoff)

    def record_run(self, window: LoadWindow) -> None:
        """Record the window's event and customer counts, and both tables' row counts, in the run log."""
        events = select_events(
            window.slice(self.changes, CAPTURED_CHANGES.time), CAPTURED_CHANGES
        )
        counts = (
            events.select("customer_id", "cdc_scn")
            .distinct()
            .agg(
                expr("count(*) AS event_count"),
                expr("count(DISTINCT customer_id) AS customer_count"),
            )
        )
        log_entry = counts.select(
            timestamp_literal(window.cutoff).alias("cutoff"),
            timestamp_literal(window.start).alias("window_start"),
            "*",
            self.values.row_count().alias("value_rows"),
            self.history.row_count().alias("history_rows"),
            lit(SUCCESS).alias("status"),
        )
        append_if_absent(
            self.runs, log_entry, col("cutoff") == timestamp_literal(window.cutoff)
        )

    def _apply_last(self, changes: DataFrame, loaded_at: datetime) -> None:
        self.values.merge(
            add_load_timestamp(
                get_latest_changes(changes, CAPTURED_CHANGES), "_ingest_at", loaded_at
            ),
            upsert_or_delete,
        )
