"""Customer account queries: current values and history from CDC events, CDC messages and full extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from parcelhouse.functions.dates import format_month
from parcelhouse.jobs.accounts import DELETE_POLICIES, AccountTable, merge_change_batch
from parcelhouse.jobs.customer_sync import (
    HISTORY,
    LATE_CHANGES,
    VALUES,
    CustomerSync,
    HistoryTable,
)
from parcelhouse.models.customers import (
    ATTRIBUTES,
    CAPTURED_CHANGES,
    account_events,
    parse_account_messages,
)
from parcelhouse.models.extracts import derive_customer_changes, get_extract_dates
from parcelhouse.operators.cdc import (
    active_rows,
    get_first_changes,
    get_latest_changes,
    get_latest_events,
)
from parcelhouse.operators.history import build_history_from_events
from parcelhouse.operators.incremental import LoadWindow, split_by_cutoffs
from parcelhouse.operators.merge import insert_rows
from parcelhouse.operators.schemas import union_all, union_labelled
from parcelhouse.session import cached, materialize, run_concurrently, new_temp_path
from parcelhouse.sources.feeds import read_feed
from parcelhouse.sources.logged import VersionedTable

FEBRUARY, MARCH, APRIL, MAY = (datetime(2026, month, 1) for month in (2, 3, 4, 5))
CUTOFFS = (FEBRUARY, MARCH, APRIL)


def _create_customer_sync(spark: SparkSession, data_dir: str) -> CustomerSync:
    return CustomerSync(
        read_feed(spark, data_dir, "customer_cdc"),
        new_temp_path(spark, "customer_sync"),
    )


def cdc_current_value_load(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Apply CDC events incrementally up to each cutoff and return each customer's current values."""
    sync = _create_customer_sync(spark, data_dir)
    for cutoff in cutoffs:
        sync.run(cutoff, [VALUES])
    return sync.values.read().drop("cdc_scn")


def cdc_history_load(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Apply CDC events incrementally up to each cutoff and return the SCD Type 2 customer history."""
    sync = _create_customer_sync(spark, data_dir)
    for cutoff in cutoffs:
        sync.run(cutoff, [HISTORY])
    return sync.history.read()


def cdc_watermark_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three monthly syncs of the current-value and history tables and return the run log.

    The second run simulates a partial failure: it updates only the current-value table and is then retried.
    """
    sync = _create_customer_sync(spark, data_dir)
    sync.run(FEBRUARY)
    sync.merge_values(LoadWindow(sync.control.marks()[VALUES], MARCH))
    sync.run(MARCH)
    sync.run(APRIL)
    return sync.runs.read()


def cdc_sync_with_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current values after syncs in March and May that also repair late-arriving changes.

    Each run reads only the events ingested by its cutoff.
    """
    changes_df = read_feed(spark, data_dir, "customer_cdc")
    sync_dir = new_temp_path(spark, "customer_sync")
    for cutoff in (MARCH, MAY):
        sync = CustomerSync(
            LoadWindow(cutoff=cutoff).slice(changes_df, "ingested_at"), sync_dir
        )
        sync.run(cutoff, [VALUES, HISTORY, LATE_CHANGES])
    return sync.values.read().drop("_ingest_at")


def cdc_strict_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table as of 1 March (version 0) and after a strict merge of later changes (version 1)."""
    earlier_df, later_df = split_by_cutoffs(
        read_feed(spark, data_dir, "customer_cdc"), "cdc_timestamp", MARCH
    )
    table = VersionedTable(spark, new_temp_path(spark, "customers"))
    initial_df = active_rows(get_latest_changes(earlier_df, CAPTURED_CHANGES)).select(
        "customer_id", *ATTRIBUTES, "updated_at"
    )
    versions = [
        table.commit(insert_rows(None, initial_df)),
        merge_change_batch(table, get_latest_events(later_df, CAPTURED_CHANGES)),
    ]
    snapshots_df = union_labelled(
        {version: table.read(version) for version in versions}, "table_version"
    )
    return snapshots_df.withColumn(
        "table_version", expr("CAST(table_version AS BIGINT)")
    )


def cdc_first_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first update or delete per month, which marks when the stored values became stale."""
    changes_df = read_feed(spark, data_dir, "customer_cdc").withColumn(
        "batch_month", format_month("cdc_timestamp")
    )
    first_changes_df = get_first_changes(
        changes_df, CAPTURED_CHANGES, batch=["batch_month"]
    )
    return first_changes_df.select(
        "batch_month", "customer_id", "cdc_op", "cdc_timestamp", "cdc_scn"
    )


def cdc_late_event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from events ingested by 1 March, then repair it with the events ingested later."""
    changes_df = read_feed(spark, data_dir, "customer_cdc")
    on_time_df, late_df = split_by_cutoffs(changes_df, "ingested_at", MARCH)
    history = HistoryTable(spark, new_temp_path(spark, "customer_history"))
    history.overwrite(build_history_from_events(on_time_df, CAPTURED_CHANGES))
    history.repair(changes_df, late_df)
    return history.read()


def cdc_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CDC messages, flat or enveloped, into deduplicated typed events."""
    return parse_account_messages(read_feed(spark, data_dir, "cdc_messages")).distinct()


def _build_soft_deleted_accounts(spark: SparkSession, data_dir: str) -> AccountTable:
    accounts = AccountTable(spark, new_temp_path(spark, "accounts"))
    with cached(
        account_events(read_feed(spark, data_dir, "cdc_messages"))
    ) as events_df:
        accounts.start(events_df)
        accounts.apply(events_df, "soft")
    return accounts


def customer_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all CDC messages with soft deletes: deleted accounts are flagged and retain their last attributes."""
    accounts_df = _build_soft_deleted_accounts(spark, data_dir).read()
    return accounts_df.select(
        "customer_id", *ATTRIBUTES, "is_deleted", "deleted_at", "_ingest_at"
    )


def customer_active_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that are not soft-deleted, for current-state reporting."""
    return (
        _build_soft_deleted_accounts(spark, data_dir)
        .active()
        .select("customer_id", *ATTRIBUTES)
    )


def customer_hard_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts with their updates, then hard-delete every customer that has any delete event."""
    accounts = AccountTable(spark, new_temp_path(spark, "accounts"))
    with cached(
        account_events(read_feed(spark, data_dir, "cdc_messages"))
    ) as events_df:
        accounts.start(events_df, with_updates=True)
        accounts.remove_deleted(events_df)
    return accounts.read().select("customer_id", *ATTRIBUTES)


def account_delete_run(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Apply CDC messages monthly to a soft-delete table and a hard-delete table, and return metrics per run."""

    def compute_run_metrics(events_df: DataFrame, policy: str) -> DataFrame:
        accounts = AccountTable(spark, new_temp_path(spark, "accounts"))
        run_metrics = []
        accounts.start(events_df)
        for start, cutoff in pairwise([None, *cutoffs]):
            accounts.apply(events_df, policy, LoadWindow(start, cutoff))
            run_metrics.append(materialize(accounts.figures(cutoff), "account_figures"))
        return union_all(run_metrics)

    events_df = materialize(
        account_events(read_feed(spark, data_dir, "cdc_messages")), "account_events"
    )
    results = run_concurrently(
        spark,
        [partial(compute_run_metrics, events_df, policy) for policy in DELETE_POLICIES],
    )
    return union_labelled(dict(zip(DELETE_POLICIES, results)), "policy")


def customer_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer history from full extracts: backfill the older ones, then load the latest incrementally."""
    extracts_df = read_feed(spark, data_dir, "bronze_customers")
    is_latest = (
        extracts_df["extract_date"] == extracts_df.agg(F.max("extract_date")).first()[0]
    )
    history = HistoryTable(spark, new_temp_path(spark, "customer_snapshots"))
    history.load_extracts(extracts_df.filter(~is_latest))
    history.load_extracts(extracts_df.filter(is_latest))
    return history.read()


def extract_diff_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed, including deletes, by diffing consecutive customer extracts."""
    extracts_df = read_feed(spark, data_dir, "bronze_customers")
    return derive_customer_changes(extracts_df, get_extract_dates(extracts_df))
