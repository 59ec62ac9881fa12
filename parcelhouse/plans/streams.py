"""Queries that run the streaming jobs over complete feeds.

Each feed is appended, unmodified, to a landing directory in three increments. The stream stops after each
increment and resumes from its checkpoint for the next, simulating a scheduled job.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators.incremental import split_by_cutoffs
from parcelhouse.session import run_concurrently, new_temp_path
from parcelhouse.sources.feeds import append_feed, read_feed, stream_feed
from parcelhouse.streaming.change_feed import (
    BeforeAfterAudit,
    ChangeAudit,
    CustomerReplica,
    TierTotals,
    preview_changes,
)
from parcelhouse.streaming.customers import CurrentValues, ProfileIngest
from parcelhouse.streaming.margin import DailyMargin
from parcelhouse.streaming.runtime import StreamJob

_MONTHLY_CUTOFFS = (datetime(2026, 2, 1), datetime(2026, 3, 1))
_YEARLY_CUTOFFS = (datetime(2025, 1, 1), datetime(2026, 1, 1))

# Each feed's arrival timestamp column, followed by the cutoffs that split it into increments.
_MICRO_BATCH_SPLITS = {
    "customer_change_feed": ("_commit_timestamp", *_MONTHLY_CUTOFFS),
    "customer_cdc": ("ingested_at", *_MONTHLY_CUTOFFS),
    "profile_messages": ("ingest_timestamp", *_MONTHLY_CUTOFFS),
    "bronze_revenue": ("ingested_at", *_YEARLY_CUTOFFS),
    "bronze_delivery": ("ingested_at", *_YEARLY_CUTOFFS),
}


def _run_in_increments(job: StreamJob, data_dir: str) -> DataFrame:
    landing_dir = f"{job.folder}/inbox"
    for batches in zip(
        *(
            split_by_cutoffs(
                read_feed(job.spark, data_dir, feed), *_MICRO_BATCH_SPLITS[feed]
            )
            for feed in job.feeds
        )
    ):
        run_concurrently(
            job.spark,
            [
                partial(append_feed, batch_df, landing_dir, feed)
                for batch_df, feed in zip(batches, job.feeds)
            ],
        )
        job.catch_up(landing_dir)
    return job.read()


def stream_change_preview(
    spark: SparkSession, data_dir: str, start: int = 0
) -> DataFrame:
    """Stream the loyalty table's change feed from version ``start`` into the ``customer_change_preview`` view."""
    changes_df = stream_feed(spark, data_dir, "customer_change_feed")
    preview_df = changes_df.select(
        "customer_id", "customer_name", "tier", "_change_type", "_commit_version"
    )
    return preview_changes(
        preview_df,
        start,
        new_temp_path(spark, "change_preview"),
        "customer_change_preview",
    )


def stream_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every change feed row into an audit table exactly once and return the table."""
    return _run_in_increments(
        ChangeAudit(spark, new_temp_path(spark, "change_audit")), data_dir
    )


def stream_before_after_audit(
    spark: SparkSession, data_dir: str, start: int = 120
) -> DataFrame:
    """Return the old and new tier and credit limit for each streamed change from version ``start`` onward."""
    return _run_in_increments(
        BeforeAfterAudit(spark, new_temp_path(spark, "before_after_audit"), start),
        data_dir,
    )


def stream_customer_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the loyalty table by streaming its change feed."""
    return _run_in_increments(
        CustomerReplica(spark, new_temp_path(spark, "replica")), data_dir
    )


def stream_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate customer count and total credit per tier and city from streamed row images."""
    return _run_in_increments(
        TierTotals(spark, new_temp_path(spark, "tier_totals")), data_dir
    )


def stream_cdc_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current values from CDC events streamed in arrival order."""
    return _run_in_increments(
        CurrentValues(spark, new_temp_path(spark, "current_values")), data_dir
    )


def stream_profile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of streamed profile messages written to silver and to quarantine."""
    return _run_in_increments(
        ProfileIngest(spark, new_temp_path(spark, "profile_ingest")), data_dir
    )


def stream_daily_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily profit per service from the revenue and delivery streams."""
    return _run_in_increments(
        DailyMargin(spark, new_temp_path(spark, "daily_margin")), data_dir
    )
