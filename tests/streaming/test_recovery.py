"""Test that streaming jobs produce the same tables regardless of batching, input order, duplicates and crashes."""

from pathlib import Path

import pytest

from parcelhouse.plans import streams, streams_sql
from parcelhouse.sources.feeds import append_feed, read_feed
from parcelhouse.streaming.change_feed import (
    BeforeAfterAudit,
    ChangeAudit,
    CustomerReplica,
    TierTotals,
)
from parcelhouse.streaming.customers import CurrentValues, ProfileIngest
from parcelhouse.streaming.margin import DailyMargin
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    collect_sorted,
    stopping_before_commit_of,
)


class LateStartAudit(BeforeAfterAudit):
    def __init__(self, spark, folder):
        super().__init__(spark, folder, start=120)


EXPECTED_SQL = {
    LateStartAudit: streams_sql.STREAM_BEFORE_AFTER_AUDIT,
    ChangeAudit: streams_sql.STREAM_CHANGE_AUDIT,
    CustomerReplica: streams_sql.STREAM_CUSTOMER_REPLICA,
    TierTotals: streams_sql.STREAM_TIER_TOTALS,
    CurrentValues: streams_sql.STREAM_CDC_CURRENT_VALUES,
    ProfileIngest: streams_sql.STREAM_PROFILE_INGEST,
    DailyMargin: streams_sql.STREAM_DAILY_MARGIN,
}


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, odd_feeds, inbox):
    """Return a function that appends half of each of a job's feeds to the inbox, split by hash rather than time."""

    def append_split(job, split):
        for feed in job.feeds:
            append_feed(
                read_feed(spark, odd_feeds, feed).filter(f"pmod(hash(*), 2) = {split}"),
                inbox,
                feed,
            )

    return append_split


@pytest.mark.parametrize("job_type", EXPECTED_SQL)
def test_batch_replay_is_idempotent(spark, odd_feeds, folder, inbox, deliver, job_type):
    class CrashBeforeCheckpointJob(job_type):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise SimulatedCrash("stopped before the checkpoint")

    job = job_type(spark, folder)
    for split in (0, 1):
        deliver(job, split)
        with pytest.raises(Exception, match="stopped before the checkpoint"):
            CrashBeforeCheckpointJob(spark, folder).catch_up(inbox)
        job.catch_up(inbox)
    job.catch_up(inbox)
    assert_matches_sql(job.read(), EXPECTED_SQL[job_type], odd_feeds)
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("job_type", "table_name"),
    [
        (DailyMargin, "daily"),
        (DailyMargin, "journal"),
        (ProfileIngest, "profile_quarantine"),
        (ChangeAudit, "audit"),
    ],
)
def test_recovers_from_partial_write_and_duplicate_file(
    spark, odd_feeds, folder, inbox, deliver, job_type, table_name
):
    job = job_type(spark, folder)
    deliver(job, 0)
    with stopping_before_commit_of(table_name):
        job.catch_up(inbox)
    deliver(job, 0)
    deliver(job, 1)
    job.catch_up(inbox)
    assert_matches_sql(job.read(), EXPECTED_SQL[job_type], odd_feeds)


def test_daily_margin_does_not_rescan_earlier_batches(
    spark, odd_feeds, folder, inbox, deliver
):
    job = DailyMargin(spark, folder)
    for split in (0, 1):
        deliver(job, split)
        job.catch_up(inbox)
        for file in Path(folder).glob("journal/*.parquet"):
            # Corrupt the file so that any task that reads it fails.
            file.write_bytes(b"x" * file.stat().st_size)
    assert_matches_sql(job.read(), EXPECTED_SQL[DailyMargin], odd_feeds)


def test_backlog_is_processed_in_multiple_batches(
    spark, odd_feeds, folder, inbox, deliver
):
    job = TierTotals(spark, folder)
    deliver(job, 0)
    deliver(job, 1)
    job.catch_up(inbox, batch_bytes=1)
    assert len(list(Path(folder).glob("checkpoint/commits/[0-9]*"))) == 2
    assert_matches_sql(job.read(), EXPECTED_SQL[TierTotals], odd_feeds)


def test_preview_registers_view_of_changes_from_start_version(spark, odd_feeds):
    preview_df = streams.stream_change_preview(spark, odd_feeds, start=120)
    expected_df = read_feed(spark, odd_feeds, "customer_change_feed").filter(
        "_commit_version >= 120"
    )
    assert_rows(
        spark.table("customer_change_preview"),
        collect_sorted(expected_df, *preview_df.columns),
    )
    assert not spark.streams.active
