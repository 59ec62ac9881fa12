"""Queries on the versioned loyalty table and its change log: time travel, audits, retention and erasure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators import changelog
from parcelhouse.operators.merge import delete_where, insert_rows, update_where
from parcelhouse.operators.ranking import earliest_per_key
from parcelhouse.operators.schemas import union_labelled
from parcelhouse.session import new_temp_path
from parcelhouse.sources.feeds import read_feed
from parcelhouse.sources.folders import write_new_folder
from parcelhouse.sources.logged import VersionedTable
from parcelhouse.sources.tables import StoredTable

LOYALTY_COLUMNS = ("customer_id", "customer_name", "tier", "credit_limit")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "customer_change_feed")


def versioned_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of four commits: initial load, new members, tier upgrades and low-credit-limit deletes."""
    inserts_df = _log(spark, data_dir).filter("_change_type = 'insert'")
    new_members_df = earliest_per_key(
        inserts_df, "customer_id", "_commit_version"
    ).filter("_commit_version > 0")
    upgrade_values = {"tier": "'PRIME'", "credit_limit": "credit_limit * 2"}

    table = VersionedTable(spark, new_temp_path(spark, "loyalty"))
    table.commit(
        insert_rows(
            None, inserts_df.filter("_commit_version = 0").select(*LOYALTY_COLUMNS)
        )
    )
    table.commit(insert_rows(table.read(), new_members_df))
    table.commit(
        update_where(
            table.read(), "tier = 'PLUS' AND credit_limit >= 5000000", upgrade_values
        )
    )
    table.commit(delete_where(table.read(), "credit_limit < 1000000"))
    return table.changes().drop("_commit_timestamp")


def change_feed_range(
    spark: SparkSession, data_dir: str, start: int = 1, end: int | None = 120
) -> DataFrame:
    """Return changes from version ``start`` through ``end`` (the latest version if ``None``), in commit order."""
    return changelog.read_changes(_log(spark, data_dir), start, end).orderBy(
        "_commit_version", "customer_id"
    )


def change_update_audit(
    spark: SparkSession, data_dir: str, start: int = 1
) -> DataFrame:
    """Return the tier and credit limit before and after each update from version ``start`` onward."""
    images_df = changelog.get_update_images(_log(spark, data_dir), start)
    return images_df.select(
        "customer_id", "tier", "credit_limit", "_change_type", "_commit_version"
    )


def state_at_version(
    spark: SparkSession, data_dir: str, version: int = 120
) -> DataFrame:
    """Return a snapshot of the loyalty table as of ``version``."""
    return changelog.get_state_at_version(_log(spark, data_dir), "customer_id", version)


def state_at_time(
    spark: SparkSession, data_dir: str, timestamp: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Return a snapshot of the loyalty table as of ``timestamp``."""
    return changelog.get_state_at_time(_log(spark, data_dir), "customer_id", timestamp)


def net_changes_since_version(
    spark: SparkSession, data_dir: str, version: int = 120
) -> DataFrame:
    """Return the net change records between ``version`` and the latest snapshot, omitting intermediate changes."""
    log_df = _log(spark, data_dir)
    snapshot_df = changelog.get_state_at_version(log_df, "customer_id", version)
    latest_df = changelog.get_latest_state(log_df, "customer_id")
    return changelog.diff_tables(snapshot_df, latest_df, "customer_id").images()


def commit_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, operation and row counts of each commit."""
    return changelog.summarize_commits(_log(spark, data_dir))


def change_feed_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in the customer and partner feeds that are inconsistent with the customer's previous state."""
    feeds = ("customer_change_feed", "partner_change_feed")
    violations_by_feed = {
        feed: changelog.find_continuity_violations(
            read_feed(spark, data_dir, feed), "customer_id"
        )
        for feed in feeds
    }
    return union_labelled(violations_by_feed, "table_name")


def change_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 customer history table from the change log."""
    log_df = _log(spark, data_dir).select(*LOYALTY_COLUMNS, *changelog.LOG_COLUMNS)
    history_table = StoredTable(spark, new_temp_path(spark, "loyalty_history"))
    history_table.overwrite(changelog.build_history_from_log(log_df, "customer_id"))
    return history_table.read()


def change_feed_retention(
    spark: SparkSession, data_dir: str, cutoff_version: int = 180
) -> DataFrame:
    """Compact all changes through ``cutoff_version`` into a base snapshot and write the log to a new directory."""
    compacted_df = changelog.expire_history(
        _log(spark, data_dir), "customer_id", cutoff_version
    )
    return write_new_folder(compacted_df, new_temp_path(spark, "shortened_log"))


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge all records of currently deleted customers and write the log to a new directory."""
    purged_df = changelog.purge_deleted_keys(_log(spark, data_dir), "customer_id")
    return write_new_folder(purged_df, new_temp_path(spark, "purged_log"))
