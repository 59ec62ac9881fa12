"""CLI command handlers. The first line of each docstring is used as the command's help text."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from parcelhouse.functions.dates import utc_now
from parcelhouse.jobs import audits, maintenance
from parcelhouse.jobs.accounts import AccountTable
from parcelhouse.jobs.catalog_mart import run_catalog_mart
from parcelhouse.jobs.customer_sync import (
    TABLES_WITH_LATE_CHANGES,
    CustomerSync,
    HistoryTable,
)
from parcelhouse.jobs.mart import (
    GoldLayer,
    SilverLayer,
    write_priced_shipments,
    run_bronze_to_silver,
    run_daily_mart,
)
from parcelhouse.jobs.order_star import OrderStar, run_changes_to_gold
from parcelhouse.jobs.profiles import ProfileLoader
from parcelhouse.models.customers import account_events
from parcelhouse.models.gold import FACTS
from parcelhouse.models.orders import arriving_customers
from parcelhouse.models.silver import read_bronze
from parcelhouse.operators.incremental import LoadWindow
from parcelhouse.plans import discover_queries
from parcelhouse.sources.catalog import register_views
from parcelhouse.sources.feeds import SCHEMAS, read_feed
from parcelhouse.sources.jdbc import ServingDatabase
from parcelhouse.sources.seeds import load_seed
from parcelhouse.sources.tables import StoredTable
from parcelhouse.streaming.change_feed import (
    AuditJob,
    BeforeAfterAudit,
    ChangeAudit,
    CustomerReplica,
    TierTotals,
)
from parcelhouse.streaming.customers import CurrentValues, ProfileIngest
from parcelhouse.streaming.margin import DailyMargin

STREAM_JOBS = {
    "change-audit": ChangeAudit,
    "before-after-audit": BeforeAfterAudit,
    "customer-replica": CustomerReplica,
    "tier-totals": TierTotals,
    "current-values": CurrentValues,
    "profile-ingest": ProfileIngest,
    "daily-margin": DailyMargin,
}


class DataQualityError(Exception):
    """Raised when gold data quality checks fail in strict mode."""


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _load_sla(spark: SparkSession, source: str, sla_csv: str | None) -> DataFrame:
    return (
        load_seed(spark, sla_csv, SCHEMAS["service_sla"])
        if sla_csv
        else read_feed(spark, source, "service_sla")
    )


def _create_serving_database(
    spark: SparkSession, url: str, properties: Path | None
) -> ServingDatabase:
    return ServingDatabase(
        spark, url, json.loads(properties.read_text()) if properties else None
    )


def _report_check_results(results: Sequence[Row], strict: bool) -> None:
    failed_count = sum(not result.passed for result in results)
    summary = f"{failed_count} of {len(results)} gold tests failed."
    if failed_count and strict:
        raise DataQualityError(summary)
    print(summary)


def price_shipments(spark: SparkSession, source: str, table: str) -> None:
    """Price raw shipments with the standard tariff and write them partitioned by month."""
    write_priced_shipments(read_feed(spark, source, "bronze_revenue"), table)


def daily_mart(
    spark: SparkSession,
    source: str,
    destination: str,
    run_time: datetime | None,
    full_refresh: bool,
    sla_csv: str | None,
    strict: bool,
) -> None:
    """Rebuild silver, load the gold shipment star schema and run its data quality checks."""
    sla_df = _load_sla(spark, source, sla_csv)
    _report_check_results(
        run_daily_mart(spark, source, destination, run_time, full_refresh, sla_df),
        strict,
    )


def load_silver(spark: SparkSession, source: str, destination: str) -> None:
    """Rebuild only the silver layer and show the bronze-to-silver row reconciliation."""
    run_bronze_to_silver(spark, source, f"{destination}/silver").show(truncate=False)


def load_gold(
    spark: SparkSession,
    source: str,
    destination: str,
    only: Sequence[str],
    full_refresh: bool,
    sla_csv: str | None,
) -> None:
    """Load all or selected gold tables from the stored silver tables."""
    silver = SilverLayer(spark, f"{destination}/silver").read()
    sla_df = _load_sla(spark, source, sla_csv)
    GoldLayer(spark, f"{destination}/gold").load(
        silver, sla_df, full_refresh, only=only
    )


def backfill(
    spark: SparkSession,
    source: str,
    destination: str,
    fact: str,
    first_month: str,
    last_month: str,
) -> None:
    """Backfill a range of months in a gold fact table to load late-arriving rows outside the lookback window."""
    (model,) = [model for model in FACTS if model.name == fact]
    fact_table = GoldLayer(spark, f"{destination}/gold").fact(model)
    reloaded_df = fact_table.backfill(
        read_bronze(spark, source, model.silver), first_month, last_month
    )
    print(f"Reloaded {reloaded_df.count()} shipments.")


def catalog_mart(spark: SparkSession, bronze: str, silver: str, gold: str) -> None:
    """Rebuild the silver and gold databases in the Spark catalog from the bronze database."""
    run_catalog_mart(spark, bronze, silver, gold)


def check_gold(spark: SparkSession, destination: str, strict: bool) -> None:
    """Run data quality checks on the gold star schema and write failing rows to its test_failures table."""
    _report_check_results(GoldLayer(spark, f"{destination}/gold").test(), strict)


def sync_customers(
    spark: SparkSession, source: str, destination: str, cutoff: datetime | None
) -> None:
    """Apply CDC events, including late arrivals, to the customer current-state and history tables."""
    CustomerSync(read_feed(spark, source, "customer_cdc"), destination).run(
        cutoff or utc_now(), TABLES_WITH_LATE_CHANGES
    )


def snapshot_customers(spark: SparkSession, source: str, table: str) -> None:
    """Apply new full customer extracts to a history table."""
    HistoryTable(spark, table).load_extracts(
        read_feed(spark, source, "bronze_customers")
    )


def order_star(
    spark: SparkSession, source: str, destination: str, cutoff: datetime | None
) -> None:
    """Load CDC events and orders through silver into the gold order star schema."""
    changes_df = read_feed(spark, source, "customer_cdc")
    orders_df = read_feed(spark, source, "order_feed")
    run_changes_to_gold(
        changes_df, orders_df, destination, cutoff or utc_now()
    ).orderBy("cutoff", ascending=False).show()


def publish_order_star(
    spark: SparkSession,
    source: str,
    destination: str,
    url: str,
    cutoff: datetime | None,
    properties: Path | None,
) -> None:
    """Load the order star schema by arrival time and publish only this run's rows to a serving database."""
    customers_df = arriving_customers(read_feed(spark, source, "customer_cdc"))
    star_schema = OrderStar(
        customers_df, read_feed(spark, source, "order_feed"), destination
    )
    published_df = star_schema.run_and_publish(
        cutoff or utc_now(), _create_serving_database(spark, url, properties)
    )
    published_df.orderBy("cutoff", ascending=False).show()


def apply_account_changes(
    spark: SparkSession,
    source: str,
    table: str,
    policy: str,
    after: datetime | None,
    cutoff: datetime | None,
) -> None:
    """Apply update and delete events within a time window to an account table, creating it on the first run."""
    accounts = AccountTable(spark, table)
    events_df = account_events(read_feed(spark, source, "cdc_messages"))
    window = LoadWindow(after, cutoff or utc_now())
    if not accounts.exists():
        accounts.start(events_df)
    accounts.apply(events_df, policy, window)
    accounts.figures(window.cutoff).show(truncate=False)


def load_profiles(
    spark: SparkSession, source: str, destination: str, patch: bool
) -> None:
    """Ingest new profile messages, merge them into silver and quarantine those that cannot be loaded."""
    ProfileLoader(spark, destination).run(
        read_feed(spark, source, "profile_messages"), patch
    ).show()


def retry_quarantine(spark: SparkSession, destination: str) -> None:
    """Merge repairable quarantined profile messages and release them from quarantine."""
    ProfileLoader(spark, destination).retry_quarantine()


def screen_orders(spark: SparkSession, source: str, table: str) -> None:
    """Store order rows that pass all data quality rules and print the violation counts."""
    print(
        json.dumps(
            audits.validate_and_store_orders(
                read_feed(spark, source, "order_feed"), StoredTable(spark, table)
            )
        )
    )


def log_builds(spark: SparkSession, folder: str, table: str) -> None:
    """Append the steps from a directory of JSON build results to a run log."""
    audits.log_build_results(folder, StoredTable(spark, table))


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    destination: str,
    keep_running: bool,
    start: int,
) -> None:
    """Resume a streaming job and stop once it has caught up."""
    job_class = STREAM_JOBS[job]
    consumer = (
        job_class(spark, destination, start)
        if issubclass(job_class, AuditJob)
        else job_class(spark, destination)
    )
    if keep_running:
        consumer.writer(source).start().awaitTermination()
    else:
        consumer.catch_up(source)


def publish(
    spark: SparkSession,
    table: str,
    url: str,
    target: str,
    key: str,
    overwrite: bool,
    properties: Path | None,
) -> None:
    """Upsert a stored table into a serving database through a staging table."""
    database = _create_serving_database(spark, url, properties)
    write_fn = database.overwrite if overwrite else database.upsert
    write_fn(StoredTable(spark, table).read(), target, key)


def compact(
    spark: SparkSession, folder: str, destination: str, file_bytes: int
) -> None:
    """Compact a directory of small Parquet files into fewer, larger files in a new directory."""
    maintenance.compact(spark, folder, destination, file_bytes)


def cluster(
    spark: SparkSession,
    folder: str,
    destination: str,
    files: int,
    columns: Sequence[str],
) -> None:
    """Cluster Parquet data into a new directory to enable file skipping for filters on any of the given columns."""
    maintenance.cluster(spark, folder, destination, columns, files)


def consolidate(
    spark: SparkSession, table: str, columns: Sequence[str], file_bytes: int
) -> None:
    """Compact a stored table's small files between loads and sort it by the given columns."""
    maintenance.compact_table(StoredTable(spark, table), columns, file_bytes)


def query(spark: SparkSession, name: str, source: str, output: str | None) -> None:
    """Run a named query over the feeds."""
    _write_or_show(discover_queries()[name](spark, source), output)


def sql(spark: SparkSession, layer: str, statement: str, output: str | None) -> None:
    """Run Spark SQL over the stored tables of a layer."""
    register_views(spark, layer)
    _write_or_show(spark.sql(statement), output)
