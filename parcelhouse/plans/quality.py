"""Data quality tests, source feed audits and build monitoring for the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from parcelhouse.analytics.reconciliation import (
    find_inconsistent_deliveries,
    find_unmatched_shipments,
)
from parcelhouse.jobs.audits import log_build_results, validate_and_store_orders
from parcelhouse.jobs.mart import GoldLayer
from parcelhouse.models import gold
from parcelhouse.models.builds import parse_build_steps, summarize_step_health
from parcelhouse.models.orders import ORDER_RULES
from parcelhouse.models.silver import (
    REVENUE,
    read_clean,
    read_clean_facts,
    read_standardized,
)
from parcelhouse.operators.cleaning import normalize_text
from parcelhouse.operators.quality import (
    compute_arrival_delays,
    compute_audit_counts,
    find_column_failures,
    compute_freshness,
    find_orphan_keys,
    find_duplicate_keys,
)
from parcelhouse.operators.schemas import union_labelled
from parcelhouse.session import new_temp_path
from parcelhouse.sources.documents import export_documents
from parcelhouse.sources.feeds import read_feed
from parcelhouse.sources.tables import StoredTable

LATE_AFTER_HOURS = 48

# Event time and ingestion time columns for each feed.
FEED_TIME_COLUMNS = {
    "bronze_revenue": ("created_at", "ingested_at"),
    "bronze_delivery": ("delivered_at", "ingested_at"),
    "customer_cdc": ("cdc_timestamp", "ingested_at"),
    "order_feed": ("order_timestamp", "_ingested_at"),
}


def gold_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null and uniqueness tests on a full load of the star schema and store the failing rows."""
    tables = gold.build_star_from_bronze(spark, data_dir)
    gold_layer = GoldLayer(spark, new_temp_path(spark, "gold"))
    return gold_layer.record_tests(
        gold.COLUMN_CHECKS, find_column_failures(tables, gold.COLUMN_CHECKS)
    )


def gold_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all tests, including referential integrity, on the stored star schema and list failed tests per row."""
    gold_layer = GoldLayer(spark, new_temp_path(spark, "gold"))
    gold_layer.rebuild(gold.build_star_from_bronze(spark, data_dir))
    gold_layer.test()
    return gold.group_failures_by_row(gold_layer.failures.read())


def check_revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with negative revenue or non-positive weight."""
    return gold.find_invalid_measures(
        read_clean(spark, data_dir, REVENUE, ["revenue_amount", "weight_kg"])
    )


def check_fee_within_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments whose delivery fee exceeds their revenue, with the loss amount."""
    losses = gold.find_fees_above_revenue(
        *read_clean_facts(spark, data_dir, "revenue_amount")
    )
    return losses.select("shipment_id", "delivery_fee", "revenue_amount", "loss_amount")


def check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, service and office foreign keys in the fact tables that have no matching dimension row."""
    orphans = {}
    for fact in gold.FACTS:
        dim_keys = {
            column: read_standardized(spark, data_dir, model).select(model.rules.key)
            for column, model in fact.foreign_keys.items()
        }
        orphans[fact.name] = find_orphan_keys(
            read_clean(spark, data_dir, fact.silver, list(dim_keys)), dim_keys
        )
    return union_labelled(orphans, "table_name")


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate shipment IDs in each raw fact feed. Multiple distinct amounts indicate conflicting records."""
    duplicates = {}
    for fact in gold.FACTS:
        raw = normalize_text(
            read_feed(spark, data_dir, fact.silver.feed), codes=["shipment_id"]
        )
        distinct_amounts = count_distinct(fact.amount_column).alias("distinct_amounts")
        duplicates[fact.silver.feed] = find_duplicate_keys(
            raw, "shipment_id", distinct_amounts
        )
    return union_labelled(duplicates, "table_name")


def unmatched_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments that were billed but not delivered, or delivered but not billed."""
    facts = read_clean_facts(
        spark,
        data_dir,
        ["dest_pos_id", "revenue_amount"],
        ["delivery_pos_id", "delivery_fee"],
    )
    return find_unmatched_shipments(*facts)


def check_delivery_against_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that predate their billing record or have a different office or service."""
    facts = read_clean_facts(
        spark,
        data_dir,
        ["service_id", "dest_pos_id"],
        ["delivery_pos_id", "service_id"],
    )
    return find_inconsistent_deliveries(*facts)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, time range and late arrivals per feed, to help choose cutoffs and lookback windows."""
    freshness_by_feed = {
        feed: compute_freshness(
            read_feed(spark, data_dir, feed),
            event_column,
            ingestion_column,
            LATE_AFTER_HOURS,
        )
        for feed, (event_column, ingestion_column) in FEED_TIME_COLUMNS.items()
    }
    return union_labelled(freshness_by_feed, "table_name")


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's cumulative share of rows by arrival delay in days, to measure lookback window coverage."""
    times_by_feed = {
        feed: read_feed(spark, data_dir, feed)
        .select(*columns)
        .toDF("happened", "arrived")
        for feed, columns in FEED_TIME_COLUMNS.items()
    }
    return compute_arrival_delays(
        union_labelled(times_by_feed, "table_name"),
        "happened",
        "arrived",
        by="table_name",
    )


def order_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid order rows and those with an invalid email, fee or office in a single pass."""
    return compute_audit_counts(read_feed(spark, data_dir, "order_feed"), ORDER_RULES)


def order_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return valid order rows, logging rule violation counts in the same pass."""
    orders = read_feed(spark, data_dir, "order_feed")
    valid_table = StoredTable(spark, new_temp_path(spark, "valid_orders"))
    validate_and_store_orders(
        orders.select("order_id", "customer_id", "email", "shipping_fee", "pos_code"),
        valid_table,
    )
    return valid_table.read()


def run_results_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export archived warehouse build results to files and load them into an audit log with one row per step."""
    base_dir = new_temp_path(spark, "builds")
    export_documents(
        read_feed(spark, data_dir, "build_run_results"), f"{base_dir}/results"
    )
    run_log = StoredTable(spark, f"{base_dir}/run_log")
    log_build_results(f"{base_dir}/results", run_log)
    return run_log.read()


def build_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and run times by build step and load type (full or incremental)."""
    return summarize_step_health(
        parse_build_steps(read_feed(spark, data_dir, "build_run_results"))
    )
