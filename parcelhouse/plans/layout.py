"""Physical layout and data distribution: partition pruning, skew, compaction, clustering and group assignment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelhouse.functions.dates import format_day, format_month
from parcelhouse.functions.keys import weighted_choice
from parcelhouse.jobs.maintenance import TARGET_FILE_BYTES, cluster, compact
from parcelhouse.models.orders import current_orders, holiday_calendar
from parcelhouse.models.silver import CUSTOMERS, REVENUE, read_clean, read_standardized
from parcelhouse.operators.cleaning import normalize_text
from parcelhouse.operators.expansion import assign_ids, expand_rows
from parcelhouse.operators.joins import (
    find_frequent_keys,
    lookup_join,
    partition_pruned_join,
)
from parcelhouse.operators.layout import profile_files, partition_histogram
from parcelhouse.operators.schemas import union_labelled
from parcelhouse.session import run_concurrently, new_temp_path
from parcelhouse.sources.feeds import feed_path, read_feed
from parcelhouse.sources.folders import write_new_folder

GROUP_WEIGHTS = {"A": 0.3, "B": 0.3, "C": 0.2, "D": 0.2}
PIECE_KG = 5


def holiday_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current orders partitioned by day, then use partition pruning to read only those placed on holidays."""
    output_dir = new_temp_path(spark, "holiday_orders")
    current_df = current_orders(read_feed(spark, data_dir, "order_feed"))
    dated_df = current_df.withColumn("order_date", format_day("order_timestamp"))
    write_tasks = [
        partial(
            write_new_folder,
            dated_df,
            f"{output_dir}/orders",
            partition_by="order_date",
        ),
        partial(
            write_new_folder, holiday_calendar(spark, 2026), f"{output_dir}/calendar"
        ),
    ]
    orders_df, calendar_df = run_concurrently(spark, write_tasks)
    holiday_orders_df = partition_pruned_join(
        orders_df, calendar_df, "order_date", "is_holiday"
    )
    return holiday_orders_df.select(
        "order_id", "order_amount", "order_date", "holiday_name"
    )


def skewed_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich shipments with customer name and type, handling join key skew from one dominant customer."""
    shipments_df = read_clean(
        spark, data_dir, REVENUE, ["customer_id", "revenue_amount"]
    ).drop("created_at")
    standardized_df = read_standardized(spark, data_dir, REVENUE)
    joined_df = lookup_join(
        shipments_df,
        read_clean(spark, data_dir, CUSTOMERS),
        "customer_id",
        key_source=standardized_df,
    )
    return joined_df.select(*shipments_df.columns, "customer_name", "customer_type")


def hot_key_detection(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find customer keys frequent enough in bronze revenue to skew a join. Row counts are exact."""
    revenue_df = normalize_text(
        read_feed(spark, data_dir, "bronze_revenue"), codes=["customer_id"]
    )
    hot_keys_df = find_frequent_keys(revenue_df, "customer_id", min_share).filter(
        "customer_id IS NOT NULL"
    )
    return hot_keys_df.withColumnRenamed("key_rows", "estimated_rows")


def partition_skew_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revenue rows per partition after hash partitioning by customer, round-robin partitioning and coalescing."""
    revenue_df = read_feed(spark, data_dir, "bronze_revenue")
    round_robin_df = revenue_df.repartition(16)
    histograms = {
        "by_customer": partition_histogram(
            revenue_df.repartition(16, "customer_id"), 16
        ),
        "even": partition_histogram(round_robin_df, 16),
        "merged": partition_histogram(round_robin_df.coalesce(4), 4),
    }
    total_rows = expr("sum(row_count) OVER (PARTITION BY layout)")
    return union_labelled(histograms, "layout").withColumn("total_rows", total_rows)


def partition_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze deliveries partitioned by month and report each partition's row count, file count and size."""
    deliveries_df = read_feed(spark, data_dir, "bronze_delivery").withColumn(
        "delivered_month", format_month("delivered_at")
    )
    partitioned_df = write_new_folder(
        deliveries_df,
        new_temp_path(spark, "deliveries"),
        partition_by="delivered_month",
    )
    return profile_files(partitioned_df, by=["delivered_month"])


def compact_small_files(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the order feed as one file per ingestion day, then compact it into files of about ``target_file_bytes``."""
    output_dir = new_temp_path(spark, "compaction")
    orders_df = read_feed(spark, data_dir, "order_feed")
    dated_df = orders_df.withColumn("arrival_day", format_day("_ingested_at"))
    write_new_folder(dated_df, f"{output_dir}/daily", partition_by="arrival_day")
    compaction = compact(
        spark,
        f"{output_dir}/daily",
        f"{output_dir}/compacted",
        target_file_bytes,
        dated_df.schema,
    )
    return compaction.rows.select(*orders_df.columns)


def _cluster_bronze_revenue(
    spark: SparkSession, data_dir: str, columns: Sequence[str], files: int
) -> DataFrame:
    clustered_df = cluster(
        spark,
        feed_path(data_dir, "bronze_revenue"),
        new_temp_path(spark, "clustered"),
        columns,
        files,
    )
    return clustered_df.select("*", "_metadata.file_name")


def cluster_by_customer(
    spark: SparkSession, data_dir: str, files: int = 8
) -> DataFrame:
    """Cluster bronze revenue into one customer ID range per file and return each row with its file name."""
    revenue_df = _cluster_bronze_revenue(spark, data_dir, ["customer_id"], files)
    return revenue_df.select(
        "shipment_id", "customer_id", "revenue_amount", "created_at", "file_name"
    )


def cluster_multi_column(
    spark: SparkSession, data_dir: str, files: int = 64
) -> DataFrame:
    """Z-order bronze revenue by customer, destination and creation time, and return each row with its file name."""
    revenue_df = _cluster_bronze_revenue(
        spark, data_dir, ["customer_id", "dest_pos_id", "created_at"], files
    )
    return revenue_df.select(
        "shipment_id",
        "customer_id",
        "dest_pos_id",
        "revenue_amount",
        "created_at",
        "file_name",
    )


def weighted_assignment(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Deterministically assign each shipment to one of four weighted groups based on its ID and the seed."""
    revenue_df = normalize_text(
        read_feed(spark, data_dir, "bronze_revenue"), codes=["shipment_id"]
    )
    shipments_df = (
        revenue_df.select("shipment_id").filter("shipment_id IS NOT NULL").distinct()
    )
    return shipments_df.withColumn(
        "assigned_group", weighted_choice("shipment_id", GROUP_WEIGHTS, seed)
    )


def piece_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each shipment into one row per 5 kg (rounded up), each with a unique fixed-width label ID."""
    shipments_df = read_clean(spark, data_dir, REVENUE, "weight_kg")
    piece_counts_df = shipments_df.selectExpr(
        "shipment_id", f"ceil(weight_kg / {PIECE_KG}) AS piece_count"
    )
    pieces_df = expand_rows(
        piece_counts_df, "shipment_id", count="piece_count", number="piece_no"
    )
    labelled_df = assign_ids(
        pieces_df, ["shipment_id", "piece_no"], "label_id", prefix="SHP_", width=16
    )
    return labelled_df.select("shipment_id", "piece_no", "piece_count", "label_id")
