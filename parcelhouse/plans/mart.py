"""Queries that build the shipment mart: the bronze and silver layers and the gold star schema."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelhouse.analytics.profit import (
    aggregate_daily_volume,
    aggregate_monthly_category_revenue,
)
from parcelhouse.analytics.reconciliation import find_missed_late_arrivals
from parcelhouse.jobs.catalog_mart import run_catalog_mart, profile_id_columns
from parcelhouse.jobs.mart import (
    GoldLayer,
    SilverLayer,
    write_priced_shipments,
    run_bronze_to_silver,
    run_daily_mart,
)
from parcelhouse.models import gold
from parcelhouse.models.gold import FACT_DELIVERY, FACT_REVENUE, FactModel
from parcelhouse.models.silver import (
    CUSTOMERS,
    DELIVERY,
    LOCATIONS,
    REVENUE,
    SERVICES,
    SILVER_MODELS,
    read_bronze,
    read_clean,
)
from parcelhouse.session import new_temp_path
from parcelhouse.sources.catalog import create_database, register_feeds, scan_table
from parcelhouse.sources.feeds import SCHEMAS, read_feed
from parcelhouse.sources.seeds import export_seed, load_seed

MAY_RUN = datetime(2026, 5, 1, 5)
AUGUST_RUN = datetime(2026, 8, 1, 5)


def _create_silver_layer(spark: SparkSession) -> SilverLayer:
    return SilverLayer(spark, new_temp_path(spark, "silver"))


def _create_gold_layer(spark: SparkSession) -> GoldLayer:
    return GoldLayer(spark, new_temp_path(spark, "gold"))


def _materialize_dimension(table_name: str, df: DataFrame) -> DataFrame:
    table = _create_gold_layer(df.sparkSession).table(table_name)
    table.overwrite(df)
    return table.read()


def bronze_priced_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price raw shipments using the standard tariff and write them partitioned by month."""
    return write_priced_shipments(
        read_feed(spark, data_dir, "bronze_revenue"),
        new_temp_path(spark, "bronze_priced"),
    )


def bronze_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the five bronze tables into silver and count the rows read, rejected, superseded and written for each."""
    return run_bronze_to_silver(spark, data_dir, new_temp_path(spark, "silver"))


def silver_revenue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest cleaned revenue record per shipment to silver, partitioned by month."""
    return _create_silver_layer(spark).load_table(data_dir, REVENUE)


def silver_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest cleaned delivery record per shipment to silver, partitioned by month."""
    return _create_silver_layer(spark).load_table(data_dir, DELIVERY)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest customer extract into silver and rebuild the customer dimension."""
    return _materialize_dimension(
        "dim_customer",
        gold.dim_customer(_create_silver_layer(spark).load_table(data_dir, CUSTOMERS)),
    )


def dim_pos_location_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load locations into silver and rebuild the post office dimension."""
    offices_df = _create_silver_layer(spark).load_table(data_dir, LOCATIONS)
    return _materialize_dimension("dim_pos_location", gold.dim_pos_location(offices_df))


def dim_service_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the service dimension with its delivery SLAs, which are maintained as a CSV seed."""
    seed_path = new_temp_path(spark, "service_sla")
    export_seed(read_feed(spark, data_dir, "service_sla"), seed_path)
    services_df = _create_silver_layer(spark).load_table(data_dir, SERVICES)
    return _materialize_dimension(
        "dim_service",
        gold.dim_service(
            services_df, load_seed(spark, seed_path, SCHEMAS["service_sla"])
        ),
    )


def dim_date_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension and count shipments for each of its dates."""
    calendar_df = _materialize_dimension("dim_date", gold.dim_date(spark))
    return aggregate_daily_volume(
        read_clean(spark, data_dir, REVENUE, keep=()), calendar_df
    )


def _run_incremental_fact_loads(
    spark: SparkSession, data_dir: str, model: FactModel
) -> DataFrame:
    fact_table = _create_gold_layer(spark).fact(model)
    for run_time in (MAY_RUN, AUGUST_RUN, None):
        fact_table.load_raw(read_bronze(spark, data_dir, model.silver, run_time))
    return fact_table.read()


def fact_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue fact table after an initial load in May and two upserts with a two-day lookback."""
    return _run_incremental_fact_loads(spark, data_dir, FACT_REVENUE)


def fact_delivery_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery fee fact table after an initial load in May and two upserts with a two-day lookback."""
    return _run_incremental_fact_loads(spark, data_dir, FACT_DELIVERY)


def fact_month_backfill(
    spark: SparkSession,
    data_dir: str,
    start_month: str = "2026-03",
    end_month: str = "2026-04",
) -> DataFrame:
    """Load the revenue fact table as of the May run, then backfill ``start_month`` through ``end_month``."""
    fact_table = _create_gold_layer(spark).fact(FACT_REVENUE)
    fact_table.load_raw(read_bronze(spark, data_dir, REVENUE, MAY_RUN))
    backfilled_df = fact_table.backfill(
        read_bronze(spark, data_dir, REVENUE), start_month, end_month
    )
    flags_df = backfilled_df.select("shipment_id", lit(True).alias("backfilled"))
    return (
        fact_table.read()
        .join(flags_df, "shipment_id", "left")
        .fillna({"backfilled": False})
    )


def lookback_reconciliation(
    spark: SparkSession, data_dir: str, loaded_at: datetime = MAY_RUN
) -> DataFrame:
    """Find late-arriving revenue records outside the lookback window, which only a full refresh would load."""
    return find_missed_late_arrivals(
        read_feed(spark, data_dir, "bronze_revenue"), loaded_at
    )


def gold_star_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh and test the star schema, then return every shipment joined to its dimensions."""
    gold_layer = _create_gold_layer(spark)
    gold_layer.rebuild(gold.build_star_from_bronze(spark, data_dir))
    gold_layer.test()
    return gold.denormalize_shipments(gold_layer.read()).select(
        "shipment_id",
        "revenue_amount",
        "created_date",
        "quarter",
        "customer_type",
        "service_name",
        "origin_province",
        "dest_province",
        "delivery_fee",
        "delivered_date",
    )


def monthly_revenue_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the three gold tables required for the monthly revenue report and query them by name."""
    gold_layer = _create_gold_layer(spark)
    required_tables = ("fact_revenue", "dim_service", "dim_date")
    gold_layer.rebuild(
        {
            name: df
            for name, df in gold.build_star_from_bronze(spark, data_dir).items()
            if name in required_tables
        }
    )
    return aggregate_monthly_category_revenue(
        *(scan_table(spark, gold_layer.folder, name) for name in required_tables)
    )


def daily_mart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job as of 1 August and again on all data, then summarise the gold tables."""
    mart_dir = new_temp_path(spark, "mart")
    for run_time in (AUGUST_RUN, None):
        run_daily_mart(spark, data_dir, mart_dir, run_time)
    return GoldLayer(spark, f"{mart_dir}/gold").summary()


def catalog_mart_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from bronze as new catalog databases, and profile the ID columns in each layer."""
    run_id = uuid.uuid4().hex
    databases = [f"{layer}_{run_id}" for layer in ("bronze", "silver", "gold")]
    for database in databases:
        create_database(spark, database, new_temp_path(spark, "database"))
    register_feeds(
        spark,
        data_dir,
        databases[0],
        [*(model.feed for model in SILVER_MODELS), "service_sla"],
    )
    run_catalog_mart(spark, *databases)
    return profile_id_columns(spark, *databases)
