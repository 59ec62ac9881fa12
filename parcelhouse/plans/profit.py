"""Revenue and profit reports for identifying high-revenue but unprofitable services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.analytics import profit, services
from parcelhouse.analytics.effects import fit_additive_effects
from parcelhouse.models.extracts import clean_extracts, get_extract_dates
from parcelhouse.models.gold import dim_service
from parcelhouse.models.silver import (
    CUSTOMERS,
    DELIVERY,
    LOCATIONS,
    REVENUE,
    SERVICES,
    read_clean,
    read_clean_facts,
)
from parcelhouse.sources.feeds import read_feed


def _read_ledger(spark: SparkSession, data_dir: str, *id_columns: str) -> DataFrame:
    return profit.build_shipment_ledger(
        *read_clean_facts(spark, data_dir, [*id_columns, "revenue_amount"])
    )


def revenue_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment count, revenue and mean weight by service name and category, highest revenue first."""
    service_dim = dim_service(
        read_clean(spark, data_dir, SERVICES), read_feed(spark, data_dir, "service_sla")
    )
    revenue = read_clean(
        spark, data_dir, REVENUE, ["service_id", "revenue_amount", "weight_kg"]
    )
    return profit.aggregate_service_revenue(revenue, service_dim)


def revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment count, revenue and latest booking time per customer."""
    return profit.aggregate_customer_revenue(
        read_clean(spark, data_dir, REVENUE, ["customer_id", "revenue_amount"])
    )


def profit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment count, revenue, cost, profit and margin by service and destination office."""
    service_dim = read_clean(spark, data_dir, SERVICES)
    offices = read_clean(spark, data_dir, LOCATIONS)
    return profit.build_service_destination_matrix(
        _read_ledger(spark, data_dir, "service_id", "dest_pos_id"), service_dim, offices
    )


def profit_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and service combinations that have loss-making shipments."""
    return profit.find_routes_with_losses(
        _read_ledger(spark, data_dir, "service_id", "origin_pos_id", "dest_pos_id")
    )


def office_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery count, total fees and fee per shipment for each post office."""
    deliveries = read_clean(
        spark, data_dir, DELIVERY, ["delivery_pos_id", "delivery_fee"]
    )
    return profit.compare_offices(deliveries, read_clean(spark, data_dir, LOCATIONS))


def segment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services by profit within each customer type."""
    ledger = _read_ledger(spark, data_dir, "customer_id", "service_id")
    return profit.rank_services_by_segment(
        ledger, read_clean(spark, data_dir, CUSTOMERS)
    )


def segment_margin_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly margin by customer type as of booking, so reclassification does not change past results."""
    extracts = read_feed(spark, data_dir, "bronze_customers")
    ledger = _read_ledger(spark, data_dir, "customer_id")
    return profit.compute_margins_by_type_at_booking(
        ledger, clean_extracts(extracts), get_extract_dates(extracts)
    )


def monthly_service_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and margin per service, with service subtotals and a grand total."""
    return profit.compute_monthly_margins(_read_ledger(spark, data_dir, "service_id"))


def top_loss_shipments(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` shipments by loss, largest first."""
    return profit.find_largest_losses(
        *read_clean_facts(
            spark, data_dir, ["customer_id", "service_id", "revenue_amount"]
        ),
        limit,
    )


def sla_breach_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA breach counts and penalties per service."""
    transit_times = services.compute_transit_times(
        *read_clean_facts(spark, data_dir, ["service_id", "revenue_amount"], ())
    )
    return services.compute_sla_penalties(
        transit_times, read_feed(spark, data_dir, "service_sla")
    )


def profit_effects(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate the additive effect of each service and destination relative to the mean profit per shipment."""
    factors = {"service": "service_id", "destination": "dest_pos_id"}
    effects = fit_additive_effects(
        _read_ledger(spark, data_dir, *factors.values()), "profit", factors, iterations
    )
    return effects.withColumnRenamed("row_count", "shipments")
