"""Service performance metrics: transit times, SLA compliance, active customers and effective prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelhouse.functions.dates import MICROS_PER_HOUR, elapsed_micros, format_month
from parcelhouse.models.gold import SLA_DEFAULTS
from parcelhouse.operators.cleaning import fill_defaults
from parcelhouse.operators.joins import sort_merge_join

_PERCENTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy."""

_SKETCH_BITS = 13
"""HyperLogLog with this many index bits has a standard error of about 1.1%."""


def compute_transit_times(revenue_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return delivered shipments with their exact transit time in ``micros``, excluding deliveries before booking."""
    joined_df = sort_merge_join(
        revenue_df, delivery_df.select("shipment_id", "delivered_at"), "shipment_id"
    )
    return joined_df.withColumn(
        "micros", elapsed_micros("created_at", "delivered_at")
    ).filter("micros >= 0")


def compute_sla_penalties(transits_df: DataFrame, sla_df: DataFrame) -> DataFrame:
    """Compute SLA breaches per service, and the penalty owed as a share of late shipments' revenue.

    Duplicate SLA rows for a service resolve to the minimum hours and minimum rate. SLA limits are whole hours,
    so shipments are pre-aggregated by transit time, rounded up to the hour, before the lookup join.
    """
    deduped_sla_df = sla_df.groupBy("service_id").agg(
        expr("min(max_delivery_hours) AS max_delivery_hours"),
        expr("min(penalty_rate) AS penalty_rate"),
    )
    ceil_hours = expr(
        f"(micros + {MICROS_PER_HOUR - 1}) DIV {MICROS_PER_HOUR} AS started_hours"
    )
    hour_buckets_df = transits_df.groupBy("service_id", ceil_hours).agg(
        expr("count(*) AS shipments"),
        expr("coalesce(sum(revenue_amount), 0) AS revenue"),
    )
    with_sla_df = fill_defaults(
        hour_buckets_df.join(deduped_sla_df, "service_id", "left"), SLA_DEFAULTS
    )
    totals_df = with_sla_df.groupBy(
        "service_id", "max_delivery_hours", "penalty_rate"
    ).agg(
        expr("sum(shipments) AS delivered"),
        expr("sum(IF(started_hours > max_delivery_hours, shipments, 0)) AS breaches"),
        expr("sum(IF(started_hours > max_delivery_hours, revenue, 0)) AS late_revenue"),
    )
    return totals_df.selectExpr(
        "service_id",
        "max_delivery_hours",
        "delivered",
        "breaches",
        "breaches / delivered AS breach_rate",
        "penalty_rate * CAST(late_revenue AS DOUBLE) AS penalty",
    )


def estimate_transit_percentiles(transits_df: DataFrame) -> DataFrame:
    """Estimate each service's p50, p90 and p99 transit times in hours, using mergeable quantile sketches."""
    hours_sql = f"micros / {MICROS_PER_HOUR}"
    percentiles_df = transits_df.groupBy("service_id").agg(
        expr("count(*) AS delivered"),
        expr(
            f"percentile_approx({hours_sql}, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY}) AS hours"
        ),
    )
    return percentiles_df.selectExpr(
        "service_id",
        "delivered",
        "hours[0] AS p50_hours",
        "hours[1] AS p90_hours",
        "hours[2] AS p99_hours",
    )


def estimate_distinct_customers(revenue_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per service and month, merging the monthly HLL sketches for period ``all``."""
    # Hash the id first, because the sketch ignores empty strings.
    customer_hash = "IF(customer_id IS NULL, NULL, xxhash64(customer_id))"
    monthly_df = revenue_df.groupBy(
        "service_id", format_month("created_at").alias("month")
    ).agg(
        expr("count(*) AS shipments"),
        expr(f"hll_sketch_agg({customer_hash}, {_SKETCH_BITS}) AS customers"),
    )
    periods_df = monthly_df.withColumn("period", expr("explode(array(month, 'all'))"))
    return periods_df.groupBy("service_id", "period").agg(
        expr("sum(shipments) AS shipments"),
        expr("hll_sketch_estimate(hll_union_agg(customers)) AS active_customers"),
    )


def fit_effective_tariffs(revenue_df: DataFrame) -> DataFrame:
    """Fit a linear regression of revenue on weight per service. Coefficients are null without two distinct weights."""
    has_distinct_weights = "min(weight_kg) < max(weight_kg)"
    valid_df = revenue_df.filter("revenue_amount > 0 AND weight_kg > 0")
    return valid_df.groupBy("service_id").agg(
        expr("count(*) AS shipments"),
        expr(
            f"IF({has_distinct_weights}, regr_intercept(revenue_amount, weight_kg), NULL) AS base_price"
        ),
        expr(
            f"IF({has_distinct_weights}, regr_slope(revenue_amount, weight_kg), NULL) AS price_per_kg"
        ),
    )
