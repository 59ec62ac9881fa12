"""Statistical estimates and models of the parcel network, for pricing and planning."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.analytics import offices, services
from parcelhouse.analytics.forecast import forecast_volume
from parcelhouse.analytics.risk import predict_loss_probabilities
from parcelhouse.models.silver import DELIVERY, REVENUE, read_clean, read_clean_facts


def office_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each office's PageRank in the shipment graph to distinguish hubs from peripheral offices."""
    return offices.compute_office_pagerank(
        read_clean(spark, data_dir, REVENUE, ["origin_pos_id", "dest_pos_id"])
    )


def office_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group post offices into four clusters by volume and fee level to identify low-volume, high-cost offices."""
    return offices.cluster_offices(
        read_clean(spark, data_dir, DELIVERY, ["delivery_pos_id", "delivery_fee"])
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count for each service, per month and overall."""
    return services.estimate_distinct_customers(
        read_clean(spark, data_dir, REVENUE, ["customer_id", "service_id"])
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of transit time per service, for setting realistic SLAs."""
    return services.estimate_transit_percentiles(
        services.compute_transit_times(
            *read_clean_facts(spark, data_dir, "service_id", ())
        )
    )


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each service's effective base price and price per kilogram to the billed amounts."""
    revenue_df = read_clean(
        spark, data_dir, REVENUE, ["service_id", "revenue_amount", "weight_kg"]
    )
    return services.fit_effective_tariffs(revenue_df)


def loss_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Predict the probability that each recent shipment is unprofitable, training on those before ``train_before``."""
    facts = read_clean_facts(
        spark, data_dir, ["service_id", "dest_pos_id", "revenue_amount", "weight_kg"]
    )
    return predict_loss_probabilities(*facts, train_before)


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 7, 1),
    end_date: date = date(2026, 9, 16),
) -> DataFrame:
    """Forecast daily shipments per service from ``start_date`` through ``end_date``, using earlier data."""
    return forecast_volume(
        read_clean(spark, data_dir, REVENUE, "service_id"), start_date, end_date
    )
