"""Tariffs for calculating the revenue and delivery fee of raw shipments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from parcelhouse.functions.dates import format_month
from parcelhouse.functions.lookups import lookup, lookup_prefix
from parcelhouse.functions.money import MONEY


@dataclass(frozen=True)
class Tariff:
    """Prices in VND. Services are matched exactly, and zones by prefix of the destination office ID."""

    base_by_service: Mapping[str, int]
    default_base: int
    per_kg: int
    fee_by_zone: Mapping[str, int]
    default_fee: int


# The network's list prices, and the fees that it pays to delivering offices.
STANDARD_TARIFF = Tariff(
    base_by_service={"SVC_RAPID": 30_000, "SVC_BASIC": 20_000},
    default_base=50_000,
    per_kg=5_000,
    fee_by_zone={"PO_KE": 10_000, "PO_SUL": 12_000},
    default_fee=15_000,
)


def price_shipments(
    shipments: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Price each row without cleaning it. Revenue is null if the weight is null or the amount overflows ``MONEY``."""
    # Use decimal arithmetic for exact half-up rounding; with binary floating point, ties can round either way.
    weight = expr("try_cast(weight_kg AS DECIMAL(33, 19))")
    revenue = weight * tariff.per_kg + lookup(
        "service_id", tariff.base_by_service, tariff.default_base
    )
    fee = lookup_prefix("dest_pos_id", tariff.fee_by_zone, tariff.default_fee)
    return shipments.select(
        "shipment_id",
        "service_id",
        col("dest_pos_id").alias("delivery_pos_id"),
        revenue.try_cast(MONEY).alias("revenue_amount"),
        fee.cast(MONEY).alias("delivery_fee"),
        format_month("created_at").alias("partition_ym"),
    )
