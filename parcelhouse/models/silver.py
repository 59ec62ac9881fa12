"""The silver layer: bronze tables cleaned and deduplicated to one row per business key."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.columns import ColumnNames
from parcelhouse.functions.money import MONEY
from parcelhouse.operators.cleaning import CleaningRules, clean, standardize
from parcelhouse.operators.incremental import LoadWindow
from parcelhouse.operators.joins import split_by_bloom_filter
from parcelhouse.operators.quality import find_duplicate_keys
from parcelhouse.sources.feeds import read_feed


@dataclass(frozen=True)
class SilverModel:
    """A silver table definition: its name, bronze source ``feed`` and cleaning rules."""

    name: str
    feed: str
    rules: CleaningRules

    @property
    def is_fact(self) -> bool:
        """Whether the table holds events rather than dimension records."""
        return self.rules.event_time is not None


CUSTOMERS = SilverModel(
    "silver_customers",
    "bronze_customers",
    CleaningRules("customer_id", codes=["customer_type"], labels=["customer_name"]),
)
SERVICES = SilverModel(
    "silver_services",
    "bronze_services",
    CleaningRules("service_id", labels=["service_name", "service_group"]),
)
LOCATIONS = SilverModel(
    "silver_pos_locations",
    "bronze_pos_locations",
    CleaningRules("pos_id", labels=["pos_name", "province", "region"]),
)
REVENUE = SilverModel(
    "silver_revenue",
    "bronze_revenue",
    CleaningRules(
        "shipment_id",
        event_time="created_at",
        codes=["customer_id", "service_id", "origin_pos_id", "dest_pos_id"],
        types={"revenue_amount": MONEY, "weight_kg": "double"},
    ),
)
DELIVERY = SilverModel(
    "silver_delivery",
    "bronze_delivery",
    CleaningRules(
        "shipment_id",
        event_time="delivered_at",
        codes=["delivery_pos_id", "service_id"],
        types={"delivery_fee": MONEY},
    ),
)
SILVER_MODELS = (CUSTOMERS, SERVICES, LOCATIONS, REVENUE, DELIVERY)


def read_bronze(
    spark: SparkSession,
    bronze_dir: str,
    model: SilverModel,
    arrived_by: datetime | None = None,
) -> DataFrame:
    """Read a model's bronze rows, limiting facts to those ingested by ``arrived_by`` and extracts to the latest one."""
    raw = read_feed(spark, bronze_dir, model.feed)
    if model.is_fact:
        return (
            LoadWindow(cutoff=arrived_by).slice(raw, "ingested_at").drop("ingested_at")
        )
    if "extract_date" in raw.columns:
        return raw.filter(
            raw["extract_date"] == raw.agg(F.max("extract_date")).scalar()
        ).drop("extract_date")
    return raw


def read_clean(
    spark: SparkSession,
    bronze_dir: str,
    model: SilverModel,
    keep: ColumnNames | None = None,
    arrived_by: datetime | None = None,
    by_key: bool = True,
) -> DataFrame:
    """Build a silver table from the bronze directory. ``keep`` selects columns as in ``clean``.

    By default the result is partitioned by key, which suits joins on that key. Callers that shuffle on other columns
    should pass ``by_key=False``, which counts just the keys and shuffles only the rows that may be duplicates.
    """
    raw = read_bronze(spark, bronze_dir, model, arrived_by)
    rules = model.rules
    if by_key:
        return clean(raw, rules, keep)
    df = standardize(raw, rules)
    possible_duplicates, unique_rows = split_by_bloom_filter(
        df, find_duplicate_keys(df, rules.key), rules.key
    )
    deduplicated = clean(possible_duplicates, rules, keep)
    return deduplicated.union(unique_rows.select(*deduplicated.columns))


def read_clean_facts(
    spark: SparkSession,
    bronze_dir: str,
    revenue_columns: ColumnNames,
    delivery_columns: ColumnNames = "delivery_fee",
) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned revenue and delivery tables, each with its shipment ID, event time and requested columns."""
    return read_clean(spark, bronze_dir, REVENUE, revenue_columns), read_clean(
        spark, bronze_dir, DELIVERY, delivery_columns
    )


def read_standardized(
    spark: SparkSession, bronze_dir: str, model: SilverModel
) -> DataFrame:
    """Read standardized rows without deduplicating. This avoids a shuffle and is enough to check which IDs exist."""
    return standardize(read_bronze(spark, bronze_dir, model), model.rules)
