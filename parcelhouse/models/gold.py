"""The gold layer: a star schema with four dimensions and two fact tables, plus its data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    get_json_object,
    sort_array,
    substring,
    to_date,
    when,
)

from parcelhouse.functions.dates import calendar_parts
from parcelhouse.functions.money import MONEY_TOTAL
from parcelhouse.models.silver import (
    CUSTOMERS,
    DELIVERY,
    LOCATIONS,
    REVENUE,
    SERVICES,
    SilverModel,
    read_bronze,
    read_clean,
)
from parcelhouse.operators.cleaning import clean
from parcelhouse.operators.joins import enrich, lookup_join, sort_merge_join
from parcelhouse.operators.quality import (
    NOT_NULL,
    RELATIONSHIP,
    UNIQUE,
    Check,
    as_failures,
    find_column_failures,
    find_row_failures,
)
from parcelhouse.operators.schemas import union_all
from parcelhouse.sources.feeds import read_feed

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2026, 12, 31)

# Default terms for services that have no SLA in the lookup table.
SLA_DEFAULTS = {
    "service_category": "Khac",
    "max_delivery_hours": 48,
    "penalty_rate": 0.0,
}
MAX_CATEGORY_LENGTH = 50

DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_service": "service_id",
    "dim_pos_location": "pos_id",
    "dim_date": "date_id",
}
DIMENSION_BY_SILVER_TABLE = {
    CUSTOMERS.name: "dim_customer",
    SERVICES.name: "dim_service",
    LOCATIONS.name: "dim_pos_location",
}


@dataclass(frozen=True)
class FactModel:
    """A gold fact table with one row per silver shipment and the event timestamp truncated to a date."""

    name: str
    silver: SilverModel
    date_column: str
    foreign_keys: Mapping[str, SilverModel]
    measures: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def amount_column(self) -> str:
        """The name of the monetary measure."""
        return self.measures[0]

    @property
    def attributes(self) -> list[str]:
        """The foreign key and measure column names."""
        return [*self.foreign_keys, *self.measures]

    def rows(self, silver_df: DataFrame) -> DataFrame:
        """Project silver rows onto the fact table schema."""
        event_date = to_date(self.silver.rules.event_time).alias(self.date_column)
        return silver_df.select("shipment_id", *self.attributes, event_date)

    def rows_from_raw(self, bronze_df: DataFrame) -> DataFrame:
        """Clean bronze rows and project them onto the fact table schema."""
        return self.rows(clean(bronze_df, self.silver.rules, self.attributes))


FACT_REVENUE = FactModel(
    "fact_revenue",
    REVENUE,
    date_column="created_date",
    foreign_keys={
        "customer_id": CUSTOMERS,
        "service_id": SERVICES,
        "origin_pos_id": LOCATIONS,
        "dest_pos_id": LOCATIONS,
    },
    measures=("revenue_amount", "weight_kg"),
    required=("shipment_id", "customer_id", "service_id", "revenue_amount"),
)
FACT_DELIVERY = FactModel(
    "fact_delivery_remuneration",
    DELIVERY,
    date_column="delivered_date",
    foreign_keys={"delivery_pos_id": LOCATIONS, "service_id": SERVICES},
    measures=("delivery_fee",),
    required=("shipment_id", "delivery_pos_id", "delivery_fee"),
)
FACTS = (FACT_REVENUE, FACT_DELIVERY)
STAR_TABLES = (*DIMENSION_KEYS, *(fact.name for fact in FACTS))

COLUMN_CHECKS = (
    *(
        Check(table, key, test)
        for table, key in DIMENSION_KEYS.items()
        for test in (UNIQUE, NOT_NULL)
    ),
    *(Check(fact.name, column, NOT_NULL) for fact in FACTS for column in fact.required),
)
MEASURES_CHECK = Check(FACT_REVENUE.name, "revenue_amount", "measures")
FEE_CHECK = Check(FACT_DELIVERY.name, "delivery_fee", "fee_within_revenue")
RELATIONSHIP_CHECKS = tuple(
    Check(fact.name, column, RELATIONSHIP)
    for fact in FACTS
    for column in fact.foreign_keys
)
ALL_CHECKS = (*COLUMN_CHECKS, *RELATIONSHIP_CHECKS, MEASURES_CHECK, FEE_CHECK)

_INVALID_MEASURES_SQL = "revenue_amount < 0 OR weight_kg <= 0"


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension with name and type attributes."""
    return customers.select("customer_id", "customer_name", "customer_type")


def dim_pos_location(offices: DataFrame) -> DataFrame:
    """Build the post office dimension with name, province and region attributes."""
    return offices.select("pos_id", "pos_name", "province", "region")


def dim_date(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, 1, 1)
    dates = offsets.selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS INT)) AS date_id"
    )
    return dates.withColumns(calendar_parts("date_id"))


def dim_service(services: DataFrame, sla: DataFrame) -> DataFrame:
    """Build the service dimension, enriched with SLA terms.

    The SLA lookup is used as is. Duplicate services propagate to the dimension so that the uniqueness
    check reports them.
    """
    enriched = enrich(services, sla, "service_id", SLA_DEFAULTS)
    return enriched.withColumn(
        "service_category", substring("service_category", 1, MAX_CATEGORY_LENGTH)
    )


def build_dimensions(
    silver: Mapping[str, DataFrame], sla: DataFrame
) -> dict[str, DataFrame]:
    """Build the four dimensions from silver tables keyed by name."""
    return {
        "dim_customer": dim_customer(silver[CUSTOMERS.name]),
        "dim_service": dim_service(silver[SERVICES.name], sla),
        "dim_pos_location": dim_pos_location(silver[LOCATIONS.name]),
        "dim_date": dim_date(sla.sparkSession),
    }


def build_star_from_bronze(
    spark: SparkSession, bronze_dir: str
) -> dict[str, DataFrame]:
    """Build all six star schema tables, keyed by name, as a full load directly from the bronze directory."""
    silver = {
        model.name: read_clean(spark, bronze_dir, model)
        for model in (CUSTOMERS, SERVICES, LOCATIONS)
    }
    facts = {
        fact.name: fact.rows_from_raw(read_bronze(spark, bronze_dir, fact.silver))
        for fact in FACTS
    }
    return build_dimensions(silver, read_feed(spark, bronze_dir, "service_sla")) | facts


def find_invalid_measures(revenue: DataFrame) -> DataFrame:
    """Return shipments with negative revenue or non-positive weight. Null measures are not violations."""
    return revenue.filter(_INVALID_MEASURES_SQL).select(
        "shipment_id", "revenue_amount", "weight_kg"
    )


def find_fees_above_revenue(revenue: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return revenue rows whose ``delivery_fee`` exceeds ``revenue_amount``, with the difference as ``loss_amount``."""
    joined = sort_merge_join(
        revenue, delivery.select("shipment_id", "delivery_fee"), "shipment_id"
    )
    loss = expr("delivery_fee - revenue_amount").cast(MONEY_TOTAL)
    return joined.filter("delivery_fee > revenue_amount").withColumn(
        "loss_amount", loss
    )


def _find_fact_failures(gold: Mapping[str, DataFrame], fact: FactModel) -> DataFrame:
    """Return the not-null, measure and referential integrity failures for one fact table."""
    conditions = {
        Check(fact.name, column, NOT_NULL): f"{column} IS NULL"
        for column in fact.required
    }
    if fact.name == MEASURES_CHECK.table_name:
        conditions[MEASURES_CHECK] = _INVALID_MEASURES_SQL
    parent_keys = {
        column: gold[DIMENSION_BY_SILVER_TABLE[model.name]].select(model.rules.key)
        for column, model in fact.foreign_keys.items()
    }
    return find_row_failures(
        gold[fact.name], fact.name, "shipment_id", conditions, parent_keys
    )


def find_all_failures(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``ALL_CHECKS`` on gold tables keyed by name and return the failures."""
    revenue = gold[FACT_REVENUE.name]
    delivery = gold[FACT_DELIVERY.name]
    losses = find_fees_above_revenue(
        revenue.select("shipment_id", "revenue_amount"), delivery
    )
    dimension_failures = find_column_failures(
        gold, [check for check in COLUMN_CHECKS if check.table_name in DIMENSION_KEYS]
    )
    return union_all(
        [
            dimension_failures,
            *(_find_fact_failures(gold, fact) for fact in FACTS),
            as_failures(losses, FEE_CHECK),
        ]
    )


def group_failures_by_row(failures: DataFrame) -> DataFrame:
    """Group failures by table and ``row_id``, listing the sorted test names in ``failed_tests``."""
    keys = DIMENSION_KEYS | {fact.name: "shipment_id" for fact in FACTS}
    row_ids = [
        when(col("table_name") == name, get_json_object("violation", f"$.{keys[name]}"))
        for name in keys
    ]
    name = expr(
        f"IF(test_name IN ('{NOT_NULL}', '{RELATIONSHIP}'), test_name || ':' || column_name, test_name)"
    )
    grouped = failures.groupBy("table_name", coalesce(*row_ids).alias("row_id"))
    return grouped.agg(
        array_join(sort_array(collect_set(name)), ",").alias("failed_tests")
    )


def denormalize_shipments(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per billed shipment, joined to its delivery and dimension attributes."""
    deliveries = gold[FACT_DELIVERY.name].select(
        "shipment_id", "delivery_fee", "delivered_date"
    )
    offices = gold["dim_pos_location"]
    lookups = {
        "customer_id": gold["dim_customer"].select("customer_id", "customer_type"),
        "created_date": gold["dim_date"].selectExpr(
            "date_id AS created_date", "quarter"
        ),
        "service_id": gold["dim_service"]
        .select("service_id", "service_name")
        .distinct(),
        "origin_pos_id": offices.selectExpr(
            "pos_id AS origin_pos_id", "province AS origin_province"
        ),
        "dest_pos_id": offices.selectExpr(
            "pos_id AS dest_pos_id", "province AS dest_province"
        ),
    }
    revenue = gold[FACT_REVENUE.name]
    denormalized = sort_merge_join(revenue, deliveries, "shipment_id", "left")
    for join_key, lookup in lookups.items():
        denormalized = lookup_join(
            denormalized, lookup, join_key, "left", key_source=revenue
        )
    return denormalized
