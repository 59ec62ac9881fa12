"""Revenue, cost and profitability reports.

Every report aggregates shipments before joining dimensions, so skewed customer or service keys are reduced to
a few rows before the join. Null and unmatched ids form their own groups, so no shipments are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, expr, rank

from parcelhouse.functions.dates import last_date_on_or_before, format_month
from parcelhouse.functions.money import money_total
from parcelhouse.models.gold import find_fees_above_revenue
from parcelhouse.operators.joins import sort_merge_join
from parcelhouse.operators.ranking import get_top_n

_AMOUNT_COLUMNS = ("revenue", "cost", "profit")
_MARGIN_SQL = "try_divide(CAST(profit AS DOUBLE), CAST(revenue AS DOUBLE)) AS margin"


def build_shipment_ledger(revenue_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return billed shipments with their ``revenue``, ``cost`` and ``profit``. Missing amounts default to 0."""
    joined_df = sort_merge_join(
        revenue_df,
        delivery_df.select("shipment_id", "delivery_fee"),
        "shipment_id",
        "left",
    )
    amounts = {
        "revenue": expr("coalesce(revenue_amount, 0)"),
        "cost": expr("coalesce(delivery_fee, 0)"),
    }
    return joined_df.withColumns(amounts).withColumn("profit", expr("revenue - cost"))


def _ledger_aggregates() -> list[Column]:
    return [
        expr("count(*) AS shipments"),
        *(money_total(name, name) for name in _AMOUNT_COLUMNS),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        expr("sum(shipments) AS shipments"),
        *(money_total(name, name) for name in _AMOUNT_COLUMNS),
    ]


def aggregate_service_revenue(
    revenue_df: DataFrame, services_df: DataFrame
) -> DataFrame:
    """Aggregate shipments, revenue and mean weight of known services by name and category, highest revenue first."""
    service_totals_df = revenue_df.groupBy("service_id").agg(
        expr("count(*) AS shipments"),
        expr("sum(revenue_amount) AS revenue"),
        expr("sum(weight_kg) AS weight"),
        expr("count(weight_kg) AS weighed"),
    )
    report_df = (
        service_totals_df.join(services_df, "service_id")
        .groupBy("service_name", "service_category")
        .agg(
            expr("sum(shipments) AS total_shipments"),
            money_total("revenue", "total_revenue_vnd"),
            expr("try_divide(sum(weight), sum(weighed)) AS avg_weight_kg"),
        )
    )
    return report_df.orderBy(
        desc("total_revenue_vnd"), "service_name", "service_category"
    )


def aggregate_monthly_category_revenue(
    fact_df: DataFrame, services_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Aggregate gold fact shipments and revenue by calendar month and service category, latest month first."""
    daily_df = fact_df.groupBy("service_id", expr("created_date AS date_id")).agg(
        expr("count(*) AS shipments"), expr("sum(revenue_amount) AS revenue")
    )
    enriched_df = daily_df.join(calendar_df, "date_id").join(services_df, "service_id")
    report_df = enriched_df.groupBy("year", "month", "service_category").agg(
        expr("sum(shipments) AS shipments"), money_total("revenue", "revenue")
    )
    return report_df.orderBy(desc("year"), desc("month"), "service_category")


def aggregate_customer_revenue(revenue_df: DataFrame) -> DataFrame:
    """Return each customer's shipment count, revenue and latest booking time."""
    return revenue_df.groupBy("customer_id").agg(
        expr("count(*) AS shipments"),
        money_total("revenue_amount", "revenue"),
        expr("max(created_at) AS last_created_at"),
    )


def aggregate_daily_volume(revenue_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Add each day's ``shipments`` count to the calendar."""
    daily_df = revenue_df.groupBy(expr("to_date(created_at) AS date_id")).agg(
        expr("count(*) AS shipments")
    )
    return calendar_df.join(daily_df, "date_id", "left").fillna({"shipments": 0})


def build_service_destination_matrix(
    ledger_df: DataFrame, services_df: DataFrame, offices_df: DataFrame
) -> DataFrame:
    """Compute totals and margin per service and destination office."""
    totals_df = ledger_df.groupBy("service_id", "dest_pos_id").agg(
        *_ledger_aggregates()
    )
    enriched_df = totals_df.join(
        services_df.select("service_id", "service_name"), "service_id", "left"
    ).join(
        offices_df.selectExpr("pos_id AS dest_pos_id", "province"),
        "dest_pos_id",
        "left",
    )
    return enriched_df.selectExpr(
        "service_id",
        "dest_pos_id",
        "service_name",
        "province",
        "shipments",
        "revenue",
        "cost",
        "profit",
        _MARGIN_SQL,
    )


def find_routes_with_losses(ledger_df: DataFrame) -> DataFrame:
    """Return total loss and net profit for each route and service with at least one loss-making shipment."""
    routes_df = ledger_df.groupBy("origin_pos_id", "dest_pos_id", "service_id").agg(
        expr("count(*) AS shipments"),
        expr("count_if(profit < 0) AS loss_shipments"),
        money_total("greatest(-profit, 0)", "total_loss"),
        money_total("profit", "net_profit"),
    )
    return routes_df.filter("loss_shipments > 0")


def aggregate_office_fees(delivery_df: DataFrame) -> DataFrame:
    """Return each delivery office's volume, total fee and fee per shipment. Null fees count as 0."""
    totals_df = delivery_df.groupBy("delivery_pos_id").agg(
        expr("count(*) AS deliveries"),
        money_total("coalesce(delivery_fee, 0)", "total_fee"),
    )
    return totals_df.withColumn(
        "fee_per_shipment", expr("CAST(total_fee AS DOUBLE) / deliveries")
    )


def compare_offices(delivery_df: DataFrame, offices_df: DataFrame) -> DataFrame:
    """Return ``aggregate_office_fees`` enriched with each office's name and region."""
    lookup_df = offices_df.selectExpr("pos_id AS delivery_pos_id", "pos_name", "region")
    enriched_df = aggregate_office_fees(delivery_df).join(
        lookup_df, "delivery_pos_id", "left"
    )
    return enriched_df.select(
        *lookup_df.columns, "deliveries", "total_fee", "fee_per_shipment"
    )


def rank_services_by_segment(
    ledger_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Rank services by profit within each customer type. Ties share a rank."""
    customer_totals_df = ledger_df.groupBy("customer_id", "service_id").agg(
        expr("count(*) AS shipments"), money_total("profit", "profit")
    )
    enriched_df = customer_totals_df.join(
        customers_df.select("customer_id", "customer_type"), "customer_id", "left"
    )
    segments_df = enriched_df.groupBy("customer_type", "service_id").agg(
        expr("sum(shipments) AS shipments"), money_total("profit", "profit")
    )
    profit_window = Window.partitionBy("customer_type").orderBy(desc("profit"))
    return segments_df.withColumn("profit_rank", rank().over(profit_window))


def compute_margins_by_type_at_booking(
    ledger_df: DataFrame, extracts_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute totals and margin per year and customer type, using the latest extract as of the booking date."""
    as_of_date = last_date_on_or_before("created_at", dates).alias("extract_date")
    totals_df = ledger_df.groupBy(
        "customer_id", as_of_date, expr("year(created_at) AS year")
    ).agg(*_ledger_aggregates())
    enriched_df = totals_df.join(extracts_df, ["customer_id", "extract_date"], "left")
    return (
        enriched_df.groupBy("year", "customer_type")
        .agg(*_rollup_aggregates())
        .selectExpr("*", _MARGIN_SQL)
    )


def compute_monthly_margins(ledger_df: DataFrame) -> DataFrame:
    """Roll up totals and margin by service and month, by service, and overall. ``row_level`` identifies the level."""
    monthly_df = ledger_df.groupBy(
        "service_id", format_month("created_at").alias("created_month")
    ).agg(*_ledger_aggregates())
    rollup_df = monthly_df.rollup("service_id", "created_month").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'service' ELSE 'total' END AS row_level"
        ),
        *_rollup_aggregates(),
    )
    return rollup_df.selectExpr(
        "row_level",
        "service_id",
        "created_month",
        "shipments",
        "revenue",
        "cost",
        "profit",
        _MARGIN_SQL,
    )


def find_largest_losses(
    revenue_df: DataFrame, delivery_df: DataFrame, limit: int
) -> DataFrame:
    """Return the ``limit`` shipments whose fee exceeds their revenue the most, ranked by ``loss_rank``."""
    losses_df = find_fees_above_revenue(revenue_df, delivery_df).select(
        "shipment_id", "customer_id", "service_id", "loss_amount"
    )
    ranked_df = get_top_n(
        losses_df, limit, [desc("loss_amount"), asc("shipment_id")], "loss_rank"
    )
    return ranked_df.select("loss_rank", *losses_df.columns)
