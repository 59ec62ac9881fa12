"""Daily shipment volume forecasts per service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

LEVEL_WINDOW_DAYS = 56
"""The current level is the mean over the last eight weeks, so all weekdays are weighted equally."""


def forecast_volume(
    revenue_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return forecast and actual daily shipments from ``start_date`` through ``end_date``.

    The forecast is the service's recent level, adjusted for its long-term trend and weekday seasonality. All
    components come from sums of daily counts before ``start_date``; days without shipments count as 0.
    """
    bookings_df = revenue_df.filter("service_id IS NOT NULL")
    daily_df = bookings_df.groupBy(
        "service_id", expr("to_date(created_at) AS forecast_date")
    ).agg(expr("count(*) AS shipments"))
    history_df = daily_df.withColumn(
        "age", expr(f"datediff(DATE '{start_date}', forecast_date)")
    ).filter("age > 0")
    weekday_sums = ", ".join(
        f"sum(IF(weekday(forecast_date) = {day}, shipments, 0))" for day in range(7)
    )
    stats_df = history_df.groupBy("service_id").agg(
        expr("CAST(max(age) AS DOUBLE) AS days"),
        expr("sum(shipments) AS total"),
        expr("sum(shipments * age) AS total_by_age"),
        expr(f"sum(IF(age <= {LEVEL_WINDOW_DAYS}, shipments, 0)) AS recent"),
        expr(f"array({weekday_sums}) AS by_weekday"),
    )
    # Least-squares slope over ages 1 to days. It only applies if the history is longer than the level window.
    slope = "(total * (days + 1) / 2 - total_by_age) / (days * (days * days - 1) / 12)"
    fitted_df = stats_df.selectExpr(
        "*",
        f"recent / least(days, {LEVEL_WINDOW_DAYS}) AS level",
        f"IF(days > {LEVEL_WINDOW_DAYS}, {slope}, 0) AS slope",
        f"explode(sequence(0, {(end_date - start_date).days})) AS lead",
    ).withColumn("forecast_date", expr(f"date_add(DATE '{start_date}', lead)"))
    trend = f"greatest(level + slope * (lead + {(LEVEL_WINDOW_DAYS + 1) / 2}), 0)"
    # Add-one (Laplace) smoothing prevents extreme weekday factors for low-volume services.
    weekday_factor = "7 * (by_weekday[weekday(forecast_date)] + 1) / (total + 7)"
    return fitted_df.join(daily_df, ["service_id", "forecast_date"], "left").selectExpr(
        "service_id",
        "forecast_date",
        "coalesce(shipments, 0) AS actual_shipments",
        f"{trend} * {weekday_factor} AS forecast_shipments",
    )
