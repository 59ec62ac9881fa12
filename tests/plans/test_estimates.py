"""Test approximations against exact values, and models against simple baselines on held-out data."""

import math
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np

from parcelhouse.plans import estimates, estimates_sql
from tests.support import assert_matches_sql, assert_rows, collect_sorted, run_sql

FORECAST_DAYS = [date(2026, 7, 1) + timedelta(days=offset) for offset in range(78)]


def test_approx_active_customers_are_close_to_exact_counts(spark, feeds):
    exact = {
        row[:2]: row[2:]
        for row in run_sql(estimates_sql.EXACT_ACTIVE_CUSTOMERS, feeds).fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_active_customers(spark, feeds).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (shipments, customers) in exact.items():
        assert estimated[group][0] == shipments
        assert abs(estimated[group][1] - customers) <= 0.05 * customers


def test_percentile_rank_error_is_within_half_a_percent(spark, feeds):
    exact = dict(run_sql(estimates_sql.SORTED_TRANSIT_HOURS, feeds).fetchall())
    estimated = estimates.approx_delivery_percentiles(spark, feeds).collect()
    assert {row.service_id: row.delivered for row in estimated} == {
        key: len(hours) for key, hours in exact.items()
    }
    for service, count, *percentiles in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            allowed = exact[service][max(min_rank - 1, 0) : max_rank + 1]
            assert allowed[0] - 1e-9 <= value <= allowed[-1] + 1e-9


def test_every_office_is_assigned_to_one_of_four_clusters(spark, feeds):
    offices_df = estimates.office_clusters(spark, feeds).filter(
        "cluster_no BETWEEN 0 AND 3"
    )
    assert_matches_sql(
        offices_df.drop("cluster_no"), estimates_sql.OFFICE_VOLUMES_AND_FEES, feeds
    )


def test_office_clusters_are_compact_and_deterministic(spark, medium_feeds):
    offices = collect_sorted(estimates.office_clusters(spark, medium_feeds))
    features = np.array(
        [(math.log(deliveries), fee) for _, deliveries, fee, _ in offices]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([label for *_, label in offices])
    inertia = sum(
        features[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    assert inertia <= 0.45 * (features**2).sum()
    assert_rows(estimates.office_clusters(spark, medium_feeds), offices)


def test_every_holdout_shipment_gets_a_loss_probability(spark, feeds):
    scored_df = estimates.loss_risk_model(spark, feeds).filter(
        "loss_probability BETWEEN 0 AND 1"
    )
    expected = run_sql(estimates_sql.LOSSES_WITH_SERVICE_SHARE, feeds).fetchall()
    assert_rows(scored_df.drop("loss_probability"), [row[:2] for row in expected])


def test_loss_model_beats_service_loss_rate_baseline_and_is_deterministic(
    spark, medium_feeds
):
    def brier_score(rows):
        return fmean((probability - is_loss) ** 2 for _, is_loss, probability in rows)

    scored = collect_sorted(estimates.loss_risk_model(spark, medium_feeds))
    baseline = run_sql(estimates_sql.LOSSES_WITH_SERVICE_SHARE, medium_feeds).fetchall()
    assert brier_score(scored) <= 0.8 * brier_score(baseline)
    assert_rows(estimates.loss_risk_model(spark, medium_feeds), scored)


def test_forecast_covers_every_known_service_and_day(spark, feeds):
    volumes = {
        row[:2]: row[2]
        for row in run_sql(estimates_sql.DAILY_SERVICE_VOLUMES, feeds).fetchall()
    }
    known_services = {service for service, day in volumes if day < FORECAST_DAYS[0]}
    forecast_df = estimates.daily_volume_forecast(spark, feeds).filter(
        "forecast_shipments BETWEEN 0 AND 1e12"
    )
    expected = [
        (service, day, volumes.get((service, day), 0))
        for service in known_services
        for day in FORECAST_DAYS
    ]
    assert_rows(forecast_df.drop("forecast_shipments"), expected)


def test_forecast_beats_trailing_four_week_mean(spark, medium_feeds):
    volumes = run_sql(estimates_sql.DAILY_SERVICE_VOLUMES, medium_feeds).fetchall()
    recent_mean = (
        sum(
            count
            for _, day, count in volumes
            if 0 < (FORECAST_DAYS[0] - day).days <= 28
        )
        / 28
    )
    actual, predicted = Counter(), Counter()
    for _, day, shipments, forecast in estimates.daily_volume_forecast(
        spark, medium_feeds
    ).collect():
        actual[day] += shipments
        predicted[day] += forecast
    absolute_error = sum(abs(predicted[day] - actual[day]) for day in FORECAST_DAYS)
    assert absolute_error <= 0.85 * sum(
        abs(recent_mean - actual[day]) for day in FORECAST_DAYS
    )
