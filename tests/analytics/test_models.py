"""Tests for the analytics models, using inputs with known expected results."""

from datetime import date, datetime, timedelta

import pytest

from parcelhouse.analytics.effects import fit_additive_effects
from parcelhouse.analytics.forecast import forecast_volume
from parcelhouse.analytics.offices import compute_office_pagerank, cluster_offices
from parcelhouse.analytics.risk import predict_loss_probabilities
from parcelhouse.analytics.services import estimate_distinct_customers
from tests.support import assert_rows, collect_sorted


def test_pagerank_is_uniform_on_cycle_graph(table):
    edges = table(
        "origin_pos_id string, dest_pos_id string",
        *["ab", "bc", "bc", "cd", "da", "aa"],
        ("a", None),
    )
    assert_rows(
        compute_office_pagerank(edges, iterations=3).select("pos_id", "score"),
        [(office, 0.25) for office in "abcd"],
    )


def test_recovers_additive_effects_from_balanced_design(table):
    services = {"a": -1.0, None: 1.0}
    offices = {"x": -10.0, "y": 10.0}
    rows = [
        (service, office, 100 + services[service] + offices[office])
        for service in services
        for office in offices
    ]
    shipments = table("service string, office string, profit double", *rows)
    effects = fit_additive_effects(
        shipments, "profit", {"service": "service", "office": "office"}, sweeps=2
    )
    assert_rows(effects.select("member_id", "effect"), (services | offices).items())


def test_identical_offices_are_assigned_to_same_cluster(table):
    fees = table(
        "delivery_pos_id string, delivery_fee int", ("a", 5), ("b", 5), ("c", 5)
    )
    assert collect_sorted(cluster_offices(fees), "cluster_no") == [(0,)] * 3


def test_distinct_customer_estimate_is_within_five_percent_at_high_cardinality(spark):
    created_at = "make_date(2026, int(id % 3) + 1, 1) AS created_at"
    bills = spark.range(300_000).selectExpr(
        "'s' AS service_id", "string(id DIV 2) AS customer_id", created_at
    )
    estimates = dict(
        estimate_distinct_customers(bills)
        .select("period", "active_customers")
        .collect()
    )
    assert estimates == pytest.approx(
        {"2026-01": 1e5, "2026-02": 1e5, "2026-03": 1e5, "all": 1.5e5}, rel=0.05
    )


def test_forecast_captures_weekly_seasonality_without_data_leakage(table):
    monday = datetime(2026, 6, 1)
    history = [
        ("s", day)
        for lag in range(1, 85)
        if (day := monday - timedelta(days=lag)).weekday() < 5
    ] * 20

    def run_forecast(rows):
        bills = table("service_id string, created_at timestamp_ntz", *rows)
        return [
            row[-1]
            for row in collect_sorted(
                forecast_volume(bills, monday.date(), date(2026, 6, 7))
            )
        ]

    assert run_forecast(history) == pytest.approx([20] * 5 + [0] * 2, abs=1.5)
    assert run_forecast(history + [("s", monday)] * 999) == run_forecast(history)


@pytest.mark.parametrize("earlier_fee", ["20000", "0"])
def test_holdout_fees_do_not_leak_into_loss_probabilities(spark, earlier_fee):
    bills = spark.range(200).selectExpr(
        "string(id) AS shipment_id",
        "nullif(string(id % 3), '0') AS service_id",
        "'PO_1' AS dest_pos_id",
        "id % 50 * 1000 AS revenue_amount",
        "CAST(NULL AS DOUBLE) AS weight_kg",
        "make_timestamp_ntz(IF(id < 150, 2025, 2026), 1, 1, 0, 0, 0) AS created_at",
    )

    def predict(holdout_fee):
        fee_expr = (
            f"IF(year(created_at) = 2025, {earlier_fee}, {holdout_fee}) AS delivery_fee"
        )
        predictions = predict_loss_probabilities(
            bills, bills.selectExpr("shipment_id", fee_expr), datetime(2026, 1, 1)
        )
        return collect_sorted(predictions, "shipment_id", "loss_probability")

    baseline = predict(0)
    assert len(baseline) == 50 and all(
        0 <= probability <= 1 for _, probability in baseline
    )
    assert predict(10**6) == baseline
