from datetime import date, datetime
from decimal import Decimal

import pytest

from parcelhouse.jobs.catalog_mart import run_catalog_mart, profile_id_columns
from parcelhouse.jobs.mart import FactTable, GoldLayer, SilverLayer, run_daily_mart
from parcelhouse.models import gold
from parcelhouse.models.silver import REVENUE, read_bronze, read_clean
from parcelhouse.plans import mart_sql, quality_sql
from parcelhouse.plans.mart import AUGUST_RUN
from parcelhouse.sources.catalog import create_database, register_feeds
from parcelhouse.sources.feeds import SCHEMAS, append_feed
from tests.support import (
    assert_matches_sql,
    assert_rows,
    measure_io,
    collect_sorted,
    run_sql,
    stopping_before_commit_of,
)


@pytest.fixture
def deliveries(table):
    """Return a factory that builds a deliveries DataFrame from shipment IDs and their delivery timestamps."""
    schema = """shipment_id string, delivery_pos_id string, service_id string, delivery_fee decimal(18,2),
        delivered_at timestamp_ntz"""
    return lambda **times: table(
        schema,
        *[(shipment, None, None, None, time) for shipment, time in times.items()],
    )


def test_load_applies_two_day_lookback_except_on_full_refresh(
    spark, deliveries, folder
):
    fact = FactTable(spark, folder, gold.FACT_DELIVERY)
    fact.load(deliveries(MOVED=datetime(2025, 6, 1), NEWEST=datetime(2026, 3, 1, 23)))
    updates = deliveries(
        MOVED=datetime(2026, 4, 1),
        EDGE=datetime(2026, 2, 27),
        LATE=datetime(2026, 2, 26, 23, 59),
    )
    upserted = [("MOVED", date(2026, 4, 1)), ("EDGE", date(2026, 2, 27))]

    for _ in range(2):
        fact.load(updates)
        assert_rows(
            fact.read().select("shipment_id", "delivered_date"),
            [*upserted, ("NEWEST", date(2026, 3, 1))],
        )
    fact.load(updates, full_refresh=True)
    assert_rows(
        fact.read().select("shipment_id", "delivered_date"),
        [*upserted, ("LATE", date(2026, 2, 26))],
    )


def test_checks_allow_zero_revenue_and_break_even_fee_but_flag_zero_weight(table):
    revenue = table(
        "shipment_id string, revenue_amount int, weight_kg double",
        ("free", 0, 1.0),
        ("weightless", 5, 0.0),
        ("unknown", None, None),
    )
    fees = table(
        "shipment_id string, delivery_fee int",
        ("free", 2),
        ("weightless", 5),
        ("unknown", 1),
        ("lone", 9),
    )
    assert_rows(gold.find_invalid_measures(revenue), [("weightless", 5, 0.0)])
    assert_rows(
        gold.find_fees_above_revenue(revenue, fees).select(
            "shipment_id", "loss_amount"
        ),
        [("free", Decimal(2))],
    )


def test_silver_load_does_not_shuffle_full_rows_twice(spark, folder):
    # Synthetic bills. The last 500 duplicate a shipment ID, with different case and whitespace and in another month.
    bills = spark.range(0, 10_500, 1, 2).selectExpr(
        "IF(id < 10000, 'PK' || id, ' pk' || (id - 10000)) AS shipment_id",
        *[f"md5('{column}' || id) AS {column}" for column in REVENUE.rules.codes],
        "make_timestamp_ntz(2026, int(1 + id % 3), 1, 0, 0, 0) AS created_at",
        "'2026-0' || (1 + id % 3) AS partition_ym",
    )
    append_feed(bills, folder, REVENUE.feed)
    silver = SilverLayer(spark, f"{folder}/silver")
    raw_table = SilverLayer(spark, f"{folder}/raw").table(REVENUE)
    _, baseline_shuffle = measure_io(
        spark, lambda: raw_table.overwrite(read_bronze(spark, folder, REVENUE))
    )
    _, load_shuffle = measure_io(spark, lambda: silver.load_table(folder, REVENUE))

    actual = silver.table(REVENUE).read()
    assert_rows(actual, collect_sorted(read_clean(spark, folder, REVENUE)))
    assert (actual.count(), len(actual.inputFiles())) == (10_000, 3)
    assert load_shuffle < 1.4 * baseline_shuffle


def test_daily_run_recovers_from_interruptions_and_reports_quality_checks(
    spark, odd_feeds, folder
):
    silver = SilverLayer(spark, f"{folder}/silver")
    gold_layer = GoldLayer(spark, f"{folder}/gold")
    with stopping_before_commit_of("silver_delivery"):
        run_daily_mart(spark, odd_feeds, folder, AUGUST_RUN)
    assert not any(gold_layer.table(name).exists() for name in gold.STAR_TABLES)
    run_daily_mart(spark, odd_feeds, folder, AUGUST_RUN)

    with stopping_before_commit_of("fact_revenue"):
        run_daily_mart(spark, odd_feeds, folder)
    check_results = run_daily_mart(spark, odd_feeds, folder)
    assert_matches_sql(gold_layer.summary(), mart_sql.DAILY_MART_RUN, odd_feeds)
    assert {result[:3] for result in check_results} == set(gold.ALL_CHECKS)
    assert (
        gold_layer.failures.read().count()
        == sum(result.failures for result in check_results)
        > 0
    )

    failure_counts = {
        result[:3]: result.failures
        for result in run_daily_mart(spark, odd_feeds, folder, None, True)
    }
    assert failure_counts[gold.FEE_CHECK] == len(
        run_sql(quality_sql.CHECK_FEE_WITHIN_REVENUE, odd_feeds).fetchall()
    )
    assert failure_counts[gold.MEASURES_CHECK] == len(
        run_sql(quality_sql.CHECK_REVENUE_MEASURES, odd_feeds).fetchall()
    )
    expected_count = len(run_sql(mart_sql.SILVER_REVENUE_LOAD, odd_feeds).fetchall())
    assert spark.read.parquet(silver.table(REVENUE).path).count() == expected_count


def test_full_refresh_rerun_loads_corrected_source(
    spark, odd_feeds, empty_feeds, folder
):
    for source_dir in (odd_feeds, empty_feeds):
        run_daily_mart(spark, source_dir, folder, AUGUST_RUN, full_refresh=True)
    assert_rows(
        GoldLayer(spark, f"{folder}/gold").summary().filter("row_count > 0"),
        [("dim_date", 1096, None, None)],
    )


def test_backfill_moves_shipments_without_rewriting_unaffected_partitions(
    spark, deliveries, folder
):
    fact = FactTable(spark, folder, gold.FACT_DELIVERY)
    fact.load(
        deliveries(
            LEAVES=datetime(2026, 3, 1),
            ENTERS=datetime(2026, 1, 1),
            STALE=datetime(2026, 2, 1),
        )
    )
    unaffected_files = fact.read(["2026-02"]).inputFiles()
    source = deliveries(
        LEAVES=datetime(2026, 6, 1),
        ENTERS=datetime(2026, 4, 1),
        STALE=datetime(2026, 2, 2),
    )
    for _ in range(2):
        fact.backfill(source, "2026-03", "2026-04")
        expected = [
            ("LEAVES", date(2026, 6, 1)),
            ("ENTERS", date(2026, 4, 1)),
            ("STALE", date(2026, 2, 1)),
        ]
        assert_rows(
            spark.read.parquet(folder).select("shipment_id", "delivered_date"), expected
        )
    assert fact.read(["2026-02"]).inputFiles() == unaffected_files


def test_catalog_mart_rerun_overwrites_tables(spark, small_feeds, odd_feeds, folder):
    for database in ("first_bronze", "second_bronze", "rerun_silver", "rerun_gold"):
        create_database(spark, database, f"{folder}/{database}")
    for bronze, source_dir in (
        ("first_bronze", small_feeds),
        ("second_bronze", odd_feeds),
    ):
        register_feeds(spark, source_dir, bronze, SCHEMAS)
        run_catalog_mart(spark, bronze, "rerun_silver", "rerun_gold")
    assert_matches_sql(
        profile_id_columns(spark, bronze, "rerun_silver", "rerun_gold"),
        mart_sql.CATALOG_MART_RUN,
        odd_feeds,
    )


def test_rebuild_overwrites_existing_star_schema(spark, odd_feeds, empty_feeds, folder):
    gold_layer = GoldLayer(spark, folder)
    for bronze_dir in (odd_feeds, empty_feeds):
        gold_layer.rebuild(gold.build_star_from_bronze(spark, bronze_dir))
    assert_rows(
        gold_layer.summary().filter("row_count > 0"), [("dim_date", 1096, None, None)]
    )
