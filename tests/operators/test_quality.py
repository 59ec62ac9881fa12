from datetime import timedelta
from functools import partial

import pytest

from parcelhouse.operators import quality
from parcelhouse.operators.quality import NOT_NULL, RELATIONSHIP, UNIQUE, Check
from tests.support import assert_rows, at, measure_io

RULES = {"negative": "amount < 0", "nameless": "name IS NULL"}


def test_reports_status_and_violations_for_every_check(table):
    df = table(
        "id string, name string", ("a", ""), ("a", "x"), (None, "y"), (None, "z")
    )
    checks = [
        Check("t", column, check_type)
        for column in ("id", "name")
        for check_type in (NOT_NULL, UNIQUE)
    ]
    failures_df = quality.find_column_failures({"t": df}, checks)
    checks_df = table(
        "table_name string, column_name string, test_name string", *checks
    )
    assert_rows(
        quality.summarize_checks(checks_df, failures_df),
        [(*check, count, count == 0) for check, count in zip(checks, [2, 1, 0, 0])],
    )
    assert_rows(
        failures_df.select("violation"),
        zip(['{"id":"a","row_count":2}', '{"name":"y"}', '{"name":"z"}']),
    )


def test_rejects_unknown_check_type(table):
    with pytest.raises(ValueError, match="no column test called sorted"):
        quality.find_column_failures(
            {"t": table("id string")}, [Check("t", "id", "sorted")]
        )


def test_each_foreign_key_is_checked_against_its_own_dimension(table):
    facts_df = table(
        "office string, service string", ("a", "a"), ("", "a"), (None, "s")
    )
    dimensions = {
        "office": table("id string", ("a",), (None,)),
        "service": table("id string", ("s",)),
    }
    assert_rows(
        quality.find_orphan_keys(facts_df, dimensions),
        [("office", "", 1), ("service", "a", 2)],
    )


def test_row_checks_shuffle_only_failing_rows(spark, table, no_broadcast):
    dimensions = {
        "customer": spark.range(50).selectExpr("string(id)"),
        "office": table("id string", ("x",), (None,)),
    }
    conditions = {
        Check("t", "customer", NOT_NULL): "customer IS NULL",
        Check("t", "fee", "measures"): "fee < 0",
    }
    dirty_df = table(
        "id string, customer string, office string, fee int",
        *[("twice", "x", "x", 1)] * 2,
        (None, None, "7", -1),
        ("sound", "7", None, None),
    )
    expected = [
        *[("t", "customer", RELATIONSHIP, '{"id":"twice","missing_id":"x"}')] * 2,
        ("t", "office", RELATIONSHIP, '{"missing_id":"7"}'),
        ("t", "customer", NOT_NULL, "{}"),
        ("t", "fee", "measures", "{}"),
    ]
    shuffle_sizes = []
    for num_rows in (5_000, 50_000):
        valid_df = spark.range(0, num_rows, 1, 2).selectExpr(
            "md5(string(id))", "string(id % 50)", "'x'", "1"
        )
        failures_df = quality.find_row_failures(
            dirty_df.union(valid_df), "t", "id", conditions, dimensions
        )
        shuffle_sizes.append(
            measure_io(spark, partial(assert_rows, failures_df, expected))[1]
        )
    assert 0 < shuffle_sizes[1] < 1.2 * shuffle_sizes[0]


def test_rules_can_overlap_and_null_conditions_are_not_violations(table):
    df = table("name string, amount int", (None, -1), ("a", -1), ("b", None), ("c", 0))
    assert_rows(quality.compute_audit_counts(df, RULES), [(4, 2, 1, 2)])
    assert_rows(quality.filter_valid_rows(df, RULES), [("b", None), ("c", 0)])


def test_row_is_late_only_when_delay_exceeds_threshold(table):
    late_arrival = at("09:00") + timedelta(microseconds=1)
    rows = [
        (at("08:00"), at("09:00")),
        (at("08:00"), late_arrival),
        (None, at("07:00")),
    ]
    freshness_df = quality.compute_freshness(
        table("event timestamp_ntz, arrival timestamp_ntz", *rows),
        "event",
        "arrival",
        1,
    )
    assert_rows(freshness_df, [(3, at("08:00"), at("08:00"), late_arrival, 1)])
