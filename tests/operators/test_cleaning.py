from dataclasses import replace
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import desc

from parcelhouse.operators.cleaning import (
    CleaningRules,
    cast_columns,
    clean,
    fill_defaults,
)
from parcelhouse.operators.ranking import (
    dedup_by_key,
    earliest_per_key,
    latest_per_key,
    get_top_n,
)
from tests.support import assert_rows, plan_of, collect_sorted


def test_blank_keys_are_dropped_only_when_configured(table):
    raw_df = table("id string", (" a ",), ("A",), (" ",), (None,))
    rules = CleaningRules("id")
    assert_rows(clean(raw_df, rules), [("A",), ("",)])
    assert_rows(clean(raw_df, replace(rules, drop_blank_keys=True)), [("A",)])


def test_keeps_latest_event_and_breaks_ties_by_greatest_cleaned_values(table):
    raw_df = table(
        "id string, code string, time int",
        ("a", "z", 1),
        ("a", "B", 2),
        ("A", " c", 2),
        ("a", None, 2),
        ("b", "x", None),
    )
    assert_rows(
        clean(raw_df, CleaningRules("id", "time", codes=["code"])), [("A", "C", 2)]
    )


@pytest.mark.parametrize("keep", [(), "a", "b", ("a", "c")])
def test_dedup_selects_same_rows_regardless_of_projection(table, keep):
    all_rows = list(product(range(30), [1, 2], *[[None, 0, 1]] * 3))
    df = table(
        "id int, time int, a int, b int, c int", *Random(1).sample(all_rows, 200)
    )
    projected_df = dedup_by_key(df, "id", "time", keep)
    assert projected_df.columns == ["id", "time", *keep]
    assert_rows(
        projected_df,
        collect_sorted(dedup_by_key(df, "id", "time"), *projected_df.columns),
    )


def test_null_keys_are_grouped_and_null_values_sort_lowest(table):
    df = table("id string, time int", (None, None), (None, 1), ("a", 2), ("a", 3))
    assert_rows(latest_per_key(df, "id", "time"), [(None, 1), ("a", 3)])
    assert_rows(earliest_per_key(df, "id", "time"), [(None, None), ("a", 2)])


def test_hot_key_is_reduced_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    _, pre_shuffle_plan = plan_of(latest_per_key(df, "key", "id")).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_n_avoids_global_sort(spark):
    top_df = get_top_n(spark.range(100), 2, [desc("id")], "place")
    assert "TakeOrderedAndProject" in plan_of(top_df)
    assert top_df.collect() == [(99, 1), (98, 2)]


def test_invalid_cast_returns_null(table):
    raw_df = table("amount string", ("1.005",), ("much",), ("1e30",))
    assert_rows(
        cast_columns(raw_df, {"amount": "decimal(18,2)"}),
        [(Decimal("1.01"),), (None,), (None,)],
    )


def test_defaults_fill_nulls_and_missing_columns_but_not_empty_strings(table):
    filled_df = fill_defaults(
        table("city string", ("",), (None,)), {"city": "?", "points": 0}
    )
    assert_rows(filled_df, [("", 0), ("?", 0)])
