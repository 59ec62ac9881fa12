"""Tests for parsing and profiling messages with schema drift. All messages, valid or malformed, are synthetic."""

import pytest

from parcelhouse.operators.drift import (
    profile_payload_fields,
    parse_change_messages,
    parse_messages,
)
from tests.support import assert_rows, plan_of


def test_valid_message_must_match_schema_and_have_required_fields(table):
    payloads = [
        '{"id": "a", "new": 1}',
        '{"id": null}',
        "{}",
        '{"id": "b", "points": "7"}',
        None,
    ]
    parsed_df = parse_messages(
        table("raw string", *zip(payloads)),
        "raw",
        "id string, points bigint",
        required=["id"],
    )
    assert [row.is_valid for row in parsed_df.collect()] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_filtering_on_parsed_fields_does_not_reparse_json(spark):
    parsed_df = parse_messages(
        spark.range(9).selectExpr("string(id) AS raw"),
        "raw",
        "a int, b int",
        required=["a"],
    )
    assert plan_of(parsed_df.filter("is_valid AND b > 0")).count("from_json") == 1


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (
            '{"op": "u", "id": "a", "credit": 2, "cdc_time": "t", "ts_ms": 5}',
            ("u", "a", 2.0, "t", None),
        ),
        ('{"op": "u", "credit": "much", "id": 7}', ("u", "7", None, None, None)),
        (
            '{"before": {"id": "old"}, "after": {"id": "new"}, "ts_ms": 5}',
            (None, "new", None, None, 5),
        ),
        (
            '{"before": {"id": "old"}, "after": null, "cdc_time": "t"}',
            (None, "old", None, None, None),
        ),
        ('{"op": "d", "after": null, "id": "outside"}', ("d", None, None, None, None)),
        ('{"op": "u", "id": "a"', (None,) * 5),
    ],
)
def test_parses_flat_and_enveloped_change_messages(table, payload, expected):
    assert_rows(
        parse_change_messages(
            table("raw string", (payload,)), "raw", "id string, credit double"
        ),
        [expected],
    )


def test_field_profile_uses_last_value_of_duplicate_json_key(table):
    messages_df = table(
        "raw string, time int",
        ('{"a": 1, "a": "x"}', 1),
        ('{"a": "", "A": {"b": 1}}', 2),
        ("[1]", 3),
    )
    assert_rows(
        profile_payload_fields(messages_df, "raw", "time"),
        [("a", "string", 2, 1, 2), ("A", "object", 1, 2, 2)],
    )
