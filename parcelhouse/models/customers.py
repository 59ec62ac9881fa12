"""Customer account models built from two CDC feeds and profile messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower, map_contains_key, when

from parcelhouse.functions.dates import from_epoch_millis, parse_timestamp
from parcelhouse.functions.payloads import parse_json_map, parse_json_strict
from parcelhouse.operators.cdc import DELETE, EventColumns, select_events
from parcelhouse.operators.cleaning import fill_defaults
from parcelhouse.operators.drift import parse_change_messages, parse_messages
from parcelhouse.operators.ranking import latest_per_key

ATTRIBUTES = ("customer_name", "address", "credit_limit")

CAPTURED_CHANGES = EventColumns(
    "customer_id", ATTRIBUTES, op="cdc_op", time="cdc_timestamp", sequence="cdc_scn"
)
CHANGE_MESSAGES = EventColumns(
    "customer_id", ATTRIBUTES, op="op", time="cdc_timestamp", sequence="event_id"
)

ACCOUNT_SCHEMA = (
    "customer_id string, customer_name string, address string, credit_limit double"
)
PROFILE_SCHEMA = "customer_id string, customer_name string, city string, tax_code string, loyalty_points bigint"

# Reporting defaults for empty profile fields: "not yet updated" and "none" (in Vietnamese), and zero points.
PROFILE_DEFAULTS = {
    "city": "Chưa cập nhật",
    "tax_code": "Không có",
    "loyalty_points": 0,
}


def parse_account_messages(messages: DataFrame) -> DataFrame:
    """Parse each raw CDC message into a typed row, with nulls for unparseable fields."""
    parsed = parse_change_messages(messages, "raw_payload", ACCOUNT_SCHEMA)
    event_time = coalesce(parse_timestamp("cdc_time"), from_epoch_millis("ts_ms"))
    return parsed.withColumns({"op": lower("op"), "cdc_timestamp": event_time}).drop(
        "cdc_time", "ts_ms"
    )


def account_events(messages: DataFrame) -> DataFrame:
    """Parse CDC messages and drop those missing an operation, customer ID or timestamp."""
    return parse_account_messages(messages).dropna(
        subset=["op", "customer_id", "cdc_timestamp"]
    )


def find_deleted_customers(changes: DataFrame) -> DataFrame:
    """Return customers whose latest CDC event is a delete, with ``deleted_at`` and their last known attributes."""
    sort_key = "struct(cdc_timestamp, cdc_scn)"
    latest_state = (
        select_events(changes, CAPTURED_CHANGES)
        .groupBy("customer_id")
        .agg(
            expr(f"max_by(cdc_op, {sort_key}) AS last_op"),
            expr("max(cdc_timestamp) AS deleted_at"),
            expr(
                f"max_by(struct({', '.join(ATTRIBUTES)}), {sort_key}) FILTER (WHERE cdc_op <> '{DELETE}') AS known"
            ),
        )
    )
    return latest_state.filter(f"last_op = '{DELETE}'").select(
        "customer_id", "known.*", "deleted_at"
    )


def parse_profiles(messages: DataFrame) -> DataFrame:
    """Parse raw profile messages, adding a column per field and an ``is_valid`` flag."""
    return parse_messages(
        messages, "raw_payload", PROFILE_SCHEMA, required=["customer_id"]
    )


def repair_profiles(messages: DataFrame) -> DataFrame:
    """Parse like ``parse_profiles``, but use ``CUSTOMER_ID`` if the key is absent and accept digit-string points."""
    with_fallback_key = parse_messages(
        messages, "raw_payload", "CUSTOMER_ID string"
    ).drop("is_valid")
    string_schema = PROFILE_SCHEMA.replace("bigint", "string")
    parsed = parse_messages(
        with_fallback_key.withColumnRenamed("CUSTOMER_ID", "_miscased"),
        "raw_payload",
        string_schema,
    )
    has_key = map_contains_key(parse_json_map("raw_payload"), "customer_id")
    raw_points = col("loyalty_points")
    points = coalesce(
        parse_json_strict("raw_payload", "struct<loyalty_points: bigint>")[
            "loyalty_points"
        ],
        when(raw_points.rlike(r"\A[0-9]{1,18}\z"), raw_points.try_cast("bigint")),
    )
    key = when(has_key, col("customer_id")).otherwise(col("_miscased"))
    is_valid = (
        col("is_valid") & key.isNotNull() & (raw_points.isNull() | points.isNotNull())
    )
    return parsed.withColumns(
        {"customer_id": key, "loyalty_points": points, "is_valid": is_valid}
    ).drop("_miscased")


def filter_valid_profiles(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed profiles, ready to load."""
    return parsed.filter("is_valid").drop("raw_payload", "is_valid")


def filter_invalid_profiles(parsed: DataFrame) -> DataFrame:
    """Return the invalid profile messages in their raw form."""
    return parsed.filter("NOT is_valid").select(
        "kafka_offset", "ingest_timestamp", "raw_payload"
    )


def get_latest_profiles(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each customer's latest valid profile, by Kafka offset."""
    return latest_per_key(profiles, "customer_id", "kafka_offset").select(*columns)


def build_profile_view(profiles: DataFrame) -> DataFrame:
    """Build the profile reporting view. Its columns stay fixed as the stored table's schema evolves."""
    return fill_defaults(profiles, PROFILE_DEFAULTS).select(
        "customer_id", "customer_name", *PROFILE_DEFAULTS
    )
