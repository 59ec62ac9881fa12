"""Landing, quarantine, merges and drift detection for raw profile messages, whose schema changed on 1 February."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.dates import timestamp_literal
from parcelhouse.jobs.profiles import ProfileLoader, route_profiles
from parcelhouse.models.customers import (
    get_latest_profiles,
    parse_profiles,
    build_profile_view,
    filter_valid_profiles,
)
from parcelhouse.operators.drift import profile_payload_fields
from parcelhouse.operators.incremental import filter_from_offset
from parcelhouse.operators.merge import merge_partial_updates
from parcelhouse.operators.schemas import union_labelled
from parcelhouse.session import materialize, new_temp_path
from parcelhouse.sources.feeds import read_feed
from parcelhouse.sources.tables import StoredTable
from parcelhouse.sources.upserts import append_unseen

SCHEMA_CHANGE_TIME = datetime(2026, 2, 1)
MARCH = datetime(2026, 3, 1)

INITIAL_FIELDS = ("customer_id", "customer_name", "city")
ADDED_FIELDS = ("tax_code", "loyalty_points")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "profile_messages")


def _split_at_schema_change(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    messages = _read_messages(spark, data_dir)
    is_before_change = messages["ingest_timestamp"] < timestamp_literal(
        SCHEMA_CHANGE_TIME
    )
    return messages.filter(is_before_change), messages.filter(~is_before_change)


def raw_message_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two raw message batches to a landing table and read it from the second batch's first offset."""
    first_batch, second_batch = _split_at_schema_change(spark, data_dir)
    landing_table = StoredTable(spark, new_temp_path(spark, "raw_profiles"))
    landing_table.append(first_batch)
    landing_table.append(second_batch)
    (start_offset,) = second_batch.agg(F.min("kafka_offset")).first()
    return filter_from_offset(landing_table.read(), "kafka_offset", start_offset)


def profile_drift_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January's profiles, then upsert later ones, adding three columns through schema evolution."""
    before_change, after_change = _split_at_schema_change(spark, data_dir)
    loader = ProfileLoader(spark, new_temp_path(spark, "profiles"))
    loader.replace(before_change, [*INITIAL_FIELDS, "ingest_timestamp"])
    loader.replace(
        after_change,
        [*INITIAL_FIELDS, "ingest_timestamp", *ADDED_FIELDS, "kafka_offset"],
    )
    return loader.profiles.read()


def profile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store valid messages, and return the quarantine table of unmodified invalid messages."""
    base_dir = new_temp_path(spark, "profiles")
    parsed = StoredTable(spark, f"{base_dir}/parsed")
    quarantine = StoredTable(spark, f"{base_dir}/quarantine")
    route_profiles(
        _read_messages(spark, data_dir),
        quarantine,
        partial(append_unseen, parsed, key="kafka_offset"),
    )
    return quarantine.read()


def profile_landing_to_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after each of three monthly runs that land messages and load those past the committed offset.

    The second run simulates a failure just before the offset commit, followed by a restart.
    """
    january, later = _split_at_schema_change(spark, data_dir)
    is_february = later["ingest_timestamp"] < timestamp_literal(MARCH)
    loader = ProfileLoader(spark, new_temp_path(spark, "profiles"))
    totals = {}
    for run_number, messages in enumerate(
        [january, later.filter(is_february), later.filter(~is_february)], 1
    ):
        if run_number == 2:
            loader.land(messages)
            loader.load_landed()
        totals[run_number] = materialize(loader.run(messages), "profile_totals")
    return union_labelled(totals, "run_no")


def profile_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay quarantined messages, and return the silver profiles with a ``recovered`` flag."""
    loader = ProfileLoader(spark, new_temp_path(spark, "profiles"))
    loader.replace(_read_messages(spark, data_dir))
    loader.retry_quarantine()
    key, *fields = *INITIAL_FIELDS, *ADDED_FIELDS
    return loader.profiles.read().selectExpr(
        key, "kafka_offset", *fields, "recovered IS TRUE AS recovered"
    )


def profile_gold_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest profile for reporting, filling nulls with defaults."""
    profiles = filter_valid_profiles(parse_profiles(_read_messages(spark, data_dir)))
    return build_profile_view(
        get_latest_profiles(profiles, [*INITIAL_FIELDS, *ADDED_FIELDS])
    )


def profile_patch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each field per customer, so omitted fields keep their previous values."""
    profiles = filter_valid_profiles(parse_profiles(_read_messages(spark, data_dir)))
    patches = profiles.selectExpr(
        *INITIAL_FIELDS, *ADDED_FIELDS, "kafka_offset AS last_offset"
    )
    return merge_partial_updates(patches, "customer_id", "last_offset")


def profile_append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches with different columns to one table and read it with the merged schema."""
    earlier, later = _split_at_schema_change(spark, data_dir)
    table = StoredTable(spark, new_temp_path(spark, "profile_messages"))
    for batch, fields in (
        (earlier, INITIAL_FIELDS),
        (later, ("customer_id", "customer_name", *ADDED_FIELDS)),
    ):
        table.append(
            filter_valid_profiles(parse_profiles(batch))
            .select("kafka_offset", *fields)
            .distinct()
        )
    return table.read()


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and first and last seen times for each top-level payload field and JSON type."""
    return profile_payload_fields(
        _read_messages(spark, data_dir).distinct(), "raw_payload", "ingest_timestamp"
    )
