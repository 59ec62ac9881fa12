"""Load customer profiles with schema drift, quarantining invalid messages instead of failing the load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from parcelhouse.functions.dates import month_sql
from parcelhouse.models.customers import (
    filter_invalid_profiles,
    get_latest_profiles,
    parse_profiles,
    repair_profiles,
    filter_valid_profiles,
)
from parcelhouse.operators.merge import upsert_evolving, upsert_if_newer, upsert_patches
from parcelhouse.session import cached, run_concurrently
from parcelhouse.sources.control import ControlTable
from parcelhouse.sources.tables import Partitioning, StoredTable
from parcelhouse.sources.upserts import KeyedTable, append_unseen, filter_new_rows

SILVER = "silver_profiles"


def get_message_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a message table partitioned by ingest month. Arbitrary offset gaps rule out fixed offset ranges."""
    return StoredTable(
        spark, path, Partitioning("ingest_month", month_sql("ingest_timestamp"))
    )


def route_profiles(
    messages: DataFrame,
    quarantine: StoredTable,
    load_valid: Callable[[DataFrame], None],
) -> None:
    """Parse messages once, pass the valid ones to ``load_valid``, and quarantine the rest."""
    payload_if_invalid = expr("IF(is_valid, NULL, raw_payload)")
    with cached(
        parse_profiles(messages).withColumn("raw_payload", payload_if_invalid)
    ) as parsed:
        writes = [
            partial(load_valid, filter_valid_profiles(parsed)),
            partial(
                append_unseen,
                quarantine,
                filter_invalid_profiles(parsed),
                "kafka_offset",
            ),
        ]
        run_concurrently(quarantine.spark, writes)


class ProfileLoader:
    """Maintains the raw message, silver profile (one row per customer) and quarantine tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.raw = get_message_table(spark, f"{folder}/raw_profiles")
        self.profiles = KeyedTable(spark, f"{folder}/{SILVER}", "customer_id")
        self.quarantine = get_message_table(spark, f"{folder}/profile_quarantine")
        self.control = ControlTable(
            spark, f"{folder}/offsets", job="profiles", mark_type="bigint"
        )

    def run(self, messages: DataFrame, patch: bool = False) -> DataFrame:
        """Land messages and load those above the offset watermark.

        The watermark is advanced last, so the job is safe to rerun on failure.
        Returns one row with ``messages_taken``, ``offset_mark`` and table totals.
        """
        self.land(messages)
        message_count, watermark = self.load_landed(patch)
        if message_count:
            self.control.advance([SILVER], watermark)
        silver_metrics = self.profiles.read().selectExpr(
            "count(*) AS silver_rows",
            "count(city) AS rows_with_city",
            "coalesce(sum(CAST(loyalty_points AS DECIMAL(38, 0))), 0) AS points_total",
        )
        return silver_metrics.select(
            lit(message_count).cast("bigint").alias("messages_taken"),
            lit(watermark).cast("bigint").alias("offset_mark"),
            self.raw.row_count().alias("raw_rows"),
            self.quarantine.row_count().alias("quarantine_rows"),
            "*",
        )

    def land(self, messages: DataFrame) -> None:
        """Append raw messages, skipping offsets that are already stored. Duplicates within the batch are kept."""
        self.raw.append(filter_new_rows(self.raw, messages, "kafka_offset"))

    def load_landed(self, patch: bool = False) -> tuple[int, int | None]:
        """Load raw messages above the watermark. Return their distinct count and the highest offset processed so far."""
        watermark = self.control.marks().get(SILVER)
        batch = self.raw.read()
        if watermark is not None:
            batch = batch.filter(col("kafka_offset") > watermark)
        (self.patch if patch else self.replace)(batch)
        message_count, max_offset = batch.agg(
            count_distinct("kafka_offset"), F.max("kafka_offset")
        ).first()
        return message_count, max_offset if message_count else watermark

    def replace(self, messages: DataFrame, columns: Sequence[str] = ("*",)) -> None:
        """Upsert each customer's latest message, replacing the whole row. New ``columns`` are added to the schema."""

        def merge(valid_df: DataFrame) -> None:
            self.profiles.merge(get_latest_profiles(valid_df, columns), upsert_evolving)

        route_profiles(messages, self.quarantine, merge)

    def patch(self, messages: DataFrame) -> None:
        """Apply messages as partial updates. Omitted fields keep their existing values."""

        def merge(valid_df: DataFrame) -> None:
            self.profiles.merge(valid_df, partial(upsert_patches, order="kafka_offset"))

        route_profiles(messages, self.quarantine, merge)

    def retry_quarantine(self) -> None:
        """Merge repairable quarantined messages, flagged as ``recovered``, before removing them from quarantine.

        A recovered message never replaces a profile with a higher offset.
        """
        with cached(repair_profiles(self.quarantine.read())) as retried:
            recovered = filter_valid_profiles(retried).withColumn(
                "recovered", lit(True)
            )
            self.profiles.merge(
                recovered, partial(upsert_if_newer, order="kafka_offset")
            )
            affected_partitions = self.quarantine.partitions_of(recovered)
            invalid_df = filter_invalid_profiles(
                repair_profiles(self.quarantine.read(affected_partitions))
            )
            self.quarantine.replace_partitions(affected_partitions, invalid_df)
