"""Streaming jobs for customer CDC events and raw profile messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelhouse.jobs.profiles import get_message_table, route_profiles
from parcelhouse.models.customers import CAPTURED_CHANGES
from parcelhouse.operators.cdc import get_latest_changes
from parcelhouse.sources.upserts import append_unseen
from parcelhouse.streaming.runtime import LatestValues, StreamJob


class CurrentValues(StreamJob):
    """Maintains each customer's current state from CDC events that may be late, out of order or duplicated."""

    feeds = ("customer_cdc",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._values = LatestValues(
            spark, f"{folder}/values", "customer_id", ["updated_at", "cdc_scn"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._values.update(get_latest_changes(batch, CAPTURED_CHANGES))

    def read(self) -> DataFrame:
        return self._values.read()


class ProfileIngest(StreamJob):
    """Routes each raw profile message to ``silver`` or ``quarantine`` exactly once.

    Messages are deduplicated against the stored offsets. This needs no streaming state and no watermark, which
    would drop late messages.
    """

    feeds = ("profile_messages",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.silver = get_message_table(spark, f"{folder}/silver_profile_messages")
        self.quarantine = get_message_table(spark, f"{folder}/profile_quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        route_profiles(
            batch,
            self.quarantine,
            partial(append_unseen, self.silver, key="kafka_offset"),
        )

    def read(self) -> DataFrame:
        """Return the number of valid and quarantined messages per ingest date."""
        ingest_date = "to_date(ingest_timestamp) AS ingest_date"
        valid = self.silver.read().selectExpr(ingest_date, "true AS is_valid")
        messages = valid.union(self.quarantine.read().selectExpr(ingest_date, "false"))
        return messages.groupBy("ingest_date").agg(
            expr("count_if(is_valid) AS valid_messages"),
            expr("count_if(NOT is_valid) AS quarantined_messages"),
        )
