"""Streaming consumers of the loyalty table's change data feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index, when

from parcelhouse.operators.changelog import change_sign, get_latest_images, read_changes
from parcelhouse.sources.tables import StoredTable
from parcelhouse.sources.upserts import KeyedTable, append_unseen, range_partitioning
from parcelhouse.streaming.runtime import (
    LatestValues,
    RunningTotals,
    StreamJob,
    run_available_now,
)

VERSION_PARTITIONING = range_partitioning("_commit_version", 100)


def preview_changes(
    stream: DataFrame, start: int, base_path: str, view_name: str
) -> DataFrame:
    """Load all available changes from version ``start`` onwards into a temporary view.

    The view is backed by Parquet files in ``base_path`` rather than a memory sink, so the feed need not fit in memory.
    """
    writer = read_changes(stream, start).writeStream.format("parquet")
    run_available_now(
        writer.options(
            path=f"{base_path}/rows", checkpointLocation=f"{base_path}/checkpoint"
        )
    )
    spark = stream.sparkSession
    spark.read.schema(stream.schema).parquet(
        f"{base_path}/rows"
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


class AuditJob(StreamJob):
    """Base class for jobs that consume the loyalty table's changes from version ``start`` onwards."""

    feeds = ("customer_change_feed",)

    def __init__(self, spark: SparkSession, folder: str, start: int = 0):
        super().__init__(spark, folder)
        self._start = start

    def events(self, *streams: DataFrame) -> DataFrame:
        return read_changes(super().events(*streams), self._start)


class ChangeAudit(AuditJob):
    """Writes each row image to an audit table exactly once, even if a batch is replayed or a file is redelivered."""

    def __init__(self, spark: SparkSession, folder: str, start: int = 0):
        super().__init__(spark, folder, start)
        self._audit = StoredTable(spark, f"{folder}/audit", VERSION_PARTITIONING)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        append_unseen(
            self._audit, batch, ["_commit_version", "customer_id", "_change_type"]
        )

    def read(self) -> DataFrame:
        return self._audit.read()


class BeforeAfterAudit(AuditJob):
    """Maintains an audit trail with one row per change, holding the old and new tier and credit limit.

    The pre-image and post-image populate separate columns, so they may arrive in different batches, out of order,
    or more than once.
    """

    def __init__(self, spark: SparkSession, folder: str, start: int = 0):
        super().__init__(spark, folder, start)
        key = ["customer_id", "_commit_version"]
        self._trail = KeyedTable(
            spark, f"{folder}/trail", key, VERSION_PARTITIONING, keys_move=False
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        values = [
            when(change_sign() == sign, col(column)).alias(f"{prefix}_{column}")
            for column in ("tier", "credit_limit")
            for prefix, sign in (("old", -1), ("new", 1))
        ]
        operation = substring_index("_change_type", "_", 1).alias("operation")
        self._trail.merge(
            batch.select(*self._trail.key, "_commit_timestamp", operation, *values),
            _merge_row_images,
        )

    def read(self) -> DataFrame:
        return self._trail.read()


def _merge_row_images(
    stored: DataFrame | None, halves: DataFrame, key: list[str]
) -> DataFrame:
    images = halves if stored is None else halves.unionByName(stored)
    return images.groupBy(*key).agg(
        *[F.max(column).alias(column) for column in halves.drop(*key).columns]
    )


class CustomerReplica(StreamJob):
    """Maintains a replica of the loyalty table, recording each row's latest commit version in ``last_version``."""

    feeds = ("customer_change_feed",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._replica = LatestValues(
            spark, f"{folder}/replica", "customer_id", ["last_version"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest = get_latest_images(batch, "customer_id").withColumn(
            "is_deleted", expr("_change_type = 'delete'")
        )
        updates = latest.withColumnRenamed("_commit_version", "last_version").drop(
            "_change_type", "_commit_timestamp"
        )
        self._replica.update(updates)

    def read(self) -> DataFrame:
        return self._replica.read()


class TierTotals(StreamJob):
    """Maintains customer count and total credit per tier and city by adding new row images and subtracting old ones."""

    feeds = ("customer_change_feed",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = RunningTotals(
            spark, f"{folder}/totals", ["tier", "city"], "customers", ["total_credit"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = batch.withColumn("customers", change_sign())
        credit_delta = "customers * CAST(coalesce(credit_limit, 0) AS DECIMAL(26, 2)) AS total_credit"
        self._totals.add(
            deltas.selectExpr("tier", "city", "customers", credit_delta), batch_id
        )

    def read(self) -> DataFrame:
        return self._totals.read()
