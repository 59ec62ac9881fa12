"""Shared streaming components: a checkpointed base job, an upsert sink and a running-totals sink."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from parcelhouse.functions.money import money_total
from parcelhouse.operators.cdc import active_rows
from parcelhouse.operators.merge import upsert_if_newer
from parcelhouse.operators.ranking import latest_per_key
from parcelhouse.sources.feeds import BATCH_BYTES, stream_feed
from parcelhouse.sources.tables import StoredTable
from parcelhouse.sources.upserts import KeyedTable


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query to completion with the ``availableNow`` trigger, always stopping it afterwards."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class StreamJob(ABC):
    """Base class for consumers of ``feeds``. The tables and checkpoint share ``folder`` as they must stay in sync.

    After a failure, Spark replays the last micro-batch with the same batch ID, so ``process`` must be idempotent.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def events(self, *streams: DataFrame) -> DataFrame:
        """Build the input stream for ``process`` from one stream per feed."""
        (stream,) = streams
        return stream

    def writer(
        self, source_dir: str, batch_bytes: int = BATCH_BYTES
    ) -> DataStreamWriter:
        """Build a checkpointed writer for the feeds in ``source_dir``. Call ``start`` on it to keep the job running."""
        stream = self.events(
            *(
                stream_feed(self.spark, source_dir, feed, batch_bytes)
                for feed in self.feeds
            )
        )
        return stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )

    def catch_up(self, source_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
        """Process the files added to ``source_dir`` since the last run, then stop."""
        run_available_now(self.writer(source_dir, batch_bytes))


class LatestValues:
    """A sink that keeps the latest row per key, regardless of arrival order.

    Deleted keys are retained as tombstones flagged ``is_deleted``, so a late-arriving older row cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str]):
        self._table = KeyedTable(spark, path, key)
        self._order = order

    def update(self, updates: DataFrame) -> None:
        """Upsert the rows that are newer than the stored ones."""
        self._table.merge(updates, partial(upsert_if_newer, order=self._order))

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return active_rows(self._table.read()).drop("is_deleted")


class RunningTotals:
    """A sink that incrementally maintains a signed row count and monetary totals per group."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_by: Sequence[str],
        count: str,
        amounts: Sequence[str],
    ):
        self._table = StoredTable(spark, path)
        self._groups = group_by
        self._count = count
        self._amounts = amounts

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply a batch's signed deltas idempotently. Each group records its ``last_batch`` and skips its replays."""
        totals = self._summed(
            deltas.withColumn("last_batch", lit(batch_id).cast("bigint"))
        )
        if self._table.exists():
            existing = self._table.read().withColumn("is_stored", lit(True))
            combined = totals.unionByName(existing, allowMissingColumns=True)
            totals = self._summed(
                latest_per_key(combined, [*self._groups, "last_batch"], "is_stored")
            )
        self._table.overwrite(totals)

    def read(self) -> DataFrame:
        """Return the totals for groups with a non-zero count."""
        return self._table.read().filter(f"{self._count} <> 0").drop("last_batch")

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(self._count).alias(self._count),
            *(money_total(column, column) for column in self._amounts),
        ]
        return df.groupBy(*self._groups).agg(
            *sums, expr("max(last_batch) AS last_batch")
        )
