"""Merge batches into stored tables, with shuffle cost proportional to batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelhouse.functions.columns import ColumnNames, names
from parcelhouse.operators.joins import split_by_bloom_filter
from parcelhouse.operators.merge import find_rows_to_insert, upsert
from parcelhouse.session import cached
from parcelhouse.sources.tables import Partitioning, StoredTable

MergeFunction = Callable[[DataFrame | None, DataFrame, list[str]], DataFrame]
"""``(existing rows or None, batch, key) -> merged rows``. Must preserve rows whose key is not in the batch."""


def _range_column(column: str) -> str:
    return f"{column.lstrip('_')}_range"


def range_partitioning(column: str, range_size: int) -> Partitioning:
    """Partition a dense, increasing numeric column, such as a version, into ranges of ``range_size`` values."""
    return Partitioning(_range_column(column), f"{column} DIV {range_size}")


class KeyedTable(StoredTable):
    """A stored table with about one row per ``key``. With a ``partitioning``, only affected partitions are rewritten.

    Unless ``keys_move`` is false, an update may move a row to a different partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: ColumnNames,
        partitioning: Partitioning | None = None,
        keys_move: bool = True,
    ):
        super().__init__(spark, path, partitioning)
        self.key = names(key)
        self._keys_move = keys_move

    def merge(self, batch: DataFrame, merge_fn: MergeFunction = upsert) -> None:
        """Merge a batch into the table, creating the table if it does not exist."""
        if self.exists():
            self.rewrite(batch, merge_fn)
        else:
            self.overwrite(merge_fn(None, batch, self.key))

    def rewrite(self, batch: DataFrame, merge_fn: MergeFunction) -> None:
        """Merge a batch into an existing table. Rows ruled out by a Bloom filter on the key bypass ``merge_fn``."""

        def merge_batch(existing: DataFrame) -> DataFrame:
            candidates, unmatched = split_by_bloom_filter(existing, batch, self.key)
            return merge_fn(candidates, batch, self.key).unionByName(
                unmatched, allowMissingColumns=True
            )

        with cached(batch):
            if self.partitioning is None:
                self.overwrite(merge_batch(self.read()))
            else:
                affected_partitions = self._touched_partitions(batch)
                self.replace_partitions(
                    affected_partitions, merge_batch(self.read(affected_partitions))
                )

    def _touched_partitions(self, batch: DataFrame) -> set[str | None]:
        """Return the batch's target partitions and any partitions that its keys may move out of."""
        if not self._keys_move:
            return self.partitions_of(batch)
        candidates, _ = split_by_bloom_filter(self.read(), batch, self.key)
        return self.partitions_of(
            batch, candidates.join(batch.select(*self.key), self.key, "left_semi")
        )


def filter_new_rows(table: StoredTable, rows: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows whose key is not already in the table.

    The first key column should increase over time, like an offset or a version. The scan is pruned to the batch's
    partitions if the table uses ``range_partitioning`` on that column, and otherwise to the batch's min/max range.
    """
    if not table.exists():
        return rows
    leading_key = names(key)[0]
    if table.partitioning and table.partitioning.column == _range_column(leading_key):
        return find_rows_to_insert(table.read(table.partitions_of(rows)), rows, key)
    low, high = rows.agg(F.min(leading_key), F.max(leading_key)).first()
    return find_rows_to_insert(
        table.read().filter(col(leading_key).between(lit(low), lit(high))), rows, key
    )


def append_unseen(table: StoredTable, rows: DataFrame, key: ColumnNames) -> None:
    """Idempotently append the distinct rows whose key is not already in the table. See ``filter_new_rows``."""
    table.append(filter_new_rows(table, rows.distinct(), key))


def append_if_absent(table: StoredTable, rows: DataFrame, condition: Column) -> None:
    """Append rows to a small log table, unless an existing row matches ``condition``."""
    if not table.exists() or table.read().filter(condition).isEmpty():
        table.append(rows)
