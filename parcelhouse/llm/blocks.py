"""Corpus-wide aggregation of keys that occur at every word or byte of a text.

Shuffling one row per occurrence would move many times more data than the corpus holds. Instead, the corpus is stored
in blocks of a few megabytes and aggregated in three steps:

1. Each block is pre-aggregated to one entry per key, and its task sends the entries to hash buckets as packed arrays.
2. Each bucket aggregates its entries and replies only for the keys it received more than once.
3. The replies are cogrouped with their block to resolve the global aggregate for each occurrence.

A block sends each key only once, even a hot key. No task holds more than one block or one bucket's distinct keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.types import StructType

from parcelhouse.llm.arrays import (
    lengths_to_offsets,
    digest,
    group_rows,
    pack_binary,
    unpack_binary,
)
from parcelhouse.llm.shipping import distribute_library
from parcelhouse.llm.workspace import Workspace

BLOCK_BYTES = 2 << 20
KEYS_PER_BUCKET = 1 << 19

_ROW_GAP = 16
_ADDRESSES_PER_PARTITION = 1 << 38
_GATHERED_BYTES = 16 << 20


def store_in_blocks(df: DataFrame, workspace: Workspace, block_bytes: int) -> DataFrame:
    """Materialise rows with the size (``n_bytes``), start address (``origin``) and ``block`` id of their ``text``.

    Texts are separated by a small address gap, so each byte has a unique address and each row a unique ``origin``.
    A block contains the rows that start in the same range of ``block_bytes`` addresses.
    """

    def assign_addresses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        address = TaskContext.get().partitionId() * _ADDRESSES_PER_PARTITION
        for sizes in batches:
            offsets = address + lengths_to_offsets(sizes.to_numpy() + _ROW_GAP)
            address = offsets[-1]
            yield pa.array(offsets[:-1])

    distribute_library(workspace.spark)
    sized_df = df.withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("bigint")
    )
    addressed_df = sized_df.withColumn(
        "origin", arrow_udf(assign_addresses, "bigint").asNondeterministic()("n_bytes")
    )
    return workspace.store(
        addressed_df.withColumn("block", expr(f"origin div {block_bytes}"))
    )


def total(df: DataFrame, column: str) -> int:
    """Return the sum of a column, or 0 if it has no non-null values."""
    return df.agg(F.sum(column)).first()[0] or 0


def apply_by_block(
    blocks_df: DataFrame,
    other_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both DataFrames by ``block`` and apply ``func`` to each pair of groups."""
    cogrouped = blocks_df.groupBy("block").cogroup(other_df.groupBy("block"))
    return cogrouped.applyInArrow(lambda block, other: func(block, other), schema)


def extend_by_block(
    blocks_df: DataFrame,
    other_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], list],
    added_schema: str,
) -> DataFrame:
    """Like ``apply_by_block``, but append the columns that ``func`` returns, as described by ``added_schema``."""
    schema = StructType([*blocks_df.schema, *StructType.fromDDL(added_schema)])
    return apply_by_block(
        blocks_df,
        other_df,
        lambda block, other: pa.table(
            [*block.columns, *func(block, other)], schema.names
        ),
        schema,
    )


class KeyValueBatch(NamedTuple):
    """A batch of keys, made up of one or more 64-bit columns, with a 64-bit value for each.

    ``routes`` optionally holds a second hash of the content each key represents. It selects the bucket and is not
    shuffled, so different content then collides only if both the key and the bucket match.
    """

    keys: list[np.ndarray]
    values: np.ndarray
    routes: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> KeyValueBatch:
        """Return the keys and values at the given row indices."""
        return KeyValueBatch(
            [column[indices] for column in self.keys], self.values[indices]
        )

    def followed_by(self, other: KeyValueBatch) -> KeyValueBatch:
        """Concatenate the keys and values of this batch and ``other``."""
        keys = [np.concatenate(pair) for pair in zip(self.keys, other.keys)]
        return KeyValueBatch(keys, np.concatenate([self.values, other.values]))


KeyValueExtractor = Callable[[pa.RecordBatch], KeyValueBatch]


class KeyAggregates(NamedTuple):
    """Per-occurrence results: the key's aggregate, whether it is ``repeated``, and whether a bucket ``replied``."""

    values: np.ndarray
    repeated: np.ndarray
    replied: np.ndarray


def _split_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the value of ``column`` changes, yielding each value with its slice."""
    for batch in batches:
        values = batch[column].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(values, prepend=-1, append=-1))
        ):
            yield int(values[start]), batch[start:end]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce small batches into tables large enough to sort efficiently."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates values by key with the ufunc ``combine``, such as ``np.add`` or ``np.minimum``."""

    combine: np.ufunc
    key_columns: int = 1

    def across_blocks(
        self,
        blocks_df: DataFrame,
        extractor: KeyValueExtractor,
        expected_keys: int,
        workspace: Workspace,
        passes: int = 1,
    ) -> DataFrame:
        """Aggregate the entries that ``extractor`` finds in each block, and materialise the replies by ``block``.

        ``expected_keys`` sets the number of buckets. Each of the ``passes`` reads all blocks but shuffles only a
        subset of the buckets, which trades time for disk space. Neither parameter affects the aggregates.
        """
        n_buckets = max(
            math.ceil(expected_keys / KEYS_PER_BUCKET),
            passes * workspace.spark.sparkContext.defaultParallelism,
        )
        packed_ddl = ", ".join(f"{name} binary" for name in self._packed_columns())

        def aggregate_buckets(bucket_range: range) -> DataFrame:
            build_requests = partial(self._requests, extractor, n_buckets, bucket_range)
            requests_df = blocks_df.mapInArrow(
                build_requests,
                f"bucket bigint, {packed_ddl}, blocks binary, counts binary",
            )
            # Scan each bucket's requests twice, to aggregate and then to reply, to avoid holding them in memory.
            scan_id = explode(array(2 * col("bucket"), 2 * col("bucket") + 1))
            scans_df = (
                requests_df.repartition("bucket")
                .withColumn("reading", scan_id)
                .sortWithinPartitions("reading")
            )
            return scans_df.mapInArrow(self._replies, f"block bigint, {packed_ddl}")

        pass_bounds = pairwise(
            n_buckets * index // passes for index in range(passes + 1)
        )
        return workspace.store(
            *(aggregate_buckets(range(*bounds)) for bounds in pass_bounds)
        )

    def resolve(self, entries: KeyValueBatch, replies: pa.Table) -> KeyAggregates:
        """Return the aggregate for each entry in a block, aggregating locally for keys that have no reply."""
        reply_entries = self._unpack(replies)
        n_replies = len(reply_entries.values)
        combined = reply_entries.followed_by(entries)
        groups = group_rows(combined.keys)
        first_rows = groups.firsts()
        group_ids = groups.numbers()[n_replies:]
        values = np.where(
            first_rows < n_replies,
            combined.values[first_rows],
            groups.reduce(self.combine, combined.values),
        )
        return KeyAggregates(
            values[group_ids],
            (groups.sizes() > 1)[group_ids],
            (first_rows < n_replies)[group_ids],
        )

    def _packed_columns(self) -> list[str]:
        return [*(f"key_{index}" for index in range(self.key_columns)), "value"]

    def _unpack(self, messages: pa.Table) -> KeyValueBatch:
        *keys, values = (
            unpack_binary(messages[name]) for name in self._packed_columns()
        )
        return KeyValueBatch(keys, values)

    def _requests(
        self,
        extractor: KeyValueExtractor,
        n_buckets: int,
        bucket_range: range,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pack entries into one row per bucket, listing the source ``blocks`` and their entry ``counts``."""
        for entries in _coalesce_batches(
            self._reduced(extractor, n_buckets, bucket_range, batches)
        ):
            groups = group_rows([entries["bucket"].to_numpy()])
            bucket_ids, block_ids, *columns = (
                column.to_numpy()[groups.order] for column in entries.columns
            )
            runs = np.union1d(groups.bounds, np.flatnonzero(np.diff(block_ids)) + 1)
            sources = [
                pack_binary(column, runs.searchsorted(groups.bounds))
                for column in (block_ids[runs[:-1]], np.diff(runs))
            ]
            packed = [pack_binary(column, groups.bounds) for column in columns]
            names = ["bucket", *self._packed_columns(), "blocks", "counts"]
            yield pa.record_batch(
                [bucket_ids[groups.bounds[:-1]], *packed, *sources], names
            )

    def _reduced(
        self,
        extractor: KeyValueExtractor,
        n_buckets: int,
        bucket_range: range,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate to one row per block and key, keeping only the buckets in ``bucket_range``."""
        for block_id, rows in _split_batches_by_column(batches, "block"):
            entries = extractor(rows)
            # Grouping uses the high bits of the key hash, so bucketing must use different bits.
            routing_hashes = digest(
                [
                    (
                        digest(entries.keys) >> 20
                        if entries.routes is None
                        else entries.routes
                    )
                ]
            )
            bucket_ids = ((routing_hashes >> 32) * n_buckets >> 32).view(np.int64)
            if len(bucket_range) < n_buckets:
                selected = np.flatnonzero(
                    (bucket_ids >= bucket_range.start)
                    & (bucket_ids < bucket_range.stop)
                )
                entries, bucket_ids = entries.take(selected), bucket_ids[selected]
            groups = group_rows(entries.keys)
            first_rows = groups.firsts()
            routing_columns = [
                bucket_ids[first_rows],
                np.full(len(first_rows), block_id),
            ]
            columns = [
                *(column[first_rows] for column in entries.keys),
                groups.reduce(self.combine, entries.values),
            ]
            yield pa.record_batch(
                [*routing_columns, *columns],
                ["bucket", "block", *self._packed_columns()],
            )

    def _replies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = groupby(_split_batches_by_column(batches, "reading"), itemgetter(0))
        scans = (_coalesce_batches(batch for _, batch in run) for _, run in runs)
        for first_scan in scans:
            shared = self._shared(first_scan)
            for requests in next(scans):
                yield self._answer(shared, requests)

    def _shared(self, request_tables: Iterable[pa.Table]) -> KeyValueBatch:
        """Return the aggregates of the keys that a bucket received more than once."""
        key_counts = np.empty(0, np.int64)
        aggregates = KeyValueBatch([key_counts] * self.key_columns, key_counts)
        for requests in request_tables:
            incoming = self._unpack(requests)
            combined = aggregates.followed_by(incoming)
            groups = group_rows(combined.keys)
            aggregates = combined.take(groups.firsts())._replace(
                values=groups.reduce(self.combine, combined.values)
            )
            key_counts = groups.reduce(
                np.add, np.concatenate([key_counts, np.ones_like(incoming.values)])
            )
        return aggregates.take(np.flatnonzero(key_counts > 1))

    def _answer(self, shared: KeyValueBatch, requests: pa.Table) -> pa.RecordBatch:
        n_shared = len(shared.values)
        groups = group_rows(shared.followed_by(self._unpack(requests)).keys)
        first_rows = groups.firsts()[groups.numbers()[n_shared:]]
        matched = np.flatnonzero(first_rows < n_shared)
        block_ids = np.repeat(
            unpack_binary(requests["blocks"]), unpack_binary(requests["counts"])
        )[matched]
        by_block = group_rows([block_ids])
        reply_entries = shared.take(first_rows[matched][by_block.order])
        packed = [
            pack_binary(column, by_block.bounds)
            for column in (*reply_entries.keys, reply_entries.values)
        ]
        return pa.record_batch(
            [block_ids[by_block.firsts()], *packed], ["block", *self._packed_columns()]
        )
