"""Compact and cluster Parquet folders and stored tables for faster reads, without changing their data."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelhouse.operators.layout import cluster_by_range, cluster_by_z_order
from parcelhouse.sources.folders import (
    read_with_partition_columns,
    check_no_path_overlap,
)
from parcelhouse.sources.tables import Partitioning, StoredTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class FolderSize(NamedTuple):
    """Count and total size of the data files under a folder, excluding marker and checksum files."""

    file_count: int
    total_bytes: int


class CompactionResult(NamedTuple):
    """The compacted DataFrame and the table size before and after compaction."""

    rows: DataFrame
    before: FolderSize
    after: FolderSize


def get_folder_size(spark: SparkSession, folder: str) -> FolderSize:
    """Return a folder's file count and total size from its listing, without opening any files."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return FolderSize(*files.selectExpr("count(*)", "coalesce(sum(length), 0)").first())


def _write_preserving_layout(
    df: DataFrame, destination: str, partition_cols: Sequence[str]
) -> DataFrame:
    df.write.partitionBy(*partition_cols).parquet(destination)
    return df.sparkSession.read.schema(df.schema).parquet(destination)


def compact(
    spark: SparkSession,
    source: str,
    destination: str,
    file_bytes: int = TARGET_FILE_BYTES,
    schema: StructType | None = None,
    keep_partitions: bool = True,
) -> CompactionResult:
    """Compact a table into files of about ``file_bytes`` in a new folder, never increasing the file count.

    Rows are distributed evenly regardless of input skew. If ``schema`` is omitted, all file schemas are merged so
    that no column is lost. If ``keep_partitions`` is false, partition columns become regular string columns.
    """
    check_no_path_overlap(spark, source, destination)
    df, partition_cols = read_with_partition_columns(spark, source, schema)
    size_before = get_folder_size(spark, source)
    num_files = max(
        1, min(size_before.file_count, math.ceil(size_before.total_bytes / file_bytes))
    )
    if partition_cols and keep_partitions:
        # Each partition boundary may split an output file in two.
        num_boundaries = df.select(*partition_cols).distinct().count() - 1
        repartitioned = cluster_by_range(
            df, partition_cols, min(num_files, size_before.file_count - num_boundaries)
        )
    else:
        repartitioned = df.repartition(num_files)
        partition_cols = []
    compacted = _write_preserving_layout(repartitioned, destination, partition_cols)
    size_after = get_folder_size(spark, destination)
    log.info("Compacted %s from %s to %s", source, size_before, size_after)
    return CompactionResult(compacted, size_before, size_after)


def cluster(
    spark: SparkSession,
    source: str,
    destination: str,
    columns: Sequence[str],
    files: int,
) -> DataFrame:
    """Cluster a table into a new folder to improve data skipping for filters on any of ``columns``.

    Within each partition, uses range clustering for one column and Z-ordering for several. Returns the written data.
    """
    check_no_path_overlap(spark, source, destination)
    df, partition_cols = read_with_partition_columns(spark, source)
    if len(columns) == 1:
        return _write_preserving_layout(
            cluster_by_range(df, [*partition_cols, *columns], files),
            destination,
            partition_cols,
        )
    return _write_preserving_layout(
        cluster_by_z_order(df, columns, files, within=partition_cols),
        destination,
        partition_cols,
    )


def compact_table(
    table: StoredTable, columns: Sequence[str], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the small files left by repeated loads into larger files sorted by ``columns``."""
    num_files = max(1, math.ceil(table.size_bytes() / file_bytes))

    def apply_range_clustering(
        df: DataFrame, partitioning: Partitioning | None
    ) -> DataFrame:
        return cluster_by_range(
            df, [partitioning.value(), *columns] if partitioning else columns, num_files
        )

    table.rearrange(apply_range_clustering)
