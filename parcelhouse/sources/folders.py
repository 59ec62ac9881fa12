"""Directory utilities for any Hadoop-compatible file system. This module never deletes files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


class Folder:
    """A directory wrapper for file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._child(""))
        )

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._child("")).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file with a single write."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file with a single write."""
        stream = self._files.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two directories are the same or one contains the other."""
        self_prefix = f"{self.uri}/"
        other_prefix = f"{other.uri}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )


def check_no_path_overlap(spark: SparkSession, source: str, destination: str) -> None:
    """Raise ``ValueError`` if the paths overlap, so a job cannot write over or into its own input."""
    if Folder(spark, source).overlaps(Folder(spark, destination)):
        raise ValueError(f"The destination {destination} overlaps the input {source}.")


def read_with_partition_columns(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> tuple[DataFrame, list[str]]:
    """Return a directory's data and partition column names. Partition values are read as strings to preserve them."""
    file_schema = (
        schema
        or spark.read.parquet(path, mergeSchema=True, recursiveFileLookup=True).schema
    )
    partition_columns = [
        name
        for name in spark.read.schema(file_schema).parquet(path).columns
        if name not in file_schema.names
    ]
    full_schema = StructType(
        [*file_schema, *(StructField(name, StringType()) for name in partition_columns)]
    )
    return spark.read.schema(full_schema).parquet(path), partition_columns


def write_new_folder(
    rows: DataFrame, destination: str, partition_by: str | None = None
) -> DataFrame:
    """Write Parquet to a directory that must not already exist, and return a DataFrame that reads it back.

    Partitioned output is rebalanced first, so a small partition produces one file and a large one is split
    across multiple tasks.
    """
    if partition_by is None:
        rows.write.parquet(destination)
    else:
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            destination
        )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(destination)
        .select(*rows.columns)
    )
