"""Intermediate tables materialized to storage shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.session import TempFolder, switched_on

# Keep row groups small: rows can be megabytes each, and readers decode a whole row group at a time.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 2,
}

# When enabled, Spark deletes a write's shuffle files as soon as the write finishes.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Manage the intermediate tables that one operator run writes under ``spark.checkpoint.dir``.

    Materialized tables truncate lineage and survive executor loss. Disk usage is limited to the current step's
    shuffle files plus the tables that have not been discarded yet.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._purpose = purpose
        self._folders: dict[DataFrame, TempFolder] = {}

    def store(self, *dfs: DataFrame) -> DataFrame:
        """Append the DataFrames sequentially to a new Parquet table and return a DataFrame that reads it."""
        folder = TempFolder(self.spark, self._purpose)
        with switched_on(self.spark, _SHUFFLE_CLEANUP_CONF):
            for df in dfs:
                df.write.mode("append").options(**_PARQUET_OPTIONS).parquet(folder.path)
        materialized = self.spark.read.schema(dfs[0].schema).parquet(folder.path)
        self._folders[materialized] = folder
        return materialized

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. Call this only once no result depends on them."""
        for table in tables:
            self._folders.pop(table).remove()

    def discard_all_but(self, *tables: DataFrame) -> None:
        """Delete every table in this workspace except ``tables``, which the final result depends on."""
        self.discard(*set(self._folders) - set(tables))
