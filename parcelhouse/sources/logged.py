"""A versioned table that records its own change log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelhouse.functions.dates import as_utc, utc_now
from parcelhouse.operators.changelog import LOG_COLUMNS, summarize_commits, read_changes
from parcelhouse.operators.cleaning import add_load_timestamp
from parcelhouse.operators.merge import ChangeSet
from parcelhouse.session import cached, run_concurrently
from parcelhouse.sources.seeds import create_inline_table
from parcelhouse.sources.tables import Partitioning, StoredTable

_CHANGE_METADATA_SCHEMA = (
    "_change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz"
)


class VersionedTable:
    """A table that stores each change set as a numbered commit with a snapshot, row images and a summary row."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._log = StoredTable(
            spark, f"{path}/changes", Partitioning("_commit_version")
        )
        self._commits = StoredTable(
            spark, f"{path}/commits", Partitioning("commit_version")
        )

    def version(self) -> int:
        """Return the latest commit version (zero-based), or -1 if there are no commits."""
        return max(map(int, self._commits.partitions()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table snapshot as of ``version``, defaulting to the latest."""
        if version is not None and version > self.version():
            raise FileNotFoundError(f"There is no version {version} at {self._path}.")
        return self._state(self.version() if version is None else version).read()

    def commit(self, change_set: ChangeSet, timestamp: datetime | None = None) -> int:
        """Commit a change set as the next version and return the version number.

        The commit summary is written last. Data from a commit that fails before then is invisible to readers and is
        overwritten by the next commit.
        """
        version = self.version() + 1
        timestamp = as_utc(timestamp or utc_now())
        with cached(change_set.outcomes):
            row_images_df = change_set.images().withColumn(
                "_commit_version", lit(version).cast("bigint")
            )
            is_retry = str(version) in self._log.partitions()
            write_log = (
                partial(self._log.replace_partitions, [str(version)])
                if is_retry
                else self._log.append
            )
            writes = [
                partial(
                    write_log,
                    add_load_timestamp(row_images_df, "_commit_timestamp", timestamp),
                ),
                partial(self._state(version).overwrite, change_set.result()),
            ]
            run_concurrently(self._spark, writes)
        # Add a placeholder row with a null change type so an empty commit still gets a summary with zero counts.
        log_df = self._log.read([str(version)]).select(*LOG_COLUMNS)
        self._commits.append(
            summarize_commits(
                log_df.union(
                    create_inline_table(
                        self._spark,
                        [(None, version, timestamp)],
                        _CHANGE_METADATA_SCHEMA,
                    )
                )
            )
        )
        return version

    def changes(self, start_version: int = 0) -> DataFrame:
        """Return the row images from ``start_version`` onward."""
        return read_changes(self._log.read(), start_version, self.version())

    def history(self, start_version: int = 0) -> DataFrame:
        """Return the timestamp, operation and row counts of each commit from ``start_version`` onward."""
        return self._commits.read().filter(col("commit_version") >= start_version)

    def _state(self, version: int) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}/states/{version}")
