"""Plain Parquet tables that a job can read and overwrite in the same operation.

Each table is one directory, and ``spark.read.parquet`` on it returns exactly its rows. Spark cannot overwrite a path it
is reading, and an interrupted overwrite loses the old data. New data is therefore written to a staging directory next
to the table, then published with a full or dynamic partition overwrite. If staging completed but publishing did not,
the next job retries the publish. Only one job may use a table at a time.
"""

from __future__ import annotations

import json
import logging
import secrets
from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from parcelhouse.operators.schemas import union_all, merge_schemas
from parcelhouse.session import TempFolder
from parcelhouse.sources.folders import Folder, read_with_partition_columns

log = logging.getLogger(__name__)

# Spark writes nulls and empty strings to the same partition directory, so empty strings get their own sentinel.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_PARTITION = "__EMPTY__"

# Parquet readers ignore file names that start with an underscore.
_DECLARATION = "_schema.json"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


class Partitioning(NamedTuple):
    """A partition spec: ``column`` is either an existing column or derived from a SQL ``expression``."""

    column: str
    expression: str | None = None

    def value(self) -> Column:
        """Return each row's partition value as a string column."""
        value_sql = f"CAST({self.expression or self.column} AS STRING)"
        return expr(
            f"CASE WHEN {value_sql} = '' THEN '{_EMPTY_PARTITION}' ELSE {value_sql} END"
        )


def _list_partition_folders(root: Folder) -> dict[str | None, str]:
    """Map each partition value to its directory name under ``root``."""
    partition_dirs = {
        unquote(entry.partition("=")[2]): entry
        for entry in root.entries()
        if "=" in entry
    }
    return {
        None if value == _NULL_PARTITION else value: entry
        for value, entry in partition_dirs.items()
    }


class StoredTable:
    """A Parquet table at ``path``, with its schema stored in a metadata file to avoid schema inference.

    DataFrames read before an overwrite become stale and must be read again.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.partitioning = partitioning
        self._root = Folder(spark, path)
        parent, _, name = self._root.uri.rpartition("/")
        self._stages = Folder(spark, f"{parent}/_staged/{name}")

    @property
    def path(self) -> str:
        """The URI of the table directory."""
        return self._root.uri

    def exists(self) -> bool:
        """Return whether the table has a metadata file or ``_SUCCESS`` marker, after recovering interrupted writes."""
        self._resume()
        return self._root.has(_DECLARATION) or self._root.has("_SUCCESS")

    def is_being_published(self) -> bool:
        """Return whether a publish of staged data is in progress or was interrupted."""
        return bool(self._unpublished())

    def partitions(self) -> set[str | None]:
        """Return the table's partition values, including those of partitions that are now empty."""
        self._resume()
        return set(_list_partition_folders(self._root))

    def partitions_of(self, *dfs: DataFrame) -> set[str | None]:
        """Return the distinct partition values across the given DataFrames."""
        values_df = union_all(
            df.select(self.partitioning.value().alias("name")) for df in dfs
        )
        return {value for (value,) in values_df.distinct().collect()}

    def size_bytes(self) -> int:
        """Return the table's size on disk in bytes."""
        return self._root.size_bytes()

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions."""
        schema, partitioning = self._declared()
        paths = [self.path]
        if partitions is not None:
            partition_dirs = _list_partition_folders(self._root)
            paths = [
                f"{self.path}/{dir_name}"
                for value, dir_name in partition_dirs.items()
                if value in partitions
            ]
        if not paths:
            return self._no_rows(schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if partitioning and self._root.has(f"{partitioning.column}={_EMPTY_PARTITION}"):
            df = df.replace(_EMPTY_PARTITION, "", partitioning.column)
        return df.select(*schema.names)

    def row_count(self) -> Column:
        """Return the row count as a scalar subquery that only needs the Parquet footers."""
        return self.read().selectExpr("count(*)").scalar()

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table's data and schema. Disable ``rebalance`` if ``df`` is already clustered by partition."""
        if self.exists():
            self._replace(None, self._filed(df, rebalance), df.schema)
        else:
            self._refuse_other_content()
            self._store(self._filed(df, rebalance), self.path, "overwrite")
            self._root.write_text(_DECLARATION, self._declaration(df.schema))

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data files. New columns evolve the schema; type changes are rejected."""
        if self.exists():
            metadata_json = self._declaration(self._widened(df.schema))
        else:
            self._refuse_other_content()
            metadata_json = self._declaration(df.schema)
        if (
            not self._root.has(_DECLARATION)
            or self._root.read_text(_DECLARATION) != metadata_json
        ):
            self._root.write_text(_DECLARATION, metadata_json)
        self._store(self._filed(df), self.path, "append")

    def replace_partitions(
        self, partitions: Collection[str | None], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``. Rows that belong to other partitions are appended to those."""
        if self.partitioning is None:
            raise ValueError(f"{self.path} has no partitions to replace.")
        if self.exists():
            self._replace(set(partitions), self._filed(df), self._widened(df.schema))
        else:
            self.overwrite(df)

    def rearrange(
        self, layout_fn: Callable[[DataFrame, Partitioning | None], DataFrame]
    ) -> None:
        """Rewrite the table with the file layout produced by ``layout_fn``, preserving its rows and partitioning."""
        _, self.partitioning = self._declared()
        self.overwrite(layout_fn(self.read(), self.partitioning), rebalance=False)

    def _refuse_other_content(self) -> None:
        """Check that a new table's directory is empty or contains only leftovers from an interrupted first write."""
        entries = self._root.entries()
        output_prefixes = (
            "_temporary",
            "part-",
            *(f"{column}=" for column in self._partition_columns()),
        )
        if entries and not (
            "_temporary" in entries
            and all(entry.startswith(output_prefixes) for entry in entries)
        ):
            raise FileExistsError(f"{self.path} holds files, but is no table.")

    def _declaration(self, schema: StructType) -> str:
        return json.dumps(
            {
                "schema": schema.toNullable().jsonValue(),
                "partitioning": self.partitioning,
            }
        )

    def _declared(self) -> tuple[StructType, Partitioning | None]:
        """Load the schema and partitioning from the metadata file, or infer them from the data files and directories."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        if self._root.has(_DECLARATION) and (
            metadata_json := self._root.read_text(_DECLARATION)
        ):
            metadata = json.loads(metadata_json)
            return StructType.fromJson(metadata["schema"]), metadata[
                "partitioning"
            ] and Partitioning(*metadata["partitioning"])
        df, partition_columns = read_with_partition_columns(self.spark, self.path)
        if len(partition_columns) > 1:
            raise ValueError(f"{self.path} has more than one level of partitions.")
        if not partition_columns or partition_columns != self._partition_columns():
            return df.schema, (
                Partitioning(*partition_columns) if partition_columns else None
            )
        return (
            df.drop(*partition_columns) if self.partitioning.expression else df
        ).schema, self.partitioning

    def _widened(self, incoming_schema: StructType) -> StructType:
        schema, partitioning = self._declared()
        if partitioning != self.partitioning:
            raise ValueError(
                f"{self.path} is partitioned by {partitioning}, not by {self.partitioning}."
            )
        return merge_schemas(schema, incoming_schema)

    def _no_rows(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(1)
            .select(
                *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
            .limit(0)
        )

    def _filed(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Add the partition column. Rebalancing yields one file per small partition and splits large ones across tasks."""
        if self.partitioning is None:
            return df
        output_df = df.withColumn(self.partitioning.column, self.partitioning.value())
        return (
            output_df.hint("rebalance", self.partitioning.column)
            if rebalance
            else output_df
        )

    def _partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    def _store(self, output_df: DataFrame, path: str, mode: str) -> None:
        # With Hadoop's default attempt ID, this write would also commit task output left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbits(30) + 1
        }
        output_df.write.options(
            partitionOverwriteMode="static", **attempt_options
        ).parquet(path, mode, self._partition_columns())

    def _replace(
        self,
        partitions: set[str | None] | None,
        output_df: DataFrame,
        schema: StructType,
    ) -> None:
        """Stage and publish data to overwrite ``partitions``, or the whole table if ``partitions`` is None."""
        temp_dir = TempFolder(self.spark, "stage", within=self._stages.uri)
        staging_dir = Folder(self.spark, temp_dir.path)
        emptied = None
        try:
            self._store(output_df, temp_dir.path, "error")
            if partitions is not None:
                existing = _list_partition_folders(self._root)
                staged = _list_partition_folders(staging_dir)
                emptied = [
                    dir_name
                    for value, dir_name in existing.items()
                    if value in partitions and value not in staged
                ]
                if (
                    appended_partitions := (existing.keys() & staged.keys())
                    - partitions
                ):
                    self._store(
                        self._filed(self.read(appended_partitions), rebalance=False),
                        temp_dir.path,
                        "append",
                    )
        except BaseException:
            temp_dir.remove()
            raise
        manifest = {
            "columns": output_df.schema.jsonValue(),
            "partition_by": self._partition_columns(),
            "emptied": emptied,
            "declaration": self._declaration(schema),
        }
        staging_dir.write_text(_READY, json.dumps(manifest))
        self._publish(staging_dir, **manifest)
        temp_dir.remove()

    def _publish(
        self,
        staging_dir: Folder,
        columns: dict,
        partition_by: list[str],
        emptied: list[str] | None,
        declaration: str,
    ) -> None:
        """Publish staged data. Dynamic overwrite skips partitions with no new rows, so ``emptied`` lists those to truncate."""
        staged_df = self.spark.read.schema(StructType.fromJson(columns)).parquet(
            staging_dir.uri
        )
        writer = staged_df.write.option(
            "partitionOverwriteMode", "static" if emptied is None else "dynamic"
        )
        writer.parquet(self.path, "overwrite", partition_by)
        for dir_name in emptied or ():
            self._no_rows(staged_df.drop(*partition_by).schema).write.parquet(
                f"{self.path}/{dir_name}", "overwrite"
            )
        self._root.write_text(_DECLARATION, declaration)
        staging_dir.write_text(_PUBLISHED, "")

    def _unpublished(self) -> list[Folder]:
        staging_dirs = (
            Folder(self.spark, f"{self._stages.uri}/{name}")
            for name in self._stages.entries()
        )
        ready_dirs = (
            staging_dir
            for staging_dir in staging_dirs
            if staging_dir.has(_READY) and staging_dir.read_text(_READY)
        )
        return [
            staging_dir for staging_dir in ready_dirs if not staging_dir.has(_PUBLISHED)
        ]

    def _resume(self) -> None:
        for staging_dir in self._unpublished():
            self._publish(staging_dir, **json.loads(staging_dir.read_text(_READY)))
            log.warning(
                "Finished a stopped write to %s. Its stage %s can be removed.",
                self.path,
                staging_dir.uri,
            )
