"""Access tables by name, either in a layer (a directory with one table per subdirectory) or in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelhouse.sources.feeds import SCHEMAS, feed_path
from parcelhouse.sources.folders import Folder
from parcelhouse.sources.tables import StoredTable


def _get_readable_table(spark: SparkSession, layer_dir: str, name: str) -> StoredTable:
    table = StoredTable(spark, f"{layer_dir}/{name}")
    if table.is_being_published():
        raise RuntimeError(
            f"{table.path} is being rewritten. Wait for its job, or start it again if it has stopped."
        )
    return table


def list_tables(spark: SparkSession, layer_dir: str) -> list[str]:
    """List the names of the tables in a layer."""
    visible_names = [
        name
        for name in Folder(spark, layer_dir).entries()
        if not name.startswith(("_", "."))
    ]
    return [
        name
        for name in visible_names
        if _get_readable_table(spark, layer_dir, name).exists()
    ]


def scan_table(spark: SparkSession, layer_dir: str, name: str) -> DataFrame:
    """Read a table without triggering recovery writes. Raise an error if its files are being replaced."""
    return _get_readable_table(spark, layer_dir, name).read()


def register_views(spark: SparkSession, layer_dir: str) -> None:
    """Register the current state of each table in a layer as a temporary view with the same name."""
    for name in list_tables(spark, layer_dir):
        scan_table(spark, layer_dir, name).createOrReplaceTempView(f"`{name}`")


def create_database(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Create a database if it does not exist, located at ``path`` or in the default Spark warehouse."""
    location_clause = (
        ""
        if path is None
        else " LOCATION '{}'".format(path.replace("\\", "\\\\").replace("'", "\\'"))
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}",
        {"name": name},
    )


def register_feeds(
    spark: SparkSession, data_dir: str, database: str, feeds: Iterable[str]
) -> None:
    """Register feeds as external tables in ``database`` without moving their files."""
    for feed in feeds:
        schema = StructType.fromDDL(SCHEMAS[feed])
        spark.catalog.createTable(
            f"{database}.{feed}",
            Folder(spark, feed_path(data_dir, feed)).uri,
            "parquet",
            schema,
        )


def overwrite_named(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> None:
    """Overwrite a catalog table's data and schema."""
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.saveAsTable(name, "parquet", "overwrite", partition_by)
