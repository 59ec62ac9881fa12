"""Bronze-to-silver-to-gold pipeline for tables accessed by name through the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.models.gold import FACTS, STAR_TABLES, build_dimensions
from parcelhouse.models.silver import SILVER_MODELS, read_clean
from parcelhouse.operators.quality import id_profile
from parcelhouse.operators.schemas import union_labelled
from parcelhouse.session import run_concurrently
from parcelhouse.sources.catalog import create_database, overwrite_named
from parcelhouse.sources.feeds import catalog_source, read_feed


def _overwrite_all(
    spark: SparkSession, database: str, tables: Mapping[str, DataFrame]
) -> None:
    """Overwrite tables concurrently, partitioning by ``partition_ym`` where that column exists."""
    create_database(spark, database)
    writes = [
        partial(
            overwrite_named,
            df,
            f"{database}.{name}",
            "partition_ym" if "partition_ym" in df.columns else None,
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, writes)


def run_catalog_mart(
    spark: SparkSession, bronze_db: str, silver_db: str, gold_db: str
) -> None:
    """Rebuild the five silver tables from bronze, then the six gold tables from silver.

    ``bronze_db`` must also contain ``service_sla``. Every table is fully refreshed, so it is safe to rerun on failure.
    """
    source = catalog_source(bronze_db)
    _overwrite_all(
        spark,
        silver_db,
        {model.name: read_clean(spark, source, model) for model in SILVER_MODELS},
    )
    silver_tables = {
        model.name: spark.table(f"{silver_db}.{model.name}") for model in SILVER_MODELS
    }
    facts = {fact.name: fact.rows(silver_tables[fact.silver.name]) for fact in FACTS}
    _overwrite_all(
        spark,
        gold_db,
        build_dimensions(silver_tables, read_feed(spark, source, "service_sla"))
        | facts,
    )


def profile_id_columns(
    spark: SparkSession, bronze_db: str, silver_db: str, gold_db: str
) -> DataFrame:
    """Return row, null and distinct counts for every ID column in each layer, to help trace where IDs are lost."""
    layers = {
        "bronze": (bronze_db, [model.feed for model in SILVER_MODELS]),
        "silver": (silver_db, [model.name for model in SILVER_MODELS]),
        "gold": (gold_db, STAR_TABLES),
    }
    profiles = {
        layer: id_profile(
            {name: spark.table(f"{database}.{name}") for name in table_names}
        )
        for layer, (database, table_names) in layers.items()
    }
    return union_labelled(profiles, "layer")
