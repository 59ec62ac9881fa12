"""Daily job that loads bronze into silver, builds the gold shipment star schema, and runs data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from parcelhouse.functions.dates import month_sql, format_month, timestamp_literal
from parcelhouse.functions.money import MONEY_TOTAL
from parcelhouse.models.gold import (
    ALL_CHECKS,
    DIMENSION_KEYS,
    FACTS,
    STAR_TABLES,
    FactModel,
    find_all_failures,
    build_dimensions,
)
from parcelhouse.models.silver import (
    SILVER_MODELS,
    SilverModel,
    read_bronze,
    read_clean,
)
from parcelhouse.models.tariff import STANDARD_TARIFF, Tariff, price_shipments
from parcelhouse.operators.cleaning import standardize
from parcelhouse.operators.incremental import DEFAULT_START_DATE, get_lookback_start
from parcelhouse.operators.joins import split_by_bloom_filter
from parcelhouse.operators.merge import upsert
from parcelhouse.operators.quality import Check, summarize_checks
from parcelhouse.operators.schemas import union_all
from parcelhouse.session import materialize, run_concurrently
from parcelhouse.sources.feeds import read_feed
from parcelhouse.sources.seeds import create_inline_table
from parcelhouse.sources.tables import Partitioning, StoredTable
from parcelhouse.sources.upserts import KeyedTable

log = logging.getLogger(__name__)

MONTHLY_PARTITIONING = Partitioning("partition_ym")


def write_priced_shipments(
    shipments: DataFrame, path: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Overwrite the table at ``path`` with priced shipments, partitioned by month, and return the written data."""
    table = StoredTable(shipments.sparkSession, path, MONTHLY_PARTITIONING)
    table.overwrite(price_shipments(shipments, tariff))
    return table.read()


class SilverLayer:
    """The silver tables stored under one folder. The two fact tables are partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, model: SilverModel) -> StoredTable:
        """Return the stored table for ``model``."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{model.name}",
            MONTHLY_PARTITIONING if model.is_fact else None,
        )

    def read(self) -> dict[str, DataFrame]:
        """Read all five silver tables, keyed by name."""
        return {model.name: self.table(model).read() for model in SILVER_MODELS}

    def load_table(
        self, bronze_path: str, model: SilverModel, arrived_by: datetime | None = None
    ) -> DataFrame:
        """Rebuild one table from bronze and return the written data."""
        table = self.table(model)
        table.overwrite(
            read_clean(
                self.spark,
                bronze_path,
                model,
                arrived_by=arrived_by,
                by_key=not model.is_fact,
            )
        )
        return table.read()

    def load(
        self, bronze_path: str, arrived_by: datetime | None = None
    ) -> dict[str, DataFrame]:
        """Rebuild all five tables concurrently and return the written data, keyed by table name."""
        loaders = [
            partial(self.load_table, bronze_path, model, arrived_by)
            for model in SILVER_MODELS
        ]
        return dict(
            zip(
                [model.name for model in SILVER_MODELS],
                run_concurrently(self.spark, loaders),
            )
        )


def run_bronze_to_silver(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> DataFrame:
    """Rebuild silver and return per-table counts of rows read, rejected, superseded and written."""
    silver_tables = SilverLayer(spark, silver_path).load(bronze_path)
    placeholder_rows = [(model.name, None) for model in SILVER_MODELS]
    row_statuses = [
        create_inline_table(spark, placeholder_rows, "table_name string, fate string")
    ]
    for model in SILVER_MODELS:
        name_expr = f"'{model.name}' AS table_name"
        raw = read_bronze(spark, bronze_path, model)
        row_statuses.append(
            raw.selectExpr(
                name_expr,
                f"IF({model.rules.acceptable}, 'accepted', 'rejected') AS fate",
            )
        )
        row_statuses.append(
            silver_tables[model.name].selectExpr(name_expr, "'written' AS fate")
        )
    return (
        union_all(row_statuses)
        .groupBy("table_name")
        .agg(
            expr("count_if(fate <> 'written') AS rows_read"),
            expr("count_if(fate = 'rejected') AS rows_rejected"),
            expr(
                "count_if(fate = 'accepted') - count_if(fate = 'written') AS rows_superseded"
            ),
            expr("count_if(fate = 'written') AS rows_written"),
        )
    )


class FactTable(KeyedTable):
    """A gold fact table, partitioned by month so that a daily load rewrites only recent partitions."""

    def __init__(self, spark: SparkSession, path: str, model: FactModel):
        super().__init__(
            spark,
            path,
            "shipment_id",
            Partitioning("month", month_sql(model.date_column)),
        )
        self.model = model

    def load(self, silver_df: DataFrame, full_refresh: bool = False) -> None:
        """Upsert the stored silver rows in the lookback window, or load all rows on the first run or a full refresh.

        Silver is also partitioned by month, so a full load needs no shuffle.
        """
        if full_refresh or not self.exists():
            self.overwrite(self.model.rows(silver_df), rebalance=False)
        else:
            self.merge(self.model.rows(self._within_lookback(silver_df)))

    def load_raw(self, bronze_df: DataFrame, full_refresh: bool = False) -> None:
        """Load directly from bronze, with the same incremental logic as ``load``.

        A shipment's latest event is in the lookback window if and only if any of its events is. The filter can
        therefore be applied before cleaning, so older rows are neither read nor shuffled.
        """
        if full_refresh or not self.exists():
            self.overwrite(self.model.rows_from_raw(bronze_df))
        else:
            self.merge(self.model.rows_from_raw(self._within_lookback(bronze_df)))

    def backfill(
        self, bronze_df: DataFrame, first_month: str, last_month: str
    ) -> DataFrame:
        """Reload and return shipments whose stored row or latest bronze row is in the inclusive ``yyyy-MM`` range.

        Picks up data missed by the lookback window. Skips cleaning other shipments and rewriting unaffected months.
        """
        months = [
            name for name in self.partitions() if first_month <= name <= last_month
        ]
        stored_ids = self.read(months).select("shipment_id")
        events = standardize(bronze_df, self.model.silver.rules)
        events_in_range = events.filter(
            format_month(self.model.silver.rules.event_time).between(
                first_month, last_month
            )
        )
        candidate_events, _ = split_by_bloom_filter(
            events,
            stored_ids.union(events_in_range.select("shipment_id")),
            "shipment_id",
        )
        candidates = self.model.rows_from_raw(candidate_events).join(
            stored_ids.withColumn("is_held", lit(True)), "shipment_id", "left"
        )
        needs_reload = col("is_held") | format_month(self.model.date_column).between(
            first_month, last_month
        )
        reloaded = materialize(
            candidates.filter(needs_reload).drop("is_held"), "backfill"
        )
        self.rewrite(reloaded, upsert)
        return reloaded

    def _within_lookback(self, events: DataFrame) -> DataFrame:
        months_desc = sorted(self.partitions(), reverse=True)
        start_dates = (
            get_lookback_start(self.read([month]), self.model.date_column)
            for month in months_desc
        )
        lookback_start = datetime.combine(
            next(
                (day for day in start_dates if day != DEFAULT_START_DATE),
                DEFAULT_START_DATE,
            ),
            time.min,
        )
        return events.filter(
            events[self.model.silver.rules.event_time]
            >= timestamp_literal(lookback_start)
        )


class GoldLayer:
    """The gold star schema stored under one folder, with the rows that failed its latest data quality checks."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.failures = self.table("test_failures")

    def table(self, name: str) -> StoredTable:
        """Return a full-refresh table, such as a dimension, by name."""
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def fact(self, model: FactModel) -> FactTable:
        """Return the fact table for ``model``."""
        return FactTable(self.spark, f"{self.folder}/{model.name}", model)

    def read(self) -> dict[str, DataFrame]:
        """Read all six star schema tables, keyed by name."""
        return {name: self.table(name).read() for name in STAR_TABLES}

    def load(
        self,
        silver: Mapping[str, DataFrame],
        sla: DataFrame,
        full_refresh: bool = False,
        only: Collection[str] = STAR_TABLES,
    ) -> None:
        """Rebuild the four dimensions and load the two facts from stored silver. Use ``only`` to select a subset."""
        loaders = {
            name: partial(self.table(name).overwrite, df)
            for name, df in build_dimensions(silver, sla).items()
        }
        loaders |= {
            fact.name: partial(
                self.fact(fact).load, silver[fact.silver.name], full_refresh
            )
            for fact in FACTS
        }
        run_concurrently(self.spark, [loaders[name] for name in only])

    def rebuild(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the named tables concurrently with the given DataFrames, bypassing the stored silver layer."""
        facts = {fact.name: self.fact(fact) for fact in FACTS}
        writes = [
            partial(facts.get(name, self.table(name)).overwrite, df)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def record_tests(self, checks: Sequence[Check], failures: DataFrame) -> DataFrame:
        """Overwrite ``test_failures`` with the failing rows and return the result of every check."""
        self.failures.overwrite(failures)
        checks_df = create_inline_table(
            self.spark,
            checks,
            "table_name string, column_name string, test_name string",
        )
        return summarize_checks(checks_df, self.failures.read())

    def test(self) -> list[Row]:
        """Run all data quality checks on the gold tables, then log and return the results."""
        results = sorted(
            self.record_tests(ALL_CHECKS, find_all_failures(self.read())).collect()
        )
        for result in results:
            log.log(
                logging.INFO if result.passed else logging.WARNING,
                "%s.%s %s: %d failures",
                *result[:4],
            )
        return results

    def summary(self) -> DataFrame:
        """Return each table's ``row_count``, plus ``amount_total`` and ``last_date`` for fact tables."""
        measures = dict.fromkeys(DIMENSION_KEYS, ("NULL", "NULL"))
        measures |= {
            fact.name: (f"sum({fact.amount_column})", f"max({fact.date_column})")
            for fact in FACTS
        }
        tables = self.read()
        return union_all(
            tables[name].selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"CAST({amount} AS {MONEY_TOTAL}) AS amount_total",
                f"CAST({last_date} AS DATE) AS last_date",
            )
            for name, (amount, last_date) in measures.items()
        )


def run_daily_mart(
    spark: SparkSession,
    source: str,
    destination: str,
    run_time: datetime | None = None,
    full_refresh: bool = False,
    sla: DataFrame | None = None,
) -> list[Row]:
    """Rebuild ``<destination>/silver``, load ``<destination>/gold``, and return the data quality check results.

    Loads the facts that arrived by ``run_time``, or all facts if it is omitted. Every step is idempotent, so the
    job is safe to rerun after a failure or a source correction. ``sla`` defaults to the source's ``service_sla``
    feed. Failed checks are reported but do not roll back the load.
    """
    sla = read_feed(spark, source, "service_sla") if sla is None else sla
    silver = SilverLayer(spark, f"{destination}/silver").load(source, run_time)
    gold = GoldLayer(spark, f"{destination}/gold")
    gold.load(silver, sla, full_refresh)
    return gold.test()
