"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, lit

from parcelhouse.functions.columns import ColumnNames, names
from parcelhouse.functions.dates import MICROS_PER_HOUR, elapsed_micros
from parcelhouse.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    anti_join_without_pushdown,
)
from parcelhouse.operators.schemas import union_all, union_labelled

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIP = "relationship"

Rules = Mapping[str, str]
"""Maps each rule name to a SQL condition that is true for rows violating the rule."""


class Check(NamedTuple):
    """A data quality test on a single table column."""

    table_name: str
    column_name: str
    test_name: str


def find_duplicate_keys(
    df: DataFrame, key: ColumnNames, *aggregates: Column
) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and any additional ``aggregates``."""
    non_null_df = df.dropna(subset=names(key))
    return (
        non_null_df.groupBy(*names(key))
        .agg(expr("count(*) AS row_count"), *aggregates)
        .filter("row_count > 1")
    )


def find_orphan_keys(
    fact_df: DataFrame, dimension_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return non-null foreign keys missing from their dimension, as ``column_name``, ``missing_id`` and ``fact_rows``.

    ``dimension_ids`` maps each foreign key column to a single-column DataFrame of valid ids. The fact table is
    scanned once and aggregated by id first, so hot keys do not skew the join.
    """
    foreign_keys_df = fact_df.unpivot(
        [], list(dimension_ids), "column_name", "missing_id"
    ).filter("missing_id IS NOT NULL")
    counts_df = foreign_keys_df.groupBy("column_name", "missing_id").agg(
        expr("count(*) AS fact_rows")
    )
    return anti_join_without_pushdown(
        counts_df,
        _union_dimension_ids(dimension_ids).distinct().hint("merge"),
        ["column_name", "missing_id"],
    )


def _union_dimension_ids(dimension_ids: Mapping[str, DataFrame]) -> DataFrame:
    return union_labelled(
        {column: ids_df.toDF("missing_id") for column, ids_df in dimension_ids.items()},
        "column_name",
    )


def find_row_failures(
    df: DataFrame,
    table_name: str,
    key: str,
    conditions: Mapping[Check, str],
    dimension_ids: Mapping[str, DataFrame],
) -> DataFrame:
    """Return row-level failures for the SQL ``conditions`` and the foreign keys in ``dimension_ids``.

    Each ``violation`` holds the row's ``key`` and, for relationship checks, the ``missing_id``. Rows are prefiltered
    with a Bloom filter of orphan keys, so few valid rows are shuffled when a dimension is too large to broadcast.
    """
    check_exprs = [
        *(
            f"{condition}, '{check.column_name}', '{check.test_name}', NULL"
            for check, condition in conditions.items()
        ),
        *(
            f"`{column}` IS NOT NULL, '{column}', '{RELATIONSHIP}', `{column}`"
            for column in dimension_ids
        ),
    ]
    stack_expr = f"stack({len(check_exprs)}, {', '.join(check_exprs)}) AS (is_suspect, column_name, test_name, missing_id)"
    join_keys = ["column_name", "missing_id"]
    # Condition failures have no missing id, so add (column name, null) keys to let them pass the Bloom filter.
    checked_columns = lit([check.column_name for check in conditions]).cast(
        "array<string>"
    )
    condition_keys_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(checked_columns), lit(None)
    )
    failure_keys_df = (
        find_orphan_keys(df, dimension_ids).select(*join_keys).union(condition_keys_df)
    )
    candidates_df, _ = split_by_bloom_filter(
        df.selectExpr(key, stack_expr).filter("is_suspect"), failure_keys_df, join_keys
    )
    failures_df = lookup_join(
        candidates_df, _union_dimension_ids(dimension_ids), join_keys, "left_anti"
    )
    violation_expr = f"to_json(struct({key}, missing_id)) AS violation"
    return failures_df.selectExpr(
        f"'{table_name}' AS table_name", "column_name", "test_name", violation_expr
    )


def id_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count``, ``null_ids`` and ``distinct_ids`` for each column ending in ``_id``."""

    def unpivot_ids(df: DataFrame) -> DataFrame:
        id_columns = [name for name in df.columns if name.endswith("_id")]
        ids_df = df.select(*[df[name].cast("string") for name in id_columns]).unpivot(
            [], id_columns, "column_name", "id"
        )
        # Zero-weight placeholder rows keep the columns of an empty table in the result.
        placeholders_df = df.sparkSession.range(0, 1, 1, 1).select(
            explode(lit(id_columns)), lit(None), lit(0)
        )
        return ids_df.withColumn("weight", lit(1)).union(placeholders_df)

    all_ids_df = union_labelled(
        {name: unpivot_ids(df) for name, df in tables.items()}, "table_name"
    )
    id_counts_df = all_ids_df.groupBy("table_name", "column_name", "id").agg(
        expr("sum(weight) AS id_rows")
    )
    return id_counts_df.groupBy("table_name", "column_name").agg(
        expr("sum(id_rows) AS row_count"),
        expr("sum(IF(id IS NULL, id_rows, 0)) AS null_ids"),
        expr("count(id) AS distinct_ids"),
    )


def as_failures(violations_df: DataFrame, check: Check) -> DataFrame:
    """Convert violating rows to the common failure schema: the check's fields plus the row as JSON in ``violation``."""
    labels = [lit(value).alias(name) for name, value in check._asdict().items()]
    return violations_df.select(*labels, expr("to_json(struct(*)) AS violation"))


def _find_null_failures(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Run all of a table's not-null checks in a single scan."""
    null_columns = ", ".join(
        f"IF(`{column}` IS NULL, '{column}', NULL)" for column in columns
    )
    null_rows_df = df.filter(" OR ".join(f"`{column}` IS NULL" for column in columns))
    return null_rows_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"explode(array_compact(array({null_columns}))) AS column_name",
        f"'{NOT_NULL}' AS test_name",
        "to_json(struct(*)) AS violation",
    )


def find_column_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run not-null and uniqueness checks. Each failure is a row with a null or a duplicated value."""
    failure_dfs = []
    not_null_columns: dict[str, list[str]] = {}
    for check in checks:
        if check.test_name == NOT_NULL:
            not_null_columns.setdefault(check.table_name, []).append(check.column_name)
        elif check.test_name == UNIQUE:
            failure_dfs.append(
                as_failures(
                    find_duplicate_keys(tables[check.table_name], check.column_name),
                    check,
                )
            )
        else:
            raise ValueError(f"There is no column test called {check.test_name}.")
    failure_dfs += [
        _find_null_failures(tables[table_name], table_name, columns)
        for table_name, columns in not_null_columns.items()
    ]
    return union_all(failure_dfs)


def summarize_checks(checks_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    """Return the ``failures`` count and ``passed`` flag for every declared check."""
    grouped = checks_df.unionByName(failures_df, allowMissingColumns=True).groupBy(
        *Check._fields
    )
    return grouped.agg(
        expr("count(violation) AS failures"), expr("count(violation) = 0 AS passed")
    )


def _build_valid_predicate(rules: Rules) -> str:
    return (
        " AND ".join(f"({condition}) IS NOT TRUE" for condition in rules.values())
        or "true"
    )


def _rule_counts(rules: Rules) -> list[Column]:
    return [
        expr("count(*) AS total_rows"),
        *(
            expr(f"count_if({condition}) AS `{name}`")
            for name, condition in rules.items()
        ),
        expr(f"count_if({_build_valid_predicate(rules)}) AS clean_records"),
    ]


def compute_audit_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row with ``total_rows``, per-rule violation counts and ``clean_records``, using a single scan."""
    return df.agg(*_rule_counts(rules))


def filter_valid_rows(
    df: DataFrame, rules: Rules, observation: Observation | None = None
) -> DataFrame:
    """Return the rows that violate no rule. ``observation`` collects the ``compute_audit_counts`` metrics when an action runs.

    Spark counts retried tasks exactly once only in a job's final stage, so for exact counts
    write the result without an intervening shuffle.
    """
    observed_df = (
        df if observation is None else df.observe(observation, *_rule_counts(rules))
    )
    return observed_df.filter(_build_valid_predicate(rules))


def compute_freshness(
    df: DataFrame, event_time: str, arrival_time: str, late_after_hours: int
) -> DataFrame:
    """Return one row with a feed's row count, event time range, latest arrival time and late row count."""
    return df.agg(
        expr("count(*) AS row_count"),
        F.min(event_time).alias("first_event"),
        F.max(event_time).alias("last_event"),
        F.max(arrival_time).alias("last_arrival"),
        count_if(
            elapsed_micros(event_time, arrival_time)
            > late_after_hours * MICROS_PER_HOUR
        ).alias("late_rows"),
    )


def compute_arrival_delays(
    df: DataFrame, event_time: str, arrival_time: str, by: str
) -> DataFrame:
    """Compute the row count and cumulative share of rows per ``days_late`` within each ``by`` group."""
    days_late = expr(
        f"greatest(datediff({arrival_time}, {event_time}), 0) AS days_late"
    )
    delay_counts_df = (
        df.dropna(subset=[event_time])
        .groupBy(by, days_late)
        .agg(expr("count(*) AS row_count"))
    )
    running_total = f"sum(row_count) OVER (PARTITION BY {by} ORDER BY days_late)"
    return delay_counts_df.withColumn(
        "share_arrived",
        expr(f"{running_total} / sum(row_count) OVER (PARTITION BY {by})"),
    )
