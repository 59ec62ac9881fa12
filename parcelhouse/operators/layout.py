"""Data layout: clustering rows across partitions and files, and profiling their distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from parcelhouse.functions.keys import deterministic_salt
from parcelhouse.session import materialize, run_concurrently


def partition_histogram(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Return the ``row_count`` for each ``partition_no``, including empty partitions."""
    all_partitions = rows.sparkSession.range(0, num_partitions, 1, 1).selectExpr(
        "CAST(id AS INT)", "0L"
    )
    counts = rows.selectExpr(
        "spark_partition_id() AS partition_no", "1L AS tally"
    ).union(all_partitions)
    return counts.groupBy("partition_no").agg(expr("sum(tally) AS row_count"))


def profile_files(scan_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a file scan's ``row_count``, ``file_count`` and ``total_bytes``, overall or ``by`` partition columns."""
    per_file = scan_df.groupBy(
        *by, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return per_file.groupBy(*by).agg(
        expr("coalesce(sum(count), 0) AS row_count"),
        expr("count(*) AS file_count"),
        expr("coalesce(sum(file_size), 0) AS total_bytes"),
    )


def cluster_by_range(
    rows: DataFrame, order: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Range partition and sort rows by ``order`` into balanced partitions that overlap only at their boundaries.

    A salt hashed from the row and its input partition breaks ties, so a skewed value spans adjacent partitions.
    """
    salted_df = rows.withColumn("_spread", deterministic_salt(rows))
    return (
        salted_df.repartitionByRange(num_partitions, *order, "_spread")
        .drop("_spread")
        .sortWithinPartitions(*order)
    )


def cluster_by_z_order(
    rows: DataFrame,
    columns: Sequence[str],
    num_partitions: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Cluster rows along a Z-order curve, so each partition covers a narrow range of each of the ``columns``.

    Each value is mapped to its quantile rank, which works for any orderable type and any distribution, and the
    rank bits are interleaved into a Z-value. Rows are sorted by the ``within`` columns, then by Z-value.
    """
    bits_per_column = min(
        math.ceil(math.log2(num_partitions) / len(columns)) + 3, 62 // len(columns)
    )
    rank_columns = [f"_rank{index}" for index in range(len(columns))]
    quantile_jobs = [
        partial(quantiles_of, rows, column, 1 << bits_per_column) for column in columns
    ]
    quantiles = {
        name: result.scalar()
        for name, result in zip(
            columns, run_concurrently(rows.sparkSession, quantile_jobs)
        )
    }
    ranked = rows.withColumns(dict.fromkeys(rank_columns, lit(0)))
    # Binary search, one bit per step, for the last quantile <= the value. Nulls get rank 0.
    for step in (1 << bit for bit in reversed(range(bits_per_column))):
        for rank_column, column in zip(rank_columns, columns):
            candidate_rank = expr(f"{rank_column} + {step}")
            at_or_above_quantile = rows[column] >= get(
                quantiles[column], candidate_rank
            )
            ranked = ranked.withColumn(
                rank_column,
                when(at_or_above_quantile, candidate_rank).otherwise(col(rank_column)),
            )
    z_value_sql = " | ".join(
        f"shiftleft(CAST(getbit({rank_column}, {bit}) AS BIGINT), {bit * len(rank_columns) + offset})"
        for bit in range(bits_per_column)
        for offset, rank_column in enumerate(reversed(rank_columns))
    )
    with_z_value = ranked.withColumn("_z", expr(z_value_sql)).drop(*rank_columns)
    return cluster_by_range(with_z_value, [*within, "_z"], num_partitions).drop("_z")


def quantiles_of(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Compute a single array of ``count`` exact quantiles of a column's non-null values, starting at the minimum.

    Value counts are range partitioned. Only partition totals are collected to the driver, to compute row offsets.
    """
    value_counts = (
        rows.select(rows[column].alias("value")).dropna().groupBy("value").count()
    )
    partitioned_counts = materialize(
        value_counts.repartitionByRange("value").withColumn(
            "range", spark_partition_id()
        ),
        "quantiles",
    )
    totals = dict(partitioned_counts.groupBy("range").sum("count").collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0) + 1)
            ),
            initial=0,
        )
    )
    cumulative_count = get(lit(offsets), "range") + F.sum("count").over(
        Window.partitionBy("range").orderBy("value")
    )

    def count_quantiles_below(position: str) -> str:
        return f"(({position}) * {count} + {offsets[-1] - 1}) DIV {max(offsets[-1], 1)}"

    repeat_count_sql = f"int({count_quantiles_below('through')} - {count_quantiles_below('through - count')})"
    quantile_values = partitioned_counts.withColumn(
        "through", cumulative_count
    ).selectExpr(f"explode(array_repeat(value, {repeat_count_sql})) AS value")
    return quantile_values.agg(sort_array(collect_list("value")))
