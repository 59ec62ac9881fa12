from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from parcelhouse.operators import layout
from parcelhouse.operators.expansion import COPIES_PER_CHUNK, assign_ids, expand_rows
from tests.support import assert_rows, collect_sorted


def partition_ranges(df, column):
    """Return ``(min, max, row count)`` for ``column`` in each non-empty partition, ordered by partition ID."""
    with_partition_id_df = df.withColumn("partition", spark_partition_id())
    return [
        row[1:]
        for row in collect_sorted(
            with_partition_id_df.groupBy("partition").agg(
                F.min(column), F.max(column), F.count("*")
            )
        )
    ]


def test_quantiles_are_exact_over_all_rows(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN '3' ELSE string(id) END AS code"
    )
    values = [code for (code,) in collect_sorted(df.dropna())]
    assert layout.quantiles_of(df, "code", 64).first()[0] == [
        values[n * len(values) // 64] for n in range(64)
    ]


def test_histogram_includes_empty_partitions(spark):
    assert_rows(
        layout.partition_histogram(spark.range(0, 6, 1, 3).filter("id < 3"), 3),
        [(0, 2), (1, 1), (2, 0)],
    )


def test_range_clustering_splits_hot_key_across_adjacent_partitions(spark):
    df = spark.range(0, 8000, 1, 4).selectExpr("id", "IF(id % 2 = 0, 4000, id) AS key")
    ranges = partition_ranges(layout.cluster_by_range(df, ["key"], 8), "key")
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert max(count for _, _, count in ranges) < 2000


def test_z_order_clusters_every_column_and_preserves_rows(spark):
    grid_df = spark.range(64 * 64).selectExpr(
        "nullif(id % 64, 0) AS x", "lpad(string(id DIV 64), 2, '0') AS y"
    )
    clustered_df = layout.cluster_by_z_order(grid_df, ["x", "y"], 16)
    assert_rows(clustered_df, collect_sorted(grid_df))
    for column in grid_df.columns:
        spans = [
            int(high) - int(low)
            for low, high, _ in partition_ranges(clustered_df, column)
        ]
        assert sum(spans) / len(spans) < 0.6 * 64


def test_expanded_rows_are_numbered_across_chunks_and_get_unique_ids(table):
    num_copies = 2 * COPIES_PER_CHUNK + 1
    counts_df = table(
        "id string, count bigint",
        ("many", num_copies),
        ("one", 1),
        ("zero", 0),
        ("less", -2),
        ("null", None),
    )
    expanded_rows = assign_ids(
        expand_rows(counts_df, "id", "count", "number"),
        ["id", "number"],
        "label",
        "L",
        16,
    ).collect()
    assert sorted((row.id, row.number) for row in expanded_rows) == [
        *(("many", n + 1) for n in range(num_copies)),
        ("one", 1),
    ]
    assert len({row.label for row in expanded_rows}) == num_copies + 1
