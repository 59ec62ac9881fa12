import pytest
from pyspark.sql.functions import lit, spark_partition_id

from parcelhouse.operators import joins
from parcelhouse.operators.ranking import latest_per_key
from parcelhouse.sources.folders import write_new_folder
from tests.support import assert_rows, plan_of, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return skewed data split evenly between identical hot-key rows, null-key rows and unique-key rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END"
    return spark.range(0, 30_000, 1, 10).selectExpr(
        f"{key_expr} AS key", "IF(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def labels(table):
    return table(
        "key bigint, label string",
        (0, "hot"),
        (0, "again"),
        (29_999, "cold"),
        (None, "none"),
        (-1, "idle"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, no_broadcast, how):
    assert_rows(
        joins.salted_join(skewed, labels, "key", how),
        collect_sorted(skewed.join(labels, "key", how)),
    )


def test_salted_join_rejects_full_outer_join(skewed, labels):
    with pytest.raises(ValueError, match="full join"):
        joins.salted_join(skewed, labels, "key", "full")


@pytest.mark.parametrize("hot_rows", ["key = 0", "key IS NULL"])
def test_large_lookup_join_distributes_hot_key_across_tasks(
    skewed, labels, no_broadcast, settings, hot_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = joins.lookup_join(skewed, labels, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = [
        count
        for _, count in joined_df.filter(hot_rows).groupBy("task").count().collect()
    ]
    assert max(rows_per_task) <= sum(rows_per_task) / 2


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, labels):
    assert "_salt" not in plan_of(joins.lookup_join(skewed, labels, "key"))
    assert "_salt" in plan_of(
        joins.lookup_join(skewed, spark.range(10**9).toDF("key"), "key")
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, skewed, folder):
    lookup_df = write_new_folder(
        spark.range(2_000).selectExpr("id AS key", "repeat('x', 10000) AS label"),
        folder,
    )
    assert not joins.fits_broadcast(lookup_df) and joins.fits_broadcast(
        lookup_df.select("key")
    )
    assert "SortMergeJoin" in plan_of(joins.lookup_join(skewed, lookup_df, "key"))


def test_salts_only_hot_keys_in_proportion_to_row_count(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    assert joins.compute_salt_counts(
        spark.range(200_000).selectExpr("id % 1000 AS key"), "key"
    ).isEmpty()
    hot_key_df = spark.range(200_000).selectExpr("IF(id % 10 = 0, id + 1, 0) AS key")
    assert_rows(
        joins.compute_salt_counts(hot_key_df, "key"),
        [((0,), 180 * joins.SALTS_PER_TASK)],
    )


def test_unrepresentative_key_source_does_not_affect_join_result(
    skewed, labels, no_broadcast
):
    joined_df = joins.lookup_join(
        skewed,
        labels,
        "key",
        key_source=skewed.withColumn("key", lit(29_999).cast("long")),
    )
    assert_rows(joined_df, collect_sorted(skewed.join(labels, "key")))


def test_frequent_keys_are_counted_exactly(skewed):
    assert_rows(
        joins.find_frequent_keys(skewed, "key", 0.01),
        [(0, 10_000, 30_000), (None, 10_000, 30_000)],
    )


def test_anti_join_is_not_pushed_below_deduplication(skewed, labels, no_broadcast):
    deduplicated_df = latest_per_key(skewed, "key", "value")
    unmatched_df = joins.anti_join_without_pushdown(deduplicated_df, labels, ["key"])
    assert plan_of(unmatched_df).index("Join") < plan_of(unmatched_df).index("Window")
    assert_rows(
        unmatched_df, collect_sorted(deduplicated_df.join(labels, "key", "left_anti"))
    )


def test_anti_join_supports_self_join(spark):
    df = spark.range(4)
    assert_rows(
        joins.anti_join_without_pushdown(df, df.filter("id < 3"), ["id"]), [(3,)]
    )


def test_flag_matching_keys_does_not_fan_out_on_duplicate_lookup_keys(table, labels):
    flagged_df = joins.flag_matching_keys(
        table("key bigint", (0,), (5,), (None,)), labels, "key", "listed"
    )
    assert_rows(flagged_df, [(0, True), (5, False), (None, False)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_pruned_join_reads_only_matching_partitions(
    table, tmp_path, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    facts_df = write_new_folder(
        table("day string, amount int", ("a", 1), ("b", 2)), f"{tmp_path}/facts", "day"
    )
    calendar_df = write_new_folder(
        table("day string, free boolean", ("a", True), ("b", False)), f"{tmp_path}/days"
    )
    for file in tmp_path.glob("facts/day=b/*.parquet"):
        # Deliberately corrupt the file so any task that reads it fails.
        file.write_bytes(b"x" * file.stat().st_size)
    assert_rows(
        joins.partition_pruned_join(facts_df, calendar_df, "day", "free"),
        [("a", 1, True)],
    )
