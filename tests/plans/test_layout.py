"""Test the invariants of queries whose results depend on file and partition layout."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

from parcelhouse.plans import layout, layout_sql
from parcelhouse.sources.feeds import read_feed
from tests.support import assert_matches_sql, assert_rows, plan_of, collect_sorted


def file_ranges(rows, column):
    """Return each file's (min, max) for a column, with values wrapped in tuples so that nulls sort first."""
    values_by_file = defaultdict(list)
    for row in rows:
        values_by_file[row.file_name].append(
            () if row[column] is None else (row[column],)
        )
    return sorted((min(values), max(values)) for values in values_by_file.values())


def test_holiday_orders_uses_dynamic_partition_pruning(spark, odd_feeds):
    assert "dynamicpruningexpression(order_date" in plan_of(
        layout.holiday_orders(spark, odd_feeds)
    )


def test_histograms_account_for_every_row(spark, feeds):
    total = read_feed(spark, feeds, "bronze_revenue").count()
    histogram = layout.partition_skew_histogram(spark, feeds).collect()
    for layout_name, num_partitions in {
        "by_customer": 16,
        "even": 16,
        "merged": 4,
    }.items():
        rows = [row for row in histogram if row.layout == layout_name]
        assert sorted(row.partition_no for row in rows) == list(range(num_partitions))
        assert {
            sum(row.row_count for row in rows),
            *(row.total_rows for row in rows),
        } == {total}


def test_hash_partitioning_by_customer_is_skewed_and_round_robin_is_balanced(
    spark, medium_feeds
):
    customer_counts = Counter(
        collect_sorted(read_feed(spark, medium_feeds, "bronze_revenue"), "customer_id")
    )
    max_rows = dict(
        layout.partition_skew_histogram(spark, medium_feeds)
        .groupBy("layout")
        .max("row_count")
        .collect()
    )
    assert max_rows["by_customer"] >= max(customer_counts.values())
    assert max_rows["even"] <= 1.5 * customer_counts.total() / 16


def test_file_profile_matches_files_on_disk(spark, feeds):
    profile_df = layout.partition_file_profile(spark, feeds)
    assert_matches_sql(
        profile_df.select("delivered_month", "row_count"),
        layout_sql.DELIVERIES_PER_MONTH,
        feeds,
    )
    sizes_by_dir = defaultdict(list)
    for file in (Path(uri.removeprefix("file://")) for uri in profile_df.inputFiles()):
        sizes_by_dir[file.parent].append(file.stat().st_size)
    assert_rows(
        profile_df.select("file_count", "total_bytes"),
        [(len(sizes), sum(sizes)) for sizes in sizes_by_dir.values()],
    )


def test_file_customer_ranges_overlap_only_at_boundaries(spark, feeds):
    clustered_df = layout.cluster_by_customer(spark, feeds)
    bills_df = clustered_df.drop("file_name")
    assert_rows(
        bills_df,
        collect_sorted(read_feed(spark, feeds, "bronze_revenue"), *bills_df.columns),
    )
    ranges = file_ranges(clustered_df.collect(), "customer_id")
    assert bills_df.isEmpty() or 2 <= len(ranges) <= 8
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def test_z_order_preserves_all_rows(spark, feeds):
    bills_df = layout.cluster_multi_column(spark, feeds, files=8).drop("file_name")
    assert_rows(
        bills_df,
        collect_sorted(read_feed(spark, feeds, "bronze_revenue"), *bills_df.columns),
    )


def test_z_order_allows_skipping_half_the_files_on_each_clustering_column(
    spark, medium_feeds
):
    rows = layout.cluster_multi_column(spark, medium_feeds).collect()
    for column in ("customer_id", "dest_pos_id", "created_at"):
        ranges = file_ranges(rows, column)
        values = {(row[column],) for row in rows if row[column] is not None}
        files_scanned = sum(
            low <= value <= high for value in values for low, high in ranges
        )
        assert files_scanned / len(values) < len(ranges) / 2


def test_group_sizes_match_weights_across_id_ranges(spark, medium_feeds):
    groups = [
        group
        for _, group in collect_sorted(layout.weighted_assignment(spark, medium_feeds))
    ]
    for subset in (groups, groups[: len(groups) // 2], groups[len(groups) // 2 :]):
        for group, weight in layout.GROUP_WEIGHTS.items():
            expected = len(subset) * weight
            assert abs(subset.count(group) - expected) <= 5 * math.sqrt(
                expected * (1 - weight)
            )


def test_group_assignment_is_determined_by_id_and_seed(spark, feeds):
    assigned_df = layout.weighted_assignment(spark, feeds)
    assert_matches_sql(
        assigned_df.select("shipment_id"), layout_sql.SHIPMENT_IDS, feeds
    )
    assert collect_sorted(layout.weighted_assignment(spark, feeds)) == collect_sorted(
        assigned_df
    )
    assert assigned_df.isEmpty() or collect_sorted(
        layout.weighted_assignment(spark, feeds, seed=1)
    ) != collect_sorted(assigned_df)


def test_every_piece_has_a_unique_label(spark, feeds):
    pieces_df = layout.piece_label_ids(spark, feeds)
    assert_matches_sql(pieces_df.drop("label_id"), layout_sql.SHIPMENT_PIECES, feeds)
    labels = [row.label_id for row in pieces_df.collect()]
    assert len(set(labels)) == len(labels)
    assert all(re.fullmatch(r"SHP_\d{16}", label) for label in labels)
