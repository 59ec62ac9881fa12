from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelhouse.jobs.maintenance import cluster, compact, compact_table
from parcelhouse.sources.tables import Partitioning, StoredTable
from tests.support import assert_rows


def size_on_disk(folder: str) -> tuple[int, int]:
    sizes = [file.stat().st_size for file in Path(folder).rglob("*.parquet")]
    return len(sizes), sum(sizes)


@pytest.fixture
def small_files(spark, folder):
    spark.range(0, 1200, 1, 12).write.parquet(f"{folder}/small")
    return f"{folder}/small"


@pytest.mark.parametrize(("share_per_file", "files"), [(2.0, 1), (0.4, 3), (0.001, 12)])
def test_compaction_targets_file_size_without_increasing_file_count(
    spark, small_files, folder, share_per_file, files
):
    target_bytes = int(size_on_disk(small_files)[1] * share_per_file)
    result = compact(spark, small_files, f"{folder}/large", target_bytes)
    assert (result.before, result.after) == (
        size_on_disk(small_files),
        size_on_disk(f"{folder}/large"),
    )
    assert result.after.file_count == files
    assert_rows(result.rows, zip(range(1200)))


def test_compaction_merges_schemas_across_files(spark, small_files, folder):
    spark.range(1).selectExpr("id", "'late' AS note").write.mode("append").parquet(
        small_files
    )
    assert_rows(
        compact(spark, small_files, f"{folder}/large").rows.filter("note IS NOT NULL"),
        [(0, "late")],
    )


def test_compaction_rebalances_skewed_files_to_near_target_size(spark, folder):
    for num_rows, num_files in ((60_000, 1), (2_000, 40)):
        spark.range(0, num_rows, 1, num_files).selectExpr(
            "md5(string(id))"
        ).write.parquet(f"{folder}/uneven", "append")
    target = size_on_disk(f"{folder}/uneven")[1] // 4
    compact(spark, f"{folder}/uneven", f"{folder}/even", target)
    assert all(
        target / 2 < file.stat().st_size < 2 * target
        for file in Path(folder).glob("even/*.parquet")
    )


@pytest.mark.parametrize(
    "rewrite", [compact, partial(cluster, columns=["id"], files=2)]
)
def test_rewrite_preserves_partition_directories_and_string_values(
    spark, table, folder, rewrite
):
    rows = [(1, "007"), (2, "7"), (3, "007"), (4, None)]
    table("id int, code string", *rows).write.partitionBy("code").parquet(
        f"{folder}/before"
    )
    rewrite(spark, f"{folder}/before", f"{folder}/after")
    assert {"code=007", "code=7"} < {
        entry.name for entry in Path(folder, "after").iterdir()
    }
    assert_rows(
        spark.read.schema("id int, code string").parquet(f"{folder}/after"), rows
    )


def test_compact_table_preserves_externally_written_partitions(spark, table, folder):
    table("id int, code string", (1, "007"), (2, "7"), (3, "007")).write.partitionBy(
        "code"
    ).parquet(folder)
    compact_table(StoredTable(spark, folder), ["id"])
    assert sorted(file.parent.name for file in Path(folder).rglob("*.parquet")) == [
        "code=007",
        "code=7",
    ]


def test_rejects_overlapping_input_and_output_paths(spark, small_files):
    with pytest.raises(ValueError, match="overlaps"):
        compact(spark, small_files, small_files)
    with pytest.raises(ValueError, match="overlaps"):
        cluster(spark, small_files, f"{small_files}/sorted", ["id"], 2)


@pytest.mark.parametrize(
    ("partitioning", "files"), [(None, 1), (Partitioning("parity", "id % 2"), 2)]
)
def test_compact_table_sorts_rows_and_allows_later_appends(
    spark, folder, partitioning, files
):
    stored_table = StoredTable(spark, folder, partitioning)
    for batch_id in range(3):
        stored_table.append(spark.range(29 - batch_id, -1, -3))
    compact_table(StoredTable(spark, folder), ["id"])

    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in stored_table.read().inputFiles()
    ]
    assert sorted(ids_per_file) == [
        list(range(first_id, 30, files)) for first_id in range(files)
    ]
    stored_table.append(spark.range(30, 31))
    assert_rows(stored_table.read(), zip(range(31)))
