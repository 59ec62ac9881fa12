from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from parcelhouse.operators.merge import delete_where, insert_rows, upsert_if_newer
from parcelhouse.operators.schemas import SchemaConflictError
from parcelhouse.sources.catalog import scan_table, list_tables
from parcelhouse.sources.logged import VersionedTable
from parcelhouse.sources.tables import Partitioning, StoredTable
from parcelhouse.sources.upserts import (
    KeyedTable,
    append_if_absent,
    append_unseen,
    range_partitioning,
)
from tests.support import (
    assert_rows,
    at,
    measure_io,
    stopping_before_commit_of,
    stopping_while_publishing,
)

ROW_SCHEMA = "id int, month string"
MONTH_PARTITIONING = Partitioning("month")


def test_self_overwrite_leaves_no_stale_data(spark, tmp_path, folder):
    target = StoredTable(spark, folder)
    assert not target.exists()
    target.overwrite(spark.range(1))
    for _ in range(3):
        target.overwrite(target.read().selectExpr("id + 1 AS id"))
    assert_rows(spark.read.parquet(folder), [(3,)])
    assert [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    ] == [{"id": 3}]


@pytest.mark.parametrize("partitioning", [None, MONTH_PARTITIONING])
def test_next_job_recovers_interrupted_publish(spark, table, folder, partitioning):
    target = KeyedTable(spark, f"{folder}/ids", "id", partitioning)
    target.merge(table(ROW_SCHEMA, (1, "a"), (2, "b"), (3, "c")))
    with stopping_while_publishing("ids"):
        target.merge(table(ROW_SCHEMA, (1, "b")))
    with pytest.raises(RuntimeError, match="being rewritten"):
        scan_table(spark, folder, "ids")
    KeyedTable(spark, f"{folder}/ids", "id", partitioning).merge(
        table(ROW_SCHEMA, (4, "b"))
    )
    assert_rows(
        spark.read.parquet(f"{folder}/ids"), [(1, "b"), (2, "b"), (3, "c"), (4, "b")]
    )


def test_merge_into_externally_written_parquet_directory(spark, table, folder):
    table(ROW_SCHEMA, (1, "a")).write.parquet(folder)
    KeyedTable(spark, folder, "id").merge(table(ROW_SCHEMA, (2, "b")))
    assert_rows(spark.read.parquet(folder), [(1, "a"), (2, "b")])


@pytest.mark.parametrize("write", [StoredTable.overwrite, StoredTable.append])
def test_write_rejects_non_table_directory(spark, tmp_path, write):
    (tmp_path / "feed.parquet").touch()
    with pytest.raises(FileExistsError):
        write(StoredTable(spark, str(tmp_path)), spark.range(1))
    assert [entry.name for entry in tmp_path.iterdir()] == ["feed.parquet"]


def test_overwrite_rejects_non_table_directory_with_leftover_temp_dir(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "feed.parquet").touch()
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path)).overwrite(spark.range(1))
    assert (tmp_path / "feed.parquet").exists()


@pytest.mark.parametrize("partitioning", [None, MONTH_PARTITIONING])
def test_initial_write_can_be_retried_after_partial_commit(
    spark, table, tmp_path, partitioning
):
    target = StoredTable(spark, str(tmp_path), partitioning)
    target.overwrite(table(ROW_SCHEMA, (1, "a")))
    (tmp_path / "_temporary").mkdir()
    for commit_marker in ("_SUCCESS", "_schema.json"):
        (tmp_path / commit_marker).unlink()
    target.overwrite(table(ROW_SCHEMA, (2, "b")))
    assert_rows(target.read(), [(2, "b")])


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, folder):
    target = StoredTable(spark, f"{folder}/ids")
    target.overwrite(spark.range(1))
    with pytest.raises(PySparkException, match="broken"):
        target.overwrite(
            spark.range(9).filter("IF(id = 8, raise_error('broken'), true)")
        )
    with stopping_before_commit_of("ids"):
        target.append(spark.range(9))
    assert_rows(target.read(), [(0,)])


def test_append_does_not_commit_orphaned_task_output(spark, folder):
    target = StoredTable(spark, folder)
    target.append(spark.range(1))
    spark.range(1, 2).write.parquet(
        f"{folder}/_temporary/0/task_202601010000_0001_m_000000"
    )
    target.append(spark.range(1, 2))
    assert_rows(target.read(), [(0,), (1,)])


def test_append_if_absent_is_idempotent(spark, folder):
    target = StoredTable(spark, folder)
    for entry_id in (1, 1, 2, 1):
        append_if_absent(
            target, spark.range(entry_id, entry_id + 1), col("id") == entry_id
        )
    assert_rows(target.read(), [(1,), (2,)])


def test_append_evolves_schema_and_overwrite_replaces_it(spark, table, folder):
    target = StoredTable(spark, folder)
    target.append(table(ROW_SCHEMA, (1, "a")))
    initial_files = target.read().inputFiles()
    target.append(table("points int, id int", (5, 2)))
    assert_rows(target.read(), [(1, "a", None), (2, None, 5)])
    assert set(initial_files) < set(target.read().inputFiles())
    with pytest.raises(SchemaConflictError, match="points"):
        target.append(table("points string", ("5",)))
    target.overwrite(table("points string"))
    assert target.read().dtypes == [("points", "string")]


def test_special_partition_values_round_trip(spark, table, folder):
    rows = list(
        enumerate(["2026-01-01", "007", "", None, "a/b=c %41", "[x]*", "{a,b}", " "])
    )
    target = StoredTable(spark, folder, MONTH_PARTITIONING)
    target.overwrite(table(ROW_SCHEMA, *rows))
    assert_rows(target.read(), rows)
    assert_rows(
        target.read(partitions=target.partitions_of(table(ROW_SCHEMA, *rows[2:5]))),
        rows[2:5],
    )


def test_write_splits_skewed_partition_and_coalesces_small_partition(
    spark, folder, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    target = StoredTable(spark, folder, MONTH_PARTITIONING)
    target.overwrite(
        spark.range(0, 200_000, 1, 8).selectExpr(
            "id", "IF(id < 10, 'small', 'hot') AS month"
        )
    )
    assert len(target.read(partitions=["hot"]).inputFiles()) == 8
    assert len(target.read(partitions=["small"]).inputFiles()) == 1


def test_upsert_moves_key_between_partitions_without_rewriting_others(
    spark, table, folder
):
    target = KeyedTable(spark, folder, "id", MONTH_PARTITIONING)
    target.merge(table(ROW_SCHEMA, (1, "january"), (2, "february")))
    february_files = target.read(partitions=["february"]).inputFiles()
    target.merge(table(ROW_SCHEMA, (1, "march")))
    assert_rows(target.read(), [(1, "march"), (2, "february")])
    assert target.read(partitions=["february"]).inputFiles() == february_files
    assert_rows(spark.read.parquet(folder), [(1, "march"), (2, "february")])


def test_upsert_matches_narrower_key_type_and_shuffle_does_not_grow_with_table(
    spark, folder, no_broadcast
):
    shuffle_bytes = []
    for num_rows in (20_000, 200_000):
        target = KeyedTable(spark, f"{folder}/{num_rows}", "id")
        target.merge(spark.range(num_rows).selectExpr("id", "md5(string(id)) AS text"))
        batch_df = spark.range(100).selectExpr("int(id) AS id", "'new' AS text")
        shuffle_bytes.append(
            measure_io(
                spark,
                partial(target.merge, batch_df, partial(upsert_if_newer, order="text")),
            )[1]
        )
        assert_rows(
            target.read().selectExpr("count(*)", "count_if(text = 'new')"),
            [(num_rows, 100)],
        )
    assert 0 < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


@pytest.mark.parametrize("partitioning", [None, range_partitioning("position", 3)])
def test_append_unseen_deduplicates_redelivered_rows(
    spark, table, folder, partitioning
):
    target = StoredTable(spark, folder, partitioning)
    for batch in ([5, 5, 6], [], [6, 7, 7], [1, 5]):
        append_unseen(target, table("position int", *zip(batch)), "position")
    assert_rows(target.read(), zip([1, 5, 6, 7]))


def test_changes_from_interrupted_commit_are_not_visible(spark, table, folder):
    target = VersionedTable(spark, folder)
    target.commit(insert_rows(None, table("id int", (1,), (2,))), at("08:00"))
    with stopping_before_commit_of("commits"):
        target.commit(delete_where(target.read(), "true"))
    assert target.changes(1).isEmpty()
    target.commit(delete_where(target.read(), "id = 1"), at("09:00"))
    assert_rows(
        target.history(),
        [(0, at("08:00"), "INSERT", 2, 0, 0), (1, at("09:00"), "DELETE", 0, 0, 1)],
    )
    assert [target.read(version).count() for version in (0, 1)] == [2, 1]


def test_noop_commit_is_recorded_in_history(spark, table, folder):
    target = VersionedTable(spark, folder)
    target.commit(insert_rows(None, table("id int", (1,))))
    target.commit(delete_where(target.read(), "id = 2"), at("09:00"))
    assert_rows(target.history(1), [(1, at("09:00"), "MERGE", 0, 0, 0)])


def test_list_tables_returns_only_committed_tables(spark, folder):
    StoredTable(spark, f"{folder}/done").overwrite(spark.range(2))
    StoredTable(spark, f"{folder}/done").overwrite(spark.range(2))
    spark.range(1).write.parquet(f"{folder}/unfinished/_temporary")
    assert list_tables(spark, folder) == ["done"]
    assert scan_table(spark, folder, "done").count() == 2
