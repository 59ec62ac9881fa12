"""Test helpers for comparing results, inspecting query execution and simulating crashes."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.sources.tables import StoredTable

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(time_of_day: str, day: str = "2026-01-01") -> datetime:
    """Build a datetime from a time of day, such as ``"08:30"``, on the given day."""
    return datetime.fromisoformat(f"{day} {time_of_day}")


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so that rounding errors cannot reorder rows."""
    cells = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
    return tuple(
        (index, value is not None, 0 if value is None else value)
        for index, value in cells
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as plain tuples in a deterministic order, with nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame in a deterministic order, optionally selecting only the given columns."""
    return sort_rows((table.select(*columns) if columns else table).collect())


def assert_rows(table: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = collect_sorted(table)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql)


def assert_matches_sql(table: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of the reference SQL query."""
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert table.dtypes == list(
        zip(expected.columns, types)
    ), f"{table.dtypes} is not {expected.columns} {types}"
    assert_rows(table, expected.fetchall())


def plan_of(table: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


def count_shuffles(table: DataFrame) -> int:
    """Count the shuffle exchanges in the DataFrame's physical plan."""
    return len(re.findall(r"\bExchange ", plan_of(table)))


def get_scanned_columns(table: DataFrame) -> set[str]:
    """Return the columns read by the DataFrame's file scans."""
    leaves = table._jdf.queryExecution().sparkPlan().collectLeaves()
    return {
        name
        for index in range(leaves.size())
        for name in leaves.apply(index).schema().fieldNames()
    }


def measure_io(spark: SparkSession, action: Callable[[], object]) -> tuple[int, int]:
    """Run an action and return the total input records and shuffle write bytes of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = []
    for stage_id in stage_ids:
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            # In a long session the status store evicts skipped stages first, even recent ones. They did no I/O.
            if "No stage with id" not in str(error):
                raise
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit_of(table_name: str) -> Iterator[None]:
    """Inject and expect a crash in the table's next write, after any staging but before the table is modified."""
    original_store = StoredTable._store

    def store_or_crash(
        table: StoredTable, df: DataFrame, folder: str, mode: str
    ) -> None:
        should_crash = table.path.endswith(f"/{table_name}")
        if not should_crash or folder != table.path:
            original_store(table, df, folder, mode)
        if should_crash:
            raise SimulatedCrash(f"stopped at {table_name}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=f"stopped at {table_name}"
    ):
        patch.setattr(StoredTable, "_store", store_or_crash)
        yield


@contextmanager
def stopping_while_publishing(table_name: str) -> Iterator[None]:
    """Inject and expect a crash mid-publish, after old files are deleted but before staged files replace them."""
    original_publish = StoredTable._publish

    def publish_or_crash(table: StoredTable, staging_dir, **kwargs) -> None:
        if not table.path.endswith(f"/{table_name}"):
            return original_publish(table, staging_dir, **kwargs)
        for file in list(Path(table.path.removeprefix("file:")).rglob("*.parquet")):
            if kwargs["emptied"] is None or file.parent.name in staging_dir.entries():
                file.unlink()
        raise SimulatedCrash(f"stopped at {table_name}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=f"stopped at {table_name}"
    ):
        patch.setattr(StoredTable, "_publish", publish_or_crash)
        yield
