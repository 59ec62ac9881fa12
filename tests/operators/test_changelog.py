"""Build a changelog from known table snapshots and check each operator against those snapshots."""

from datetime import date, datetime
from random import Random

import pytest

from parcelhouse.operators import changelog
from parcelhouse.session import materialize
from parcelhouse.sources.seeds import create_inline_table
from tests.support import assert_rows, collect_sorted

DAYS = [date(2026, 1, day) for day in range(1, 6)]


def random_state(seed: int) -> list[tuple]:
    rng = Random(seed)
    return [(key, rng.choice([None, "x", "y"])) for key in rng.sample("abcdefghij", 7)]


STATES = [random_state(0), random_state(1), [], random_state(3), random_state(4)]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(*row, day) for day, state in zip(DAYS, STATES) for row in state]
    changes_df = changelog.diff_snapshots(
        create_inline_table(spark, rows, "id string, tier string, day date"),
        "id",
        "day",
        DAYS,
    )
    timestamped_df = changes_df.selectExpr(
        "* EXCEPT (commit_date)",
        "CAST(commit_date AS TIMESTAMP_NTZ) AS _commit_timestamp",
    )
    return materialize(timestamped_df, "log")


def test_diff_distinguishes_null_values_from_missing_rows(table):
    old_df = table(
        "id string, tier string",
        ("same", None),
        ("changed", None),
        ("gone", None),
        (None, "x"),
    )
    new_df = table(
        "id string, tier string",
        ("same", None),
        ("changed", ""),
        ("added", None),
        (None, "x"),
    )
    assert_rows(
        changelog.diff_tables(old_df, new_df, "id").images(),
        [
            ("changed", None, "update_preimage"),
            ("changed", "", "update_postimage"),
            ("gone", None, "delete"),
            ("added", None, "insert"),
        ],
    )


@pytest.mark.parametrize("version", range(len(STATES)))
def test_restores_state_by_version_and_timestamp(log, version):
    assert_rows(changelog.get_state_at_version(log, "id", version), STATES[version])
    assert_rows(
        changelog.get_state_at_time(log, "id", datetime(2026, 1, version + 1)),
        STATES[version],
    )


def test_state_is_empty_before_first_commit(log):
    assert changelog.get_state_at_time(log, "id", datetime(2025, 12, 31)).isEmpty()


def test_union_of_adjacent_version_ranges_equals_full_log(log):
    assert_rows(
        changelog.read_changes(log, 0, 1).union(changelog.read_changes(log, 2)),
        collect_sorted(log),
    )


def test_commit_summary_reports_operation_type(log):
    operations = collect_sorted(
        changelog.summarize_commits(log), "commit_version", "operation"
    )
    assert operations == list(
        enumerate(["INSERT", "MERGE", "DELETE", "INSERT", "MERGE"])
    )


def test_history_matches_each_daily_snapshot(log):
    history_rows = changelog.build_history_from_log(log, "id").collect()
    for version, state in enumerate(STATES):
        noon = datetime(2026, 1, version + 1, 12)
        active_rows = [
            (row.id, row.tier)
            for row in history_rows
            if row.valid_from <= noon < (row.valid_to or datetime.max)
        ]
        assert sorted(active_rows) == sorted(state)


def test_expire_history_preserves_later_states_and_is_idempotent(log):
    retained_df = materialize(changelog.expire_history(log, "id", 1), "shortened")
    assert retained_df.filter("_commit_version < 1").isEmpty()
    for version in (1, 4):
        assert_rows(
            changelog.get_state_at_version(retained_df, "id", version), STATES[version]
        )
    assert_rows(
        changelog.expire_history(retained_df, "id", 1), collect_sorted(retained_df)
    )


def test_purge_removes_only_currently_deleted_keys(log):
    active_keys = {key for key, _ in STATES[-1]}
    assert_rows(
        changelog.purge_deleted_keys(log, "id"),
        [row for row in collect_sorted(log) if row[0] in active_keys],
    )
