"""Tests for building current state and SCD Type 2 history from CDC events."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException

from parcelhouse.operators import cdc, history
from parcelhouse.operators.cdc import EventColumns
from tests.support import assert_rows, at, collect_sorted

COLUMNS = EventColumns("id", ["city"], op="op", time="time", sequence="position")
HISTORY_SCHEMA = """id string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean,
    _inserted_at timestamp_ntz"""


@pytest.fixture
def feed(table):
    """Return a factory that builds a CDC feed from ``(op, id, city, time)`` rows, numbered sequentially."""
    schema = "op string, id string, city string, time timestamp_ntz, position bigint"
    return lambda *events: table(
        schema, *[(*event, position) for position, event in enumerate(events)]
    )


def random_events(seed: int) -> list[tuple]:
    """Generate events in source order, with many tied timestamps and invalid operations."""
    rng = Random(seed)
    times = sorted(
        at("08:00") + timedelta(minutes=10 * rng.randrange(12)) for _ in range(60)
    )
    return [
        (*map(rng.choice, ["IiUUuDx", "abcdefgh", [None, *"xyz"]]), time)
        for time in times
    ]


def expected_history(events: list[tuple]) -> list[tuple]:
    closed_versions, current_versions = [], {}
    for op, key, city, time in events:
        if op == "x":
            continue
        if key in current_versions:
            old_city, valid_from = current_versions.pop(key)
            if valid_from < time:
                closed_versions.append((key, old_city, valid_from, time, False))
        if op != "D":
            current_versions[key] = (city, time)
    return closed_versions + [
        (key, city, valid_from, None, True)
        for key, (city, valid_from) in current_versions.items()
    ]


def expected_soft_delete_rows(events: list[tuple]) -> list[tuple]:
    rows_by_key = {}
    for op, key, city, time in events:
        if op.upper() == ("U" if key in rows_by_key else "I"):
            rows_by_key[key] = (city, False, None)
        elif op == "D" and key in rows_by_key:
            rows_by_key[key] = (rows_by_key[key][0], True, time)
    return [(key, *row) for key, row in rows_by_key.items()]


def test_strict_merge_ignores_operations_inconsistent_with_target(table, feed):
    target_df = table(
        "id string, city string",
        ("updated", "old"),
        ("deleted", "old"),
        ("present", "old"),
    )
    changes = [
        ("u", "updated"),
        ("d", "deleted"),
        ("i", "present"),
        ("i", "added"),
        ("u", "absent"),
        ("d", "missing"),
    ]
    change_set = cdc.apply_strict_merge(
        target_df,
        feed(*[(op, key, "new", at("09:00")) for op, key in changes]),
        COLUMNS,
    )
    assert_rows(
        change_set.result(), [("updated", "new"), ("present", "old"), ("added", "new")]
    )


def test_strict_merge_rejects_multiple_changes_per_key(table, feed):
    batch_df = feed(("u", "a", "Hue", at("09:00")), ("d", "a", None, at("10:00")))
    with pytest.raises(PySparkException, match="several source rows"):
        cdc.apply_strict_merge(
            table("id string, city string", ("a", "old")), batch_df, COLUMNS
        ).result().collect()


def test_first_change_skips_inserts(feed):
    events_df = feed(
        ("I", "a", "x", at("08:00")),
        ("d", "a", "y", at("09:00")),
        ("U", "a", "z", at("09:00")),
    )
    assert_rows(
        cdc.get_first_changes(events_df, COLUMNS).select("op", "city"), [("D", "y")]
    )


@pytest.mark.parametrize("seed", range(3))
def test_soft_delete_matches_sequential_processing_and_is_idempotent(feed, seed):
    events_df = feed(*random_events(seed))
    first_run_df = cdc.soft_delete(
        cdc.build_initial_state(events_df, COLUMNS), events_df, COLUMNS
    )
    for result_df in (first_run_df, cdc.soft_delete(first_run_df, events_df, COLUMNS)):
        assert_rows(
            result_df.select("id", "city", "is_deleted", "deleted_at"),
            expected_soft_delete_rows(random_events(seed)),
        )


def test_hard_delete_ignores_later_insert(table, feed):
    events_df = feed(
        ("d", "a", None, at("08:00")),
        ("i", "a", "back", at("09:00")),
        ("d", "absent", None, at("08:00")),
    )
    assert_rows(
        cdc.hard_delete(table("id string", ("a",), ("b",)), events_df, COLUMNS),
        [("b",)],
    )


def test_delete_closes_version_and_reinsert_leaves_gap(feed):
    events_df = feed(
        ("U", "ended", "Hue", at("08:00")),
        ("D", "ended", None, at("09:00")),
        ("I", "back", "Hue", at("08:00")),
        ("D", "back", None, at("09:00")),
        ("I", "back", "overruled", at("10:00")),
        ("U", "back", "Vinh", at("10:00")),
    )
    assert_rows(
        history.build_history_from_events(events_df, COLUMNS),
        [
            ("ended", "Hue", at("08:00"), at("09:00"), False),
            ("back", "Hue", at("08:00"), at("09:00"), False),
            ("back", "Vinh", at("10:00"), None, True),
        ],
    )


@pytest.mark.parametrize(("seed", "cut"), [(0, "08:00"), (1, "08:50"), (2, "09:30")])
def test_history_is_unaffected_by_batching_and_replays(table, feed, seed, cut):
    events = random_events(seed)
    first_batch = [event for event in events if event[3] <= at(cut)]
    second_batch = events[len(first_batch) :]
    history_df = None
    for batch in (first_batch, first_batch, second_batch, second_batch):
        history_df = table(
            HISTORY_SCHEMA,
            *collect_sorted(
                history.extend_history(history_df, feed(*batch), COLUMNS, at("12:00"))
            ),
        )
    assert_rows(history_df.drop("_inserted_at"), expected_history(events))
    current_df = cdc.active_rows(cdc.get_latest_changes(feed(*events), COLUMNS))
    assert_rows(
        history_df.filter("is_current").select("id", "city"),
        collect_sorted(current_df, "id", "city"),
    )


def test_rebuild_history_for_keys_includes_late_events(feed):
    events_df = feed(*random_events(4))
    is_late = "id IN ('a', 'b') AND position % 2 = 0"
    history_df = history.build_history_from_events(
        events_df.filter(f"NOT ({is_late})"), COLUMNS
    )
    rebuilt_df = history.rebuild_history_for_keys(
        history_df,
        events_df,
        events_df.filter(is_late).select("id").distinct(),
        COLUMNS,
    )
    assert_rows(rebuilt_df, expected_history(random_events(4)))


@pytest.mark.parametrize("cut", [1, 2, 3, 4])
def test_snapshot_history_is_unaffected_by_batching(table, cut):
    snapshot_dates = jan, feb, mar, apr = [
        date(2026, month, 1) for month in (1, 2, 3, 4)
    ]
    cities = {
        "steady": [None] * 4,
        "nulled": ["x", "x", None, "x"],
        "back": ["x", "-", "x", "x"],
        "gone": [*"-xx-"],
    }

    def apply_batch(open_versions_df, batch_dates):
        rows = [
            (key, city, day)
            for key in cities
            for city, day in zip(cities[key], snapshot_dates)
            if day in batch_dates
        ]
        snapshots_df = table("id string, city string, day date", *rows).filter(
            "city IS DISTINCT FROM '-'"
        )
        return history.apply_snapshots(
            open_versions_df, snapshots_df, "id", ["city"], "day", batch_dates
        )

    history_df = apply_batch(None, snapshot_dates[:cut])
    assert_rows(
        history_df.filter("NOT is_current")
        .union(apply_batch(history_df.filter("is_current"), snapshot_dates[cut:]))
        .drop("is_current"),
        [
            ("steady", None, jan, None),
            ("nulled", "x", jan, mar),
            ("nulled", None, mar, apr),
            ("nulled", "x", apr, None),
            ("back", "x", jan, feb),
            ("back", "x", mar, None),
            ("gone", "x", feb, apr),
        ],
    )
