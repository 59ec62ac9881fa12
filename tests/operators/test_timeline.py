"""Test time-bucketed windows and the as-of join against plain Python reference implementations."""

from datetime import datetime, timedelta
from random import Random

import pytest

from parcelhouse.operators.timeline import BUCKET_SECONDS, as_of_join, with_next_time
from tests.support import assert_rows, measure_io

# Timestamps on, just before and between bucket boundaries, on both sides of the Unix epoch.
TIMES = [
    datetime(1970, 1, 1) + timedelta(seconds=bucket * BUCKET_SECONDS + offset)
    for bucket in (-3, -1, 0, 1, 2, 500)
    for offset in (-1e-6, 0, 1, 60, 61)
]


def random_events(rng: Random) -> list[tuple]:
    counts = {"busy": 25, "rare": 3, "once": 1, None: 4}
    return [
        (key, time, rng.choice([None, 1, 2]))
        for key in counts
        for time in rng.sample(TIMES, counts[key])
    ]


@pytest.mark.parametrize("seed", range(3))
def test_next_time_crosses_bucket_boundaries(table, seed):
    events = random_events(Random(seed))
    expected = [
        (
            key,
            time,
            value,
            min(
                (ts for event_key, ts, _ in events if event_key == key and ts > time),
                default=None,
            ),
        )
        for key, time, value in events
    ]
    df = table("key string, time timestamp_ntz, value int", *events)
    assert_rows(with_next_time(df, "key", "time", "next"), expected)


def test_rows_of_cold_keys_are_shuffled_once(spark):
    time_expr = "TIMESTAMP_NTZ '2026-01-01 00:00:00' + id * INTERVAL 1 HOUR AS time"
    df = spark.range(40_000).selectExpr(
        "id % 200 AS key", time_expr, "md5(string(id)) AS value"
    )
    baseline_df = df.selectExpr("*", "lead(time) OVER (PARTITION BY key ORDER BY time)")
    results = [baseline_df, with_next_time(df, "key", "time", "next")]
    baseline_bytes, bucketed_bytes = (
        measure_io(spark, result.write.format("noop").mode("overwrite").save)[1]
        for result in results
    )
    assert bucketed_bytes < 1.1 * baseline_bytes


@pytest.mark.parametrize("seed", range(3))
def test_as_of_join_matches_latest_event_at_or_before_each_row(table, seed):
    events = random_events(Random(seed))
    lookups = [
        (key, time)
        for key in ("busy", "rare", "rare", "once", "never", None)
        for time in [*TIMES, None]
    ]

    def get_latest_event(key, as_of):
        matches = [
            (ts, value)
            for event_key, ts, value in events
            if key and as_of and event_key == key and ts <= as_of
        ]
        return max(matches, default=(None, None))

    joined_df = as_of_join(
        table("key string, asked timestamp_ntz", *lookups),
        table("key string, time timestamp_ntz, value int", *events),
        "key",
        "asked",
        "time",
        ["value"],
    )
    assert_rows(
        joined_df, [(*lookup, *get_latest_event(*lookup)) for lookup in lookups]
    )
