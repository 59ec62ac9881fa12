from datetime import date, datetime, timedelta, timezone

import pytest

from parcelhouse.functions import dates

NEW_YORK_DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2026-01-05 09:07:03", datetime(2026, 1, 5, 9, 7, 3)),
        ("2026-01-05 9:7:03", datetime(2026, 1, 5, 9, 7, 3)),
        ("2026-03-08 02:30:00", NEW_YORK_DST_GAP_TIME),
        ("2026-02-30 09:00:00", None),
        ("2026-01-05 24:00:00", None),
        ("2026-01-05", None),
        ("2026-01-05 09:07:03\n", None),
        (None, None),
    ],
)
def test_parse_timestamp(table, text, expected):
    assert (
        table("text string", (text,)).select(dates.parse_timestamp("text")).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    ("millis", "expected"),
    [
        (1, datetime(1970, 1, 1, 0, 0, 0, 1000)),
        (-1000, datetime(1969, 12, 31, 23, 59, 59)),
        (2**62, None),
    ],
)
def test_from_epoch_millis(table, millis, expected):
    assert (
        table("millis bigint", (millis,))
        .select(dates.from_epoch_millis("millis"))
        .first()[0]
        == expected
    )


def test_timestamp_literal_is_utc_regardless_of_session_time_zone(spark):
    hanoi_time = datetime(2026, 3, 8, 9, 30, tzinfo=timezone(timedelta(hours=7)))
    literals = map(dates.timestamp_literal, [hanoi_time, NEW_YORK_DST_GAP_TIME, None])
    assert spark.range(1).select(*literals).first() == (
        NEW_YORK_DST_GAP_TIME,
        NEW_YORK_DST_GAP_TIME,
        None,
    )


def test_date_keys_at_year_end_boundary(table):
    df = table("moment timestamp_ntz", (datetime(2024, 12, 31, 23, 59, 59, 999999),))
    keys = df.select(
        dates.format_month("moment"),
        dates.format_day("moment"),
        dates.date_key("moment"),
    )
    assert keys.first() == ("2024-12", "2024-12-31", 20241231)


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_last_date_on_or_before(table, count):
    candidates = [date(2026, 1, 2 + 2 * i) for i in range(count)]
    times = [datetime(2026, 1, day) for day in range(1, 13)]
    actual = (
        table("time timestamp_ntz", *zip(times))
        .select(dates.last_date_on_or_before("time", candidates))
        .collect()
    )
    assert actual == [
        (max((day for day in candidates if day <= time.date()), default=None),)
        for time in times
    ]


def test_weeks_start_on_sunday(table):
    sunday = table("date_id date", (date(2026, 4, 5),)).withColumns(
        dates.calendar_parts("date_id")
    )
    assert sunday.drop("date_id").first() == (2026, 4, 5, 2, 1, True)


def test_elapsed_time_is_exact_and_ignores_daylight_saving(table):
    df = table(
        "a timestamp_ntz, b timestamp_ntz",
        (datetime(2026, 3, 8), datetime(2026, 3, 9, 0, 0, 0, 1)),
    )
    assert df.select(dates.elapsed_micros("a", "b")).first()[0] == 86_400_000_001
