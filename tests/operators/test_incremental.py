from datetime import date

from parcelhouse.operators import incremental
from tests.support import at, collect_sorted


def test_row_at_cutoff_belongs_to_earlier_batch(table):
    df = table("time timestamp_ntz", (at("08:00"),), (at("09:00"),), (at("09:01"),))
    batches = incremental.split_by_cutoffs(df, "time", at("08:00"), at("09:00"))
    assert [collect_sorted(batch_df) for batch_df in batches] == [
        [row] for row in collect_sorted(df)
    ]


def test_lookback_starts_two_days_before_latest_date(table):
    assert incremental.get_lookback_start(
        table("day date", (date(2026, 3, 1),), (None,)), "day"
    ) == date(2026, 2, 27)
    assert incremental.get_lookback_start(table("day date"), "day") == date(1900, 1, 1)


def test_offsets_are_compared_numerically(table):
    messages_df = table("position bigint", (9,), (10,), (100,))
    assert collect_sorted(
        incremental.filter_from_offset(messages_df, "position", 10)
    ) == [(10,), (100,)]
    assert incremental.filter_from_offset(messages_df, "position", None).isEmpty()
