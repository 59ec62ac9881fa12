"""Filters for incremental loads. Bounds are literals, so the predicates are pushed down to the file scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from parcelhouse.functions.dates import timestamp_literal

LOOKBACK_DAYS = 2
DEFAULT_START_DATE = date(1900, 1, 1)


@dataclass(frozen=True)
class LoadWindow:
    """The time interval ``(start, cutoff]``. ``None`` means unbounded, and adjacent windows do not overlap."""

    start: datetime | None = None
    cutoff: datetime | None = None

    def slice(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the rows whose ``time_column`` falls within the window."""
        if self.start is not None:
            df = df.filter(df[time_column] > timestamp_literal(self.start))
        if self.cutoff is not None:
            df = df.filter(df[time_column] <= timestamp_literal(self.cutoff))
        return df


def split_by_cutoffs(
    df: DataFrame, time_column: str, *cutoffs: datetime
) -> list[DataFrame]:
    """Split rows into one batch ending at each cutoff (inclusive), plus a final batch after the last cutoff."""
    return [
        LoadWindow(start, end).slice(df, time_column)
        for start, end in zip([None, *cutoffs], [*cutoffs, None])
    ]


def get_lookback_start(
    target_df: DataFrame, date_column: str, days: int = LOOKBACK_DAYS
) -> date:
    """Return the next load's start date: the high-water mark minus ``days``, to pick up late-arriving rows."""
    (max_date,) = target_df.agg(F.max(date_column)).first()
    return DEFAULT_START_DATE if max_date is None else max_date - timedelta(days=days)


def filter_from_offset(
    messages: DataFrame, offset_column: str, start_offset: int | None
) -> DataFrame:
    """Return the messages at or after ``start_offset``, or no rows if it is ``None``."""
    return messages.filter(messages[offset_column] >= lit(start_offset))
