"""Date and ``timestamp_ntz`` helpers, independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    expr,
    month,
    quarter,
    when,
    year,
)

from parcelhouse.functions.columns import Expression, as_column

MICROS_PER_HOUR = 3_600_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_VALID_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        moment if moment.tzinfo is None else moment.astimezone(UTC).replace(tzinfo=None)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(UTC))


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware input is converted to UTC first."""
    if moment is None:
        return expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat(sep=' ')}'")


def month_sql(time_col: str) -> str:
    """Return a SQL expression that formats a date or timestamp as ``yyyy-MM``."""
    return f"substring(CAST(CAST({time_col} AS DATE) AS STRING), 1, 7)"


def format_month(time_col: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return expr(month_sql(time_col))


def format_day(time_col: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return expr(f"CAST(CAST({time_col} AS DATE) AS STRING)")


def date_key(time_col: str) -> Column:
    """Convert a date or timestamp to a ``yyyyMMdd`` integer key."""
    return expr(f"year({time_col}) * 10000 + month({time_col}) * 100 + day({time_col})")


def last_date_on_or_before(time_col: str, dates: Sequence[date]) -> Column:
    """Binary search the ascending ``dates`` for the latest date on or before ``time_col``; null if there is none."""

    def search(candidates: Sequence[str]) -> str:
        mid = len(candidates) // 2
        if mid == 0:
            return candidates[0]
        return f"IF({time_col} < {candidates[mid]}, {search(candidates[:mid])}, {search(candidates[mid:])})"

    return expr(search(["CAST(NULL AS DATE)", *(f"DATE '{day}'" for day in dates)]))


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes of a date. Weekdays are numbered from 1 (Sunday) to 7 (Saturday)."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "quarter": quarter(date_col),
        "day_of_week": dayofweek(date_col),
        "is_weekend": dayofweek(date_col).isin(1, 7),
    }


def parse_timestamp(text: Expression) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing unpadded hours and minutes. Return null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d?:\d\d?:[0-5]\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def from_epoch_millis(millis: Expression) -> Column:
    """Convert epoch milliseconds to a UTC timestamp. Return null outside the years 1 to 9999."""
    millis = as_column(millis)
    return when(
        millis.between(*_VALID_MILLIS_RANGE),
        expr(_EPOCH) + expr("INTERVAL '0.001' SECOND") * millis,
    )


def elapsed_micros(start: str, end: str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND")


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return the index of a fixed-width time bucket. Indexes are monotonically non-decreasing over time."""
    return expr(
        f"CAST(CAST({time_col} AS TIMESTAMP_NTZ) - {_EPOCH} AS BIGINT) DIV {bucket_seconds}"
    )
