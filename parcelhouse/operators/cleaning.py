"""Data cleaning: required-value checks, text normalization, type casting and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from parcelhouse.functions.columns import ColumnNames
from parcelhouse.functions.dates import timestamp_literal, utc_now
from parcelhouse.functions.text import clean_code, clean_label
from parcelhouse.operators.ranking import dedup_by_key


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration for one table.

    Fact tables set ``event_time`` and keep the latest event per key; dimensions omit it. The key and ``codes``
    are trimmed and upper-cased, while ``labels`` are only trimmed. Blank keys become empty strings and
    are kept unless ``drop_blank_keys`` is set.
    """

    key: str
    event_time: str | None = None
    codes: Sequence[str] = ()
    labels: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    drop_blank_keys: bool = False

    @property
    def acceptable(self) -> str:
        """SQL predicate that checks a raw row for the required values. It never evaluates to null."""
        conditions = [
            f"{column} IS NOT NULL" for column in (self.key, self.event_time) if column
        ]
        if self.drop_blank_keys:
            conditions.append(f"trim({self.key}) <> ''")
        return " AND ".join(conditions)


def normalize_text(
    df: DataFrame, codes: Sequence[str] = (), labels: Sequence[str] = ()
) -> DataFrame:
    """Trim and upper-case the ``codes`` columns, and trim the ``labels`` columns."""
    normalized_columns = {name: clean_code(name) for name in codes} | {
        name: clean_label(name) for name in labels
    }
    return df.withColumns(normalized_columns)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Invalid values become null instead of failing the load."""
    return df.withColumns(
        {name: expr(f"try_cast({name} AS {dtype})") for name, dtype in types.items()}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column defaults. Missing columns are added with their default value."""
    existing_columns = set(df.columns)
    filled_columns = {
        name: coalesce(name, lit(value)) if name in existing_columns else lit(value)
        for name, value in defaults.items()
    }
    return df.withColumns(filled_columns)


def add_load_timestamp(
    df: DataFrame, column: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp (now by default) as a literal, so it is stable across task retries."""
    return df.withColumn(column, timestamp_literal(loaded_at or utc_now()))


def standardize(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop invalid rows, normalize text and cast columns, without deduplicating."""
    valid_df = df.filter(rules.acceptable)
    return cast_columns(
        normalize_text(valid_df, [rules.key, *rules.codes], rules.labels), rules.types
    )


def clean(
    df: DataFrame, rules: CleaningRules, keep_columns: ColumnNames | None = None
) -> DataFrame:
    """Standardize and deduplicate a fact or dimension table in one shuffle, independent of input row order.

    The result has the key, the event time, and ``keep_columns`` (all other columns by default).
    """
    return dedup_by_key(
        standardize(df, rules), rules.key, rules.event_time or (), keep_columns
    )
