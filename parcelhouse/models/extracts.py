"""Customer version history and change records derived from successive full extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from parcelhouse.models.silver import CUSTOMERS
from parcelhouse.operators.changelog import diff_snapshots
from parcelhouse.operators.cleaning import standardize
from parcelhouse.operators.history import apply_snapshots
from parcelhouse.operators.ranking import dedup_by_key

TRACKED_COLUMNS = ("customer_name", "customer_type")


def get_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        extract_date
        for (extract_date,) in extracts.select("extract_date").distinct().collect()
    )


def clean_extracts(extracts: DataFrame) -> DataFrame:
    """Standardize and deduplicate customers within each extract."""
    return dedup_by_key(
        standardize(extracts, CUSTOMERS.rules), ["customer_id", "extract_date"]
    )


def build_customer_versions(
    extracts: DataFrame, dates: Sequence[date], open_versions: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 versions from the raw extracts taken on ``dates``, continuing from any ``open_versions``."""
    return apply_snapshots(
        open_versions,
        clean_extracts(extracts),
        "customer_id",
        TRACKED_COLUMNS,
        "extract_date",
        dates,
    )


def derive_customer_changes(extracts: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Derive CDC row images by diffing consecutive raw extracts taken on ``dates``."""
    return diff_snapshots(
        clean_extracts(extracts), "customer_id", "extract_date", dates
    )
