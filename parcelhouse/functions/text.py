"""String normalisation and formatting. Trimming removes spaces only; tabs are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lpad,
    raise_error,
    trim,
    upper,
    when,
)


def clean_code(code: Column | str) -> Column:
    """Trim and upper-case an ID or type code."""
    return upper(trim(code))


def clean_label(label: Column | str) -> Column:
    """Trim a name or location, preserving its case."""
    return trim(label)


def fixed_width_id(number: Column, prefix: str, width: int) -> Column:
    """Build an ID from ``prefix`` and a zero-padded number. Raise rather than truncate if it exceeds ``width`` digits."""
    digits = number.cast("string")
    padded_id = concat(lit(prefix), lpad(digits, width, "0"))
    overflow_error = raise_error(f"An id needs more than {width} digits")
    return when(length(digits) > width, overflow_error).otherwise(padded_id)
