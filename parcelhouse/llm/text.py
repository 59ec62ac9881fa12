"""Column expressions for splitting text into words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array for null text. By default, split on ASCII whitespace."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def one_based_range(end: Column) -> Column:
    """Return the integers from 1 to ``end`` inclusive, or an empty array if ``end`` is less than 1."""
    return when(end >= 1, sequence(lit(1), end)).otherwise(array())
