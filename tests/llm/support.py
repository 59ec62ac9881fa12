"""Synthetic texts and helpers for the corpus operator tests."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tra", "ver", "ül", "zé")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\f\r",
    "one",
    "ONE",
    "Über İstanbul ΟΔΟΣ K",
    "über İstanbul ΟΔΟΣ k",
    "no break here\x85or\x00there",
    "😀" * 70,
    "ab " * 150,
    "x" * 500,
)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "Words",
    "block",
    "origin",
    "site",
    "lines",
    "gram",
    "count",
    "_carried_0",
    "a.b",
)


def random_text(
    rng: Random, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate ``n_words`` random words, averaging about 12 per line."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    )


def check_and_drop_conflicting_columns(result: DataFrame) -> list[tuple]:
    """Assert that ``CONFLICTING_COLUMNS`` are unchanged, and return the rows without them."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = [row.asDict() for row in result.collect()]
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row.values()) for row in rows]


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal as multisets. Rows may contain lists."""
    remaining = list(expected)
    for row in map(tuple, actual):
        assert row in remaining, f"{str(row)[:300]} is unexpected"
        remaining.remove(row)
    assert not remaining
