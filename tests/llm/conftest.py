"""Fixtures for small synthetic corpora."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, random_text


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int | None, str | None]]:
    """Return ``(id, text)`` pairs for testing the corpus operators.

    Includes exact and near duplicates, shared passages, edge cases, long texts, and null and duplicate ids.
    """
    rng = Random(1)
    passages = [random_text(rng, size) for size in (8, 20, 45, 90)]
    texts = [
        " ".join([random_text(rng, 15), rng.choice(passages), random_text(rng, 5)])
        for _ in range(12)
    ]
    for size in (30, 60, 200):
        versions = [random_text(rng, size)]
        for _ in range(10):
            versions.append(
                replace_random_words(
                    rng, rng.choice(versions), rng.choice([0, 1, 1, 2, 6])
                )
            )
        texts += versions
    long_text = random_text(rng, 20_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 3),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    duplicate_row = (500, random_text(rng, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, passages[3]),
        (None, passages[3]),
        (2**62, passages[2]),
    ]


@pytest.fixture
def documents(table):
    """Return a factory that builds a multi-partition DataFrame from ``(id, text)`` pairs."""
    return lambda rows: table("doc_id bigint, text string", *rows).coalesce(3)
