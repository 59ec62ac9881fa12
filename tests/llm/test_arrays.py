from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelhouse.llm import arrays
from parcelhouse.llm.arrays import TextBuffer, Words, group_rows
from tests.llm import brute_force

no_deadline = settings(deadline=None, database=None)


@pytest.mark.parametrize("clashing", [False, True])
@pytest.mark.parametrize("count", [0, 1, 500])
def test_grouping_is_exact_and_stable_despite_hash_collisions(
    monkeypatch, count, clashing
):
    if clashing:
        monkeypatch.setattr(
            arrays, "digest", lambda columns: (columns[0].view(np.uint64) & 1) << 63
        )
    columns = list(np.random.default_rng(0).integers(-4, 4, (2, count)))
    groups = group_rows(columns)
    rows = list(zip(*columns))
    assert sorted(zip(groups.firsts(), groups.sizes())) == [
        (rows.index(row), n) for row, n in Counter(rows).items()
    ]
    assert list(groups.firsts()[groups.numbers()]) == list(map(rows.index, rows))


@no_deadline
@given(st.lists(st.none() | st.text("aaaaaaaé\x00 \n", max_size=60), max_size=6))
def test_window_hashes_match_iff_words_match(texts):
    words = Words.of(TextBuffer.of(pa.array(["cut off", *texts], pa.string())[1:]))
    assert list(np.diff(words.bounds)) == [
        len(brute_force.words(text)) for text in texts
    ]
    windows = brute_force.windows(
        [word for text in texts for word in brute_force.words(text)], 2
    )
    hashes = words.rabin_karp(np.arange(len(windows)), np.arange(len(windows)) + 2)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
