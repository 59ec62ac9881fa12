import pytest

from parcelhouse.llm.repeated_windows import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@pytest.mark.parametrize(("width", "block_bytes"), [(13, 1 << 20), (2, 700)])
def test_matches_brute_force(documents, corpus, width, block_bytes):
    result_df = remove_repeated_windows(
        add_conflicting_columns(documents(corpus), "n_words"),
        width,
        block_bytes=block_bytes,
    )
    actual = [
        (doc_id, n_words, spans, brute_force.words(kept_text))
        for doc_id, _, n_words, spans, kept_text in check_and_drop_conflicting_columns(
            result_df
        )
    ]
    assert_rows_equal(actual, brute_force.repeated_windows(corpus, width))


def test_preserves_whitespace_and_first_occurrence(documents):
    rows = [(2, " x\ta b\nc  y\n"), (1, "a b c a b c"), (3, "a b c"), (4, None)]
    result_df = remove_repeated_windows(documents(rows), width=3).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(result_df.collect(), [(2, " x\ty\n"), rows[1], (3, ""), rows[3]])


def test_empty_table(documents):
    assert remove_repeated_windows(documents([])).isEmpty()
