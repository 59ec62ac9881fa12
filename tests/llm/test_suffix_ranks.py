from random import Random

import pytest

from parcelhouse.llm.suffix_ranks import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@pytest.mark.parametrize(
    ("threshold", "sizes"),
    [
        (200, {"block_bytes": 3000}),
        (21, {"block_bytes": 900, "shuffle_bytes": 2 << 20}),
    ],
)
def test_matches_brute_force(documents, corpus, threshold, sizes):
    rng = Random(threshold)
    boundary_texts = [
        f"{rng.getrandbits(1000):x}"[: threshold + delta] for delta in (-1, 0, 1)
    ]
    rows = [
        *corpus,
        *(
            (600, f"{delimiter}{text}{delimiter}")
            for text in boundary_texts
            for delimiter in "<>"
        ),
    ]
    result_df = remove_repeated_bytes(
        add_conflicting_columns(documents(rows), "n_bytes"), threshold, **sizes
    )
    actual = [
        (doc_id, *outputs)
        for doc_id, _, *outputs in check_and_drop_conflicting_columns(result_df)
    ]
    assert_rows_equal(actual, brute_force.find_repeated_bytes(rows, threshold))


def test_matches_do_not_cross_document_boundaries(documents):
    text = random_text(Random(0), 100).encode().hex()[:300]
    result_df = remove_repeated_bytes(
        documents([(1, text[:170]), (2, text[170:]), (3, text)]).coalesce(1)
    )
    assert_rows_equal(
        result_df.select("n_bytes", "removed_spans").collect(),
        [(170, []), (130, []), (300, [])],
    )


def test_empty_table(documents):
    assert remove_repeated_bytes(documents([])).isEmpty()


def test_rejects_threshold_below_minimum(documents):
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_bytes(documents([]), threshold=8)
