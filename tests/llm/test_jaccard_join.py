from random import Random

import pytest

from parcelhouse.llm import jaccard_join
from parcelhouse.llm.components import connected_components
from parcelhouse.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from parcelhouse.llm.workspace import Workspace
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows


def test_groups_match_brute_force(documents, corpus):
    groups = find_near_duplicate_groups(
        add_conflicting_columns(documents(corpus), "n_shingles"), block_bytes=2000
    )
    assert_rows(groups, brute_force.near_duplicate_groups(corpus))


@pytest.mark.parametrize(
    ("threshold", "pairs_per_posting"), [("0.5", 1000), ("0.6", 0)]
)
def test_groups_are_exact_when_all_shingles_are_frequent(
    documents, monkeypatch, threshold, pairs_per_posting
):
    monkeypatch.setattr(jaccard_join, "CELL_POSTINGS", 7)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_POSTING", pairs_per_posting)
    rng = Random(2)
    texts = [
        " ".join(map(str, rng.sample(range(26), rng.randint(1, 12))))
        for _ in range(300)
    ]
    rows = [*enumerate(texts), (290, texts[0]), (290, texts[1])]
    expected = brute_force.near_duplicate_groups(rows, threshold, width=1)
    assert 20 < len({component for *_, component in expected}) < 280
    assert_rows(
        find_near_duplicate_groups(documents(rows), float(threshold), width=1), expected
    )


def test_pairs_match_brute_force(documents, corpus):
    expected_edges, expected_members = brute_force.similar_pairs(corpus)
    pairs = find_similar_pairs(add_conflicting_columns(documents(corpus), "similarity"))
    assert len(expected_edges) > 10
    assert_rows(pairs.links, expected_edges)
    assert_rows(pairs.members, expected_members)


def test_pairs_are_exact_with_long_posting_lists_and_duplicates(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_POSTINGS", 7)
    rng = Random(4)
    texts = [
        " ".join(map(str, rng.sample(range(20), rng.randint(1, 14))))
        for _ in range(300)
    ]
    rows = [*enumerate(texts + texts[:1] * 200), (7, texts[290]), (7, texts[291])]
    expected_edges, expected_members = brute_force.similar_pairs(rows, "0.5", width=1)
    pairs = find_similar_pairs(documents(rows), 0.5, width=1)
    assert len(expected_edges) > 1_000
    assert_rows(pairs.links, expected_edges)
    assert_rows(pairs.members, expected_members)


def test_deduplication_keeps_one_row_per_group(documents):
    four_shingle_text = "a b c d e f g h"
    five_shingle_text = "A b c d e f g h i"
    rows = [
        (2, four_shingle_text),
        (1, five_shingle_text),
        (1, five_shingle_text),
        (3, "a b c d e f g"),
        (4, None),
        (5, None),
        (None, four_shingle_text),
    ]
    deduplicated_df = drop_near_duplicates(add_conflicting_columns(documents(rows)))
    assert_rows_equal(check_and_drop_conflicting_columns(deduplicated_df), rows[2:])


def test_empty_table(documents):
    assert find_near_duplicate_groups(documents([])).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(documents([])))


def test_connected_components_of_long_path_and_star_with_max_id_center(spark, table):
    path = Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, node) for node in range(100, 120)),
        (7, 7),
        (300, 300),
    ]
    roots = connected_components(
        table("one int, other int", *edges), Workspace(spark, "components")
    )
    assert_rows(
        roots,
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in [*range(101, 120), 199]),
        ],
    )
