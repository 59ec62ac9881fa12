import pytest

from parcelhouse.llm.decontamination import BROADCAST_BYTES, BenchmarkIndex
from tests.llm import brute_force
from tests.llm.support import (
    assert_rows_equal,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import measure_io

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_matches_brute_force(table, documents, corpus, broadcast_bytes):
    reformatted_suffixes = [
        (doc_id, "-".join(brute_force.words(text)[-14:]).title())
        for doc_id, text in corpus[::3]
    ]
    suffixes = [
        (doc_id + 90, " ".join(brute_force.words(text)[-30:]))
        for doc_id, text in corpus[:-3]
    ]
    items = [
        *reformatted_suffixes,
        *suffixes,
        *suffixes,
        (9, "ab AB"),
        (10, "ab ab"),
        (None, "one"),
        (11, "?!"),
        (12, None),
        (13, "k"),
    ]
    index = BenchmarkIndex(table(ITEMS_SCHEMA, *items), broadcast_bytes=broadcast_bytes)
    actual = check_and_drop_conflicting_columns(
        index.find(add_conflicting_columns(documents(corpus), "n_words"))
    )
    assert_rows_equal(
        [(doc_id, *result) for doc_id, _, *result in actual],
        brute_force.find_contamination(corpus, items, 10),
    )


def test_removes_contaminated_spans_or_documents(table, documents):
    index = BenchmarkIndex(table(ITEMS_SCHEMA, (1, "a b c d")), width=3)
    expected = [
        (1, "  Keep, A-b  c!\nthis; b c d", "  Keep, this; "),
        (1, "a b d", "a b d"),
        (None, "(a b c d) x", "(x"),
        (None, None, None),
        (2, "", ""),
    ]
    df = add_conflicting_columns(documents([row[:2] for row in expected]))
    assert_rows_equal(
        check_and_drop_conflicting_columns(index.remove_spans(df)), expected
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(index.drop_documents(df)),
        [row[:2] for row in expected if row[1] == row[2]],
    )


@pytest.mark.parametrize(
    "clean", [BenchmarkIndex.drop_documents, BenchmarkIndex.remove_spans]
)
def test_clean_texts_are_not_shuffled_when_matches_cannot_be_broadcast(
    spark, table, no_broadcast, clean
):
    index = BenchmarkIndex(table(ITEMS_SCHEMA, (1, "a b c")))

    def measure_shuffle_bytes(n_rows):
        df = spark.range(0, n_rows, 1, 2).selectExpr(
            "id AS doc_id", "if(id < 50, 'a b c', md5(string(id))) AS text"
        )
        return measure_io(
            spark, clean(index, df).write.format("noop").mode("append").save
        )[1]

    assert measure_shuffle_bytes(20_000) <= 1.2 * measure_shuffle_bytes(2_000)


def test_empty_tables(table, documents):
    assert BenchmarkIndex(table(ITEMS_SCHEMA)).find(documents([(1, "a b")])).first()[
        2:
    ] == (2, [], [])
    assert BenchmarkIndex(table(ITEMS_SCHEMA, (1, "a"))).find(documents([])).isEmpty()
