"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcelhouse.llm.queries import default_tokenizer, read_table
from parcelhouse.session import materialize
from parcelhouse.sources.seeds import create_inline_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    random_text,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}

RNG = Random(0)
CLEAN_TEXTS = dict(enumerate(random_text(RNG, size) for size in [300] * 7 + [20_000]))
QUESTION = random_text(RNG, 12)
ROWS = [
    *(
        (doc_id, f"{text}\nSubscribe now", "xx", "site")
        for doc_id, text in [*CLEAN_TEXTS.items(), (1, CLEAN_TEXTS[1])]
    ),
    (None, random_text(RNG, 60), None, None),
    (10, None, "xx", "site"),
    (11, "", "xx", "site"),
    *((doc_id, random_text(RNG, 80).upper(), "xx", "site") for doc_id in range(12, 17)),
    (20, replace_random_words(RNG, CLEAN_TEXTS[0], 1), "xx", None),
    (30, f"{random_text(RNG, 60)} {QUESTION}", "xx", "other"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [(*row, None) for row in ROWS],
        "labels": [(doc_id, int(doc_id < 10)) for doc_id in range(16)],
        "benchmark": [(1, QUESTION)],
    }
    for name, rows in tables.items():
        create_inline_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_cleans_documents_and_preserves_schema(spark, corpus_dir):
    docs = add_conflicting_columns(read_table(spark, corpus_dir, "documents"), "kept")
    expected_ids = [row[:1] for row in ROWS]
    expected_dtypes = docs.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(10, 17), [], [1, 20], [30]]
    ):
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        for doc_id in dropped_ids:
            expected_ids.remove((doc_id,))
        assert (
            collect_sorted(docs, "doc_id") == sort_rows(expected_ids)
            and docs.dtypes == expected_dtypes
        )
    for doc_id, text, _, _, n_chars, *extra_values in docs.filter(
        "doc_id IS NOT NULL"
    ).collect():
        assert (text, n_chars, extra_values) == (
            CLEAN_TEXTS[doc_id],
            len(CLEAN_TEXTS[doc_id]),
            [*CONFLICTING_COLUMNS, "kept"],
        )


def test_run_packs_retained_documents(spark, corpus_dir):
    chunks = corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect()
    assert {chunk.doc_id for chunk in chunks} == {*CLEAN_TEXTS, None}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in CLEAN_TEXTS.items():
        token_ids = b"".join(
            chunk.token_ids for chunk in chunks if chunk.doc_id == doc_id
        )
        assert tokenizer.decode(np.frombuffer(token_ids, "<u4")[:-1].tolist()) == text


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name):
    empty_df = read_table(spark, corpus_dir, "documents").filter("doc_id < 0")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus_dir).isEmpty()
