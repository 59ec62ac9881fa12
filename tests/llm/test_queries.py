"""Tests for the corpus queries on the sample tables."""

from hashlib import sha256

import pytest

from parcelhouse.llm import queries, queries_sql
from parcelhouse.llm.workspace import Workspace
from tests.llm import brute_force
from tests.support import assert_matches_sql, assert_rows, plan_of, collect_sorted


@pytest.fixture(scope="module")
def sample(spark, small_feeds):
    return collect_sorted(
        queries.read_table(spark, small_feeds, "documents"), "doc_id", "text"
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the query plan of every DataFrame passed to ``Workspace.store`` during the test."""
    plans, original_store = [], Workspace.store

    def capture_plans_and_store(workspace, *dfs):
        plans.extend(map(plan_of, dfs))
        return original_store(workspace, *dfs)

    monkeypatch.setattr(Workspace, "store", capture_plans_and_store)
    return plans


def assert_native(*plans):
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "RDD", "NestedLoop")
        if operator in "".join(plans)
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.site_line_dedup, queries_sql.SITE_LINE_DEDUP),
        (queries.benchmark_decontamination, queries_sql.BENCHMARK_DECONTAMINATION),
        (queries.quality_decision_list, queries_sql.QUALITY_COUNTS),
    ],
    ids=["lines", "benchmark", "quality"],
)
def test_native_query_matches_reference_sql(
    spark, small_feeds, stored_plans, query, statement
):
    result = query(spark, small_feeds)
    assert_matches_sql(result.drop("kept", "rejected_by"), statement, small_feeds)
    assert_native(plan_of(result), *stored_plans)


def test_substring_dedup_matches_reference_sql(spark, small_feeds):
    assert_matches_sql(
        queries.substring_dedup(spark, small_feeds),
        queries_sql.SUBSTRING_DEDUP,
        small_feeds,
    )


def test_checksum_of_retained_words_ignores_whitespace(spark, documents, folder):
    documents([(1, "\x0b a\fb \r\n\tc\x0bd\n"), (2, None), (3, " \n")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert_matches_sql(
        queries.substring_dedup(spark, folder), queries_sql.SUBSTRING_DEDUP, folder
    )


def test_jaccard_join_matches_brute_force(spark, small_feeds, sample):
    assert_rows(
        queries.adaptive_jaccard_join(spark, small_feeds),
        brute_force.near_duplicate_groups(sample),
    )


def test_suffix_array_dedup_matches_brute_force(spark, small_feeds, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.find_repeated_bytes(
            sample, 200
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, small_feeds), expected)


def test_packing_efficiency_exceeds_99_percent(spark, medium_feeds):
    sequences = (
        queries.min_slack_packing(spark, medium_feeds)
        .groupBy("sequence_id")
        .sum("length")
    )
    lengths = [length for _, length in sequences.collect()]
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)


def test_language_id_accuracy_on_held_out_documents(spark, medium_feeds):
    predictions = queries.cross_parsing_language_id(spark, medium_feeds).where(
        "held_out"
    )
    joined_df = predictions.join(
        queries.read_table(spark, medium_feeds, "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_detects_license_iff_document_has_notice(
    spark, small_feeds, sample, stored_plans
):
    result = queries.license_scan(spark, small_feeds)
    expected_ids = [
        (doc_id,)
        for doc_id, text in sample
        if "License" in text or "rights reserved" in text
    ]
    assert_rows(result.where("license <> 'unknown'").select("doc_id"), expected_ids)
    assert_native(plan_of(result), *stored_plans)


def test_every_page_is_allowed_or_blocked(spark, small_feeds):
    classified_df = queries.url_verdicts(spark, small_feeds).where(
        "verdict IN ('allow', 'block')"
    )
    assert collect_sorted(classified_df, "page_id") == collect_sorted(
        queries.read_table(spark, small_feeds, "pages"), "page_id"
    )
