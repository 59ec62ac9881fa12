"""Queries that run the corpus operators with production parameters, as functions of ``(spark, data_dir)``.

When an operator returns text or token ids, its query reports checksums so that runs are easy to compare.
``data_dir`` contains the following tables, each stored as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
- ``labels``: ``doc_id`` and ``quality``, which is 0 for a bad document
- ``benchmark``: ``item_id`` and ``text``
- ``pages``: ``page_id`` and ``url``
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, expr, lit, regexp_replace, sha2, trim

from parcelhouse.llm.boilerplate_lines import remove_boilerplate_lines
from parcelhouse.llm.decontamination import BenchmarkIndex
from parcelhouse.llm.jaccard_join import find_near_duplicate_groups
from parcelhouse.llm.language_id import identify_languages, train_language_id_model
from parcelhouse.llm.licenses import scan_licenses, train_license_model
from parcelhouse.llm.packing import pack_documents
from parcelhouse.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from parcelhouse.llm.repeated_windows import remove_repeated_windows
from parcelhouse.llm.suffix_ranks import remove_repeated_bytes
from parcelhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from parcelhouse.sources.feeds import feed_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(feed_path(data_dir, name))


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _total_span_length(spans_column: str) -> Column:
    return expr(
        f"aggregate({spans_column}, 0L, (sum, span) -> sum + span.end - span.start)"
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "n_lines", "n_removed", "kept_text")


def min_slack_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk."""
    chunks_df = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def cross_parsing_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on 75% of them and holding out the rest."""
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_id_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def adaptive_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that appear in an earlier document, and return word counts and checksums."""
    deduped_df = remove_repeated_windows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    checksum = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        checksum,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to a model learned from them."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_block"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word windows from the benchmark, and summarize the matched items."""
    matches_df = BenchmarkIndex(read_table(spark, data_dir, "benchmark")).find(
        read_table(spark, data_dir, "documents")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        _total_span_length("hit_spans").alias("n_hit"),
        expr("bigint(size(item_ids)) AS n_items"),
        expr("sha2(array_join(item_ids, ','), 256) AS items_sha256"),
        expr("size(hit_spans) > 0 AS contaminated"),
    )


def quality_decision_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from the labels."""
    documents = read_table(spark, data_dir, "documents")
    result_df = apply_quality_rules(
        documents, learn_quality_rules(documents, read_table(spark, data_dir, "labels"))
    )
    return result_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family and the paragraphs that contain license notices."""
    documents = read_table(spark, data_dir, "documents")
    return scan_licenses(documents, train_license_model(documents)).select(
        "doc_id", "license", "notices"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and return counts and checksums."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed_spans").alias("n_removed"),
        expr("bigint(size(removed_spans)) AS n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
