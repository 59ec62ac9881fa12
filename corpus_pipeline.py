"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
stages but the last preserve the input columns, including extra ones, without name collisions. Every stage processes
long texts without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from parcelhouse.llm.boilerplate_lines import remove_boilerplate_lines
from parcelhouse.llm.decontamination import BenchmarkIndex
from parcelhouse.llm.frames import ColumnAliases
from parcelhouse.llm.jaccard_join import drop_near_duplicates
from parcelhouse.llm.packing import pack_documents
from parcelhouse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from parcelhouse.llm.queries import default_tokenizer, read_table
from parcelhouse.llm.workspace import Workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from ``labels``.

    Null and empty texts are dropped. Only the text is checked; duplicates and nulls in other columns have no effect.
    """
    aliases = ColumnAliases(docs, doc_id="doc_id", text="text")
    rules = learn_quality_rules(aliases.rows, read_table(spark, sf_dir, "labels"))
    return aliases.restore(apply_quality_rules(aliases.rows, rules).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from ``text`` and recompute ``n_chars``.

    No rows are dropped. Null texts and texts with a null source are unchanged, and duplicate rows are counted once.
    """
    aliases = ColumnAliases(docs, text="text", source="source", n_chars="n_chars")
    cleaned_df = remove_boilerplate_lines(aliases.rows).withColumn(
        "text", col("kept_text")
    )
    return aliases.restore(
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates.

    Identical rows are deduplicated. Rows with no id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full.

    Null and empty texts are kept. Only the text is checked; duplicates and nulls in other columns have no effect.
    """
    return BenchmarkIndex(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in the packed 1,024-token sequences.

    All rows are packed, including duplicates. A null or empty text produces only the end token.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to ``documents``. Each result is written to shared storage and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.discard_all_but(docs)
    return docs
