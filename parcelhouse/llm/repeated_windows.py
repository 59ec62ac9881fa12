"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from parcelhouse.llm.arrays import SPANS_TYPE, Spans, TextBuffer, Words, concat_ranges
from parcelhouse.llm.blocks import (
    BLOCK_BYTES,
    KeyValueBatch,
    KeyAggregator,
    extend_by_block,
    store_in_blocks,
    total,
)
from parcelhouse.llm.frames import ColumnAliases
from parcelhouse.llm.workspace import Workspace

_MIN_DOCUMENT_ID_AGG = KeyAggregator(np.minimum)
_PARTITION_HASH_BASE = 0xD6E8FEB86659FD93
_BYTES_PER_WORD = 6


def _windows(
    rows: pa.Table | pa.RecordBatch, words: Words, width: int
) -> tuple[Spans, KeyValueBatch]:
    """Return the span and the (hash, document id) entry of every word window in ``rows``."""
    window_counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    windows = Spans(
        np.repeat(np.arange(len(rows)), window_counts), starts, starts + width
    )
    doc_ids = rows["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    return windows, KeyValueBatch(
        [words.rabin_karp(windows.starts, windows.ends)],
        np.repeat(doc_ids, window_counts),
    )


def _build_window_entries(width: int, rows: pa.RecordBatch) -> KeyValueBatch:
    words = Words.of(TextBuffer.of(rows["text"]))
    windows, entries = _windows(rows, words, width)
    return entries._replace(
        routes=words.rabin_karp(windows.starts, windows.ends, _PARTITION_HASH_BASE)
    )


def _remove_duplicate_spans(width: int, block: pa.Table, replies: pa.Table) -> list:
    texts = TextBuffer.of(block["text"])
    words = Words.of(texts)
    windows, entries = _windows(block, words, width)
    duplicate_indices = np.flatnonzero(
        entries.values > _MIN_DOCUMENT_ID_AGG.resolve(entries, replies).values
    )
    removed = Spans(*(field[duplicate_indices] for field in windows)).merged()
    next_starts = np.append(words.starts, len(texts.data))[removed.ends]
    byte_spans = Spans(
        removed.rows,
        words.starts[removed.starts],
        np.minimum(next_starts, texts.bounds[removed.rows + 1]),
    )
    return [
        np.diff(words.bounds),
        removed.by_row(words.bounds),
        texts.without(byte_spans),
    ]


def remove_repeated_windows(
    documents: DataFrame,
    width: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    passes: int = 2,
) -> DataFrame:
    """Remove every window of ``width`` consecutive words that also appears in a document with a smaller integer id.

    Words are delimited by ASCII whitespace, and windows are matched against the original input. Adds ``n_words``,
    ``removed_spans`` (maximal half-open intervals of zero-based word indices) and ``kept_text`` (the text without the
    removed words and their trailing whitespace).

    Null text stays null and has no words. Text with fewer than ``width`` words is unchanged, and long text is not
    truncated. A null id is treated as the largest id. Windows are not deduplicated within a single text or between
    rows with the same id, such as duplicate rows. Empty input returns an empty result. Output columns overwrite input
    columns of the same name, and all others pass through.

    Two windows are considered equal if they share a 64-bit hash and a bucket assigned by a second hash. The bucket
    count scales with the corpus, so the false positive rate is about one window in 10**13 at any size. The hashes are
    larger than the text, so their aggregation is split into ``passes`` passes, each shuffling only its own subset.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    aliases = ColumnAliases(documents, id=id_column, text=text_column)
    workspace = Workspace(documents.sparkSession, "repeated-windows")
    blocks = store_in_blocks(aliases.rows, workspace, block_bytes)
    estimated_windows = total(blocks, "n_bytes") // _BYTES_PER_WORD
    min_doc_ids = _MIN_DOCUMENT_ID_AGG.across_blocks(
        blocks.select("block", "id", "text"),
        partial(_build_window_entries, width),
        estimated_windows,
        workspace,
        passes,
    )
    added_schema = f"n_words bigint, removed_spans {SPANS_TYPE}, kept binary"
    deduped_df = extend_by_block(
        blocks, min_doc_ids, partial(_remove_duplicate_spans, width), added_schema
    )
    result_df = deduped_df.withColumn(
        "kept_text", when(col("text").isNotNull(), col("kept").cast("string"))
    )
    return aliases.restore(result_df, "n_words", "removed_spans", "kept_text")
