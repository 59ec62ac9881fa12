"""Tokenize documents and pack them into training sequences, minimizing unused capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from parcelhouse.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    group_rows,
    pack_binary,
    concat_ranges,
)
from parcelhouse.llm.bin_slack import BinPattern, plan_bins
from parcelhouse.llm.frames import ColumnAliases
from parcelhouse.llm.shipping import distribute_library
from parcelhouse.llm.tokens import encoder_for
from parcelhouse.llm.workspace import Workspace
from parcelhouse.operators.joins import lookup_join
from parcelhouse.sources.seeds import create_inline_table

_CHUNKS_SCHEMA = (
    "piece int, start bigint, length bigint, token_ids binary, task int, turn bigint"
)
_ENCODE_BATCH_BYTES = 4 << 20


def _tokenize_and_chunk(
    tokenizer: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token chunks. ``turn`` counts the earlier chunks of the same length in this ``task``."""
    encoder = encoder_for(tokenizer)
    partition_id = TaskContext.get().partitionId()
    length_counts = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        for start_row, end_row in pairwise(
            TextBuffer.of(batch["text"]).portions(_ENCODE_BATCH_BYTES)
        ):
            rows = batch[start_row:end_row]
            token_ids, offsets = encoder.encode(TextBuffer.of(rows["text"]))
            n_tokens = np.diff(offsets) + 1
            n_chunks = (n_tokens - 1) // capacity + 1
            row_indices = np.repeat(np.arange(len(rows)), n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            ends = n_tokens[row_indices] - capacity * (
                n_chunks[row_indices] - 1 - chunk_indices
            )
            lengths = np.minimum(ends, capacity)

            by_length = group_rows([lengths])
            local_ranks = np.empty_like(lengths)
            local_ranks[by_length.order] = concat_ranges(
                length_counts[lengths[by_length.firsts()]], by_length.sizes()
            )
            length_counts += np.bincount(lengths, minlength=capacity + 1)
            yield pa.record_batch(
                {
                    "id": rows["id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": pack_binary(
                        np.insert(token_ids, offsets[1:], end_id).astype("<u4"),
                        lengths_to_offsets(lengths),
                    ),
                    "task": np.full(len(lengths), partition_id, np.int32),
                    "turn": local_ranks,
                }
            )


def _build_slots(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build a lookup table of the chunk length and rank range assigned to each slot in each bin pattern."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, n_bins in patterns:
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_bins,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_bins
        first_sequence += n_bins
    schema = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, offset bigint"
    return create_inline_table(spark, rows, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and every chunk after the first is full. Returns one row per
    chunk with the document id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, ``token_ids`` (little-endian uint32), ``sequence_id`` (not consecutive) and ``offset`` (token offset in
    the sequence).

    Bin packing is planned for the whole corpus from a histogram of chunk lengths. Each chunk is then assigned a slot
    by its rank among chunks of the same length, which is computed without moving them all to a single task.

    A null or empty text becomes the single token ``end_id``. Rows with null or duplicate ids are packed normally, and
    chunks of equal length are assigned in input order. Other columns are not read. Empty input produces no chunks.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    df = ColumnAliases(documents, id=id_column, text=text_column).rows.select(
        "id", "text"
    )
    workspace = Workspace(spark, "packing")
    tokenize = partial(
        _tokenize_and_chunk,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        capacity,
        end_id,
    )
    chunks = workspace.store(
        df.mapInArrow(
            tokenize, f"id {df.schema['id'].dataType.simpleString()}, {_CHUNKS_SCHEMA}"
        )
    )

    short_chunks = chunks.filter(col("length") < capacity)
    full_chunks = chunks.filter(col("length") == capacity)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    counts = workspace.store(
        short_chunks.groupBy("length", "task")
        .count()
        .withColumn("earlier", rank_offset)
    )
    # There are fewer than ``capacity`` distinct lengths to collect, which also bounds the number of patterns.
    patterns = plan_bins(
        dict(counts.groupBy("length").sum("count").collect()), capacity
    )

    ranked = lookup_join(short_chunks, counts, ["length", "task"]).withColumn(
        "rank", expr("earlier + turn")
    )
    slots = broadcast(_build_slots(spark, patterns))
    assigned = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    packed_short = assigned.withColumn(
        "sequence_id", expr("first_sequence + rank - first_rank")
    )
    # A full chunk fills its own sequence, so it needs no shuffle.
    full_sequence_id = sum(pattern.bins for pattern in patterns) + expr(
        "shiftleft(bigint(task), 32) + turn"
    )
    packed_full = full_chunks.withColumns(
        {"sequence_id": full_sequence_id, "offset": lit(0).cast("bigint")}
    )
    columns = [
        col("id").alias(id_column),
        "piece",
        "start",
        "length",
        "token_ids",
        "sequence_id",
        "offset",
    ]
    return packed_short.select(*columns).union(packed_full.select(*columns))


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate ``pack_documents`` chunks into each sequence's ``token_ids``, with chunk ``lengths`` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids_sql = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.token_ids)) AS token_ids"
    return sequences.selectExpr(
        "sequence_id", "pieces.length AS lengths", token_ids_sql
    )
