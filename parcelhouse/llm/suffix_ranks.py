"""Remove long byte substrings that occur more than once, using distributed prefix doubling.

The rank of a position identifies the prefix that starts there: it is the smallest position at which that prefix
occurs. The ranks of two prefixes a fixed offset apart form a pair, and equal pairs imply equal longer prefixes. Each
iteration shuffles and sorts the pairs, assigns a new rank to each group of equal pairs, and drops positions whose pair
is unique. The prefix length doubles from 8 bytes until all positions are unique or the threshold is reached. Finding
duplicates needs only these suffix array groups, not their order, so pairs are partitioned by hash rather than range.

Two optimizations reduce the cost without affecting the result:

- Positions that cannot start a duplicate are pruned first. Every substring of the threshold length contains a
  content-defined anchor, and a substring whose anchor occurs only once is unique.
- Similar text is co-located in the same block. A pair is shuffled only if both of its halves occur in other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import (
    SPANS_TYPE,
    Spans,
    TextBuffer,
    lengths_to_offsets,
    digest,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from parcelhouse.llm.blocks import (
    BLOCK_BYTES,
    KeyValueBatch,
    KeyAggregator,
    apply_by_block,
    extend_by_block,
    store_in_blocks,
    total,
)
from parcelhouse.llm.frames import ColumnAliases
from parcelhouse.llm.workspace import Workspace

MIN_THRESHOLD_BYTES = 16

_ANCHOR_COUNT_AGG = KeyAggregator(np.add)
_MIN_POSITION_AGG = KeyAggregator(np.minimum, key_columns=2)

_SEGMENTS_SCHEMA = "home bigint, source bigint, likeness bigint, text binary"
_RUN_COLUMNS = ("starts", "lengths", "ranks", "travels")
_RANKS_SCHEMA = "block bigint, n_repeated bigint, n_travelling bigint, " + ", ".join(
    f"{x} binary" for x in _RUN_COLUMNS
)

_STARTS_PER_SEGMENT = 1 << 15
_SHUFFLED_BYTES_PER_PAIR = 12
_SMALL_SHUFFLE_BYTES = 256 << 20

ArrowData = pa.Table | pa.RecordBatch


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = reducer(values[:-shift], values[shift:])
        current_width += shift
    return values


def _anchor_bytes(threshold: int) -> int:
    return threshold * 3 // 4 // 8 * 8


def _select_anchors(
    texts: TextBuffer, threshold: int
) -> tuple[np.ndarray, KeyValueBatch]:
    """Select anchors by winnowing and return their start positions and hashes.

    In each ``threshold``-byte substring, the anchor starts at the lowest-hash position that leaves room for it.
    """
    anchor_length = _anchor_bytes(threshold)
    window_size = threshold - anchor_length + 1
    byte_ngrams = texts.eight_bytes()
    position_hashes = (digest([byte_ngrams]) >> 48).astype(np.uint16)
    window_minima = _sliding_reduce(
        np.minimum, np.pad(position_hashes, window_size - 1), window_size
    )
    starts = np.flatnonzero(
        position_hashes == _sliding_reduce(np.maximum, window_minima, window_size)
    )
    starts = starts[starts + anchor_length <= texts.bounds[texts.rows_at(starts) + 1]]
    hashes = np.zeros_like(starts)
    for offset in range(0, anchor_length, 8):
        hashes = digest([hashes, byte_ngrams[starts + offset]]).view(np.int64)
    return starts, KeyValueBatch([hashes], np.ones_like(starts))


def _extract_candidate_segments(
    threshold: int, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Extract the text around repeated anchors as segments of bounded length.

    Segments overlap so that each candidate substring is fully contained in one of them.
    """
    texts = TextBuffer.of(block["text"])
    anchors, entries = _select_anchors(texts, threshold)
    is_repeated = _ANCHOR_COUNT_AGG.resolve(entries, replies).repeated
    anchors = anchors[is_repeated]
    hashes = entries.keys[0][is_repeated]
    rows = texts.rows_at(anchors)
    region_starts = np.maximum(
        anchors + _anchor_bytes(threshold) - threshold, texts.bounds[rows]
    )
    regions = Spans(
        rows, region_starts, np.minimum(anchors + threshold, texts.bounds[rows + 1])
    ).merged()

    counts = np.maximum(
        (regions.ends - regions.starts - threshold) // _STARTS_PER_SEGMENT + 1, 0
    )
    rows = np.repeat(regions.rows, counts)
    starts = np.repeat(regions.starts, counts) + _STARTS_PER_SEGMENT * concat_ranges(
        np.zeros_like(counts), counts
    )
    lengths = np.minimum(
        np.repeat(regions.ends, counts) - starts, _STARTS_PER_SEGMENT + threshold - 1
    )
    return pa.table(
        {
            "home": block["block"].to_numpy()[rows],
            "source": block["origin"].to_numpy()[rows] + starts - texts.bounds[rows],
            "likeness": np.minimum.reduceat(
                np.append(hashes, np.iinfo(np.int64).max), anchors.searchsorted(starts)
            ),
            "text": pack_binary(
                texts.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ),
        }
    )


def _build_byte_pairs(stretches: ArrowData) -> KeyValueBatch:
    """Build the initial pairs and their positions, using each raw 8-byte value as its own rank."""
    texts = TextBuffer.of(stretches["text"])
    counts = np.diff(texts.bounds) - 15
    starts = concat_ranges(texts.bounds[:-1], counts)
    byte_ngrams = texts.eight_bytes().copy()
    return KeyValueBatch(
        [byte_ngrams[starts], byte_ngrams[8:][starts]],
        concat_ranges(stretches["origin"].to_numpy(), counts),
    )


def _unpack_runs(ranked: ArrowData) -> list[np.ndarray]:
    return [unpack_binary(ranked[name]) for name in _RUN_COLUMNS]


def _build_rank_pairs(
    offset: int, ranked: ArrowData, only_travelling: bool = False
) -> KeyValueBatch:
    """Pair the rank at each position in a block with the rank ``offset`` bytes later, if neither prefix is unique.

    If ``only_travelling`` is true, use only prefixes that also occur in other blocks.
    """
    starts, lengths, ranks, cross_block = _unpack_runs(ranked)
    if only_travelling:
        starts, lengths, ranks = (
            column[cross_block > 0] for column in (starts, lengths, ranks)
        )
    # Split each run so that the paired positions of each part fall within a single run.
    ends = starts + lengths
    first_overlaps = ends.searchsorted(starts + offset, "right")
    counts = starts.searchsorted(ends + offset) - first_overlaps
    left = np.repeat(np.arange(len(starts)), counts)
    right = concat_ranges(first_overlaps, counts)
    overlap_starts = np.maximum(starts[left], starts[right] - offset)
    sizes = np.minimum(ends[left], ends[right] - offset) - overlap_starts
    positions = concat_ranges(overlap_starts, sizes)
    shifts = ranks - starts
    keys = [
        positions + np.repeat(shifts[left], sizes),
        positions + np.repeat(shifts[right] + offset, sizes),
    ]
    return KeyValueBatch(keys, positions)


def _rerank(
    pairs_of: Callable[[ArrowData], KeyValueBatch], block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return a single row with the new ranks of a block's repeated pairs.

    Ranks increase by one along a repeated substring, so they are stored as runs of consecutive values.
    """
    pairs = pairs_of(block)
    minima = _MIN_POSITION_AGG.resolve(pairs, replies)
    positions, ranks, cross_block = (
        column[minima.repeated]
        for column in (pairs.values, minima.values, minima.replied)
    )
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(positions) != 1) | (np.diff(ranks) != 1) | np.diff(cross_block)
    )
    bounds = np.flatnonzero(is_boundary)
    run_starts = bounds[:-1]
    runs = (
        positions[run_starts],
        np.diff(bounds),
        ranks[run_starts],
        cross_block[run_starts].astype(np.int64),
    )
    counts = {
        "block": block["block"][:1],
        "n_repeated": [len(positions)],
        "n_travelling": [int(cross_block.sum())],
    }
    return pa.table(
        counts
        | {
            name: pack_binary(run, np.array([0, len(run)]))
            for name, run in zip(_RUN_COLUMNS, runs)
        }
    )


def _run_prefix_doubling(
    stretches: DataFrame, threshold: int, shuffle_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return, for each block, the runs of positions whose ``threshold``-byte prefix is not unique."""

    def update_ranks(
        blocks: DataFrame,
        all_pairs_fn: Callable,
        shuffle_pairs_fn: Callable,
        n_pairs: int,
    ) -> DataFrame:
        passes = max(math.ceil(n_pairs * _SHUFFLED_BYTES_PER_PAIR / shuffle_bytes), 1)
        min_positions = _MIN_POSITION_AGG.across_blocks(
            blocks, shuffle_pairs_fn, n_pairs, workspace, passes
        )
        reranked_df = apply_by_block(
            blocks, min_positions, partial(_rerank, all_pairs_fn), _RANKS_SCHEMA
        )
        stored_df = workspace.store(reranked_df.filter("n_repeated > 0"))
        workspace.discard(min_positions)
        return stored_df

    texts = stretches.select("block", "origin", "text")
    ranked = update_ranks(
        texts,
        lambda block: _build_byte_pairs(block.sort_by("origin")),
        _build_byte_pairs,
        total(stretches, "n_bytes"),
    )
    prefix_length = MIN_THRESHOLD_BYTES
    while (
        prefix_length < threshold
        and (n_cross_block := ranked.agg(F.sum("n_travelling")).first()[0]) is not None
    ):
        offset = min(prefix_length, threshold - prefix_length)
        previous_ranks = ranked
        pairs_fn = partial(_build_rank_pairs, offset)
        ranked = update_ranks(
            previous_ranks,
            pairs_fn,
            partial(pairs_fn, only_travelling=True),
            n_cross_block,
        )
        workspace.discard(previous_ranks)
        prefix_length += offset
    return ranked


def _map_repeats_to_source(
    threshold: int, stretches: pa.Table, ranked: pa.Table
) -> pa.Table:
    """Map a block's repeated substrings back to byte ranges in the source document blocks."""
    stretches = stretches.sort_by("origin")
    origins, source_offsets, block_ids = (
        stretches[name].to_numpy() for name in ("origin", "source", "home")
    )
    starts, lengths, *_ = _unpack_runs(ranked)
    spans = Spans(
        origins.searchsorted(starts, "right") - 1,
        starts,
        starts + lengths + threshold - 1,
    ).merged()
    shifts = (source_offsets - origins)[spans.rows]
    return pa.table(
        {
            "block": block_ids[spans.rows],
            "start": spans.starts + shifts,
            "end": spans.ends + shifts,
        }
    )


def _remove_duplicate_spans(block: pa.Table, repeats: pa.Table) -> list:
    texts = TextBuffer.of(block["text"])
    origins = block["origin"].to_numpy()
    starts = repeats["start"].to_numpy()
    ends = repeats["end"].to_numpy()
    origin_order = np.argsort(origins)
    rows = origin_order[origins.searchsorted(starts, "right", origin_order) - 1]
    shifts = texts.bounds[rows] - origins[rows]
    span_order = np.argsort(starts + shifts)
    removed = Spans(
        rows[span_order], (starts + shifts)[span_order], (ends + shifts)[span_order]
    ).merged()
    return [removed.by_row(texts.bounds), texts.without(removed)]


def remove_repeated_bytes(
    documents: DataFrame,
    threshold: int = 200,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shuffle_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``threshold`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text. Substrings are matched against the original
    input and never span rows. Adds ``n_bytes``, ``removed_spans`` (maximal half-open intervals of byte offsets) and
    ``kept_bytes``, which is binary because a removal may split a character. Hash collisions cannot affect the result.

    Null text is treated as empty. Text shorter than ``threshold`` is unchanged, and long text is not truncated. Only
    the text column is compared, and duplicate rows count as separate occurrences. Empty input returns an empty result.
    Output columns overwrite input columns of the same name, and all others pass through.

    Each iteration shuffles about ``shuffle_bytes`` per pass, which defaults to the size of the corpus.
    """
    if threshold < MIN_THRESHOLD_BYTES:
        raise ValueError(f"The threshold must be at least {MIN_THRESHOLD_BYTES} bytes.")
    aliases = ColumnAliases(documents, text=text_column)
    workspace = Workspace(documents.sparkSession, "suffix-ranks")
    blocks = store_in_blocks(aliases.rows, workspace, block_bytes)
    texts = blocks.select("block", "origin", "text")
    corpus_bytes = total(blocks, "n_bytes")

    n_anchors = 2 * corpus_bytes // (threshold - _anchor_bytes(threshold))
    anchor_counts = _ANCHOR_COUNT_AGG.across_blocks(
        texts,
        lambda batch: _select_anchors(TextBuffer.of(batch["text"]), threshold)[1],
        n_anchors,
        workspace,
    )
    candidates = apply_by_block(
        texts,
        anchor_counts,
        partial(_extract_candidate_segments, threshold),
        _SEGMENTS_SCHEMA,
    )
    clustered_df = candidates.hint("rebalance", "likeness").sortWithinPartitions(
        "likeness"
    )
    # Use smaller blocks for segments because they produce one key per byte.
    segments = store_in_blocks(clustered_df, workspace, max(block_bytes // 4, 1))

    ranked = _run_prefix_doubling(
        segments,
        threshold,
        shuffle_bytes or max(corpus_bytes, _SMALL_SHUFFLE_BYTES),
        workspace,
    )
    schema = "block bigint, start bigint, end bigint"
    repeats = workspace.store(
        apply_by_block(
            segments.drop("text"),
            ranked,
            partial(_map_repeats_to_source, threshold),
            schema,
        )
    )
    workspace.discard(anchor_counts, segments, ranked)
    deduped_df = extend_by_block(
        blocks,
        repeats,
        _remove_duplicate_spans,
        f"removed_spans {SPANS_TYPE}, kept_bytes binary",
    )
    return aliases.restore(deduped_df, "n_bytes", "removed_spans", "kept_bytes")
