"""Vectorised NumPy and Arrow operations on the few megabytes of text that a task processes at a time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + _GOLDEN
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def digest(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a fast unsigned hash of each row of 64-bit columns. Only the high bits are well distributed."""
    hashes = columns[0].view(np.uint64) * _GOLDEN
    for column in columns[1:]:
        hashes ^= hashes >> 32
        hashes += column.view(np.uint64)
        hashes *= _MIX_1
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


class Groups(NamedTuple):
    """Groups of equal rows: ``order`` holds row indices stably sorted by group, and ``bounds`` the group offsets."""

    order: np.ndarray
    bounds: np.ndarray

    def firsts(self) -> np.ndarray:
        """Return the index of the first row in each group."""
        return self.order[self.bounds[:-1]]

    def sizes(self) -> np.ndarray:
        """Return the number of rows in each group."""
        return np.diff(self.bounds)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate the values of each group with ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.bounds[:-1])

    def numbers(self) -> np.ndarray:
        """Return the group id of each row."""
        group_ids = np.empty_like(self.order)
        group_ids[self.order] = np.repeat(np.arange(len(self.bounds) - 1), self.sizes())
        return group_ids


def group_rows(columns: Sequence[np.ndarray]) -> Groups:
    """Group the rows of 64-bit columns by exact equality.

    Sorting hashes with the row index packed into their low bits is many times faster than an indirect sort of the
    columns, so the indirect sort is only used to resolve hash collisions.
    """
    n_rows = len(columns[0])

    def mark_boundaries(order: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(n_rows + 1, bool)
        is_boundary[[0, n_rows]] = True
        for column in columns:
            ordered = column[order]
            is_boundary[1:-1] |= ordered[1:] != ordered[:-1]
        return is_boundary

    index_mask = np.uint64((1 << n_rows.bit_length()) - 1)
    sort_keys = digest(columns)
    sort_keys &= ~index_mask
    sort_keys |= np.arange(n_rows, dtype=np.uint64)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    sort_keys |= index_mask
    is_boundary = mark_boundaries(order)
    collisions = sort_keys[1:][is_boundary[1:-1] & (sort_keys[1:] == sort_keys[:-1])]
    if len(collisions):
        has_collision = np.isin(sort_keys, np.unique(collisions))
        rows = order[has_collision]
        order[has_collision] = rows[
            np.lexsort(
                [*(column[rows] for column in columns), sort_keys[has_collision]]
            )
        ]
        is_boundary = mark_boundaries(order)
    return Groups(order, np.flatnonzero(is_boundary))


class Spans(NamedTuple):
    """Half-open intervals in ascending order. ``rows`` holds the index of the row containing each interval."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def merged(self) -> Spans:
        """Merge overlapping or adjacent intervals within each row."""
        max_ends = np.maximum.accumulate(self.ends)
        is_boundary = np.ones(len(max_ends) + 1, bool)
        is_boundary[1:-1] = (self.starts[1:] > max_ends[:-1]) | (
            self.rows[1:] != self.rows[:-1]
        )
        return Spans(
            self.rows[is_boundary[:-1]],
            self.starts[is_boundary[:-1]],
            max_ends[is_boundary[1:]],
        )

    def by_row(self, offsets: np.ndarray) -> pa.ListArray:
        """Return a ``SPANS_TYPE`` column with positions relative to the start of each row."""
        row_starts = offsets[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - row_starts, self.ends - row_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(len(offsets))), spans
        )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack values into a binary column, with one row per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class TextBuffer(NamedTuple):
    """The contiguous bytes of a string or binary column, with row offsets in ``bounds``. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a view of an Arrow column's bytes."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def eight_bytes(self) -> np.ndarray:
        """Read a little-endian 64-bit integer at every byte position, zero-padding past the last row."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<i8", padded, strides=(1,))

    def portions(self, chunk_bytes: int) -> np.ndarray:
        """Return the row indices that split the texts into chunks of about ``chunk_bytes`` bytes."""
        return np.flatnonzero(
            np.diff(self.bounds[:-1] // chunk_bytes, prepend=-1, append=-1)
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def without(self, spans: Spans) -> pa.BinaryArray:
        """Return the rows with the given byte spans removed. The spans must be disjoint."""
        edges = np.column_stack([spans.starts, spans.ends]).ravel()
        run_lengths = np.diff(edges, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_before = lengths_to_offsets(spans.ends - spans.starts)[
            np.searchsorted(spans.rows, np.arange(len(self.bounds)))
        ]
        return pack_binary(self.data[keep_mask], self.bounds - removed_before)


def unpack_binary(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack a column created by ``pack_binary`` into a flat array of 64-bit integers."""
    return TextBuffer.of(column).data.view(np.int64)


class Words(NamedTuple):
    """Words split on ASCII whitespace: each word's byte offset and hash, with row offsets in ``bounds``."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> Words:
        """Split texts into words and hash each word eight bytes at a time."""
        is_word_byte = (texts.data != 0x20) & (
            (texts.data < 0x09) | (texts.data > 0x0D)
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        byte_windows = texts.eight_bytes()

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = (
                byte_windows[positions].view(np.uint64)
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            return mix64(chunks + bytes_left.view(np.uint64) * _MIX_2)

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return cls(starts, hashes, np.searchsorted(starts, texts.bounds))

    def rabin_karp(
        self, starts: np.ndarray, ends: np.ndarray, base: int = int(_MIX_1)
    ) -> np.ndarray:
        """Compute the polynomial hash, modulo 2**64, of each word window ``[start, end)``. ``base`` must be odd.

        Prefix sums replace the rolling update, so the cost of a window is independent of its width.
        """
        n_words = len(self.hashes)
        powers = np.cumprod(np.full(n_words + 1, base, np.uint64))
        inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(self.hashes.view(np.uint64) * inverse_powers, out=prefix_sums[1:])
        return ((prefix_sums[ends] - prefix_sums[starts]) * powers[ends]).view(np.int64)
