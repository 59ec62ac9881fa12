"""Brute-force reference implementations of the exact operators. Documents are lists of ``(id, text)``."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(items, width):
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def positions_to_spans(positions):
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def covered_positions(items, width, is_match):
    match_starts = (
        start for start, window in enumerate(windows(items, width)) if is_match(window)
    )
    return {
        pos
        for start, end in positions_to_spans(match_starts)
        for pos in range(start, end + width - 1)
    }


def repeated_windows(documents, width):
    """Yield the id, word count, removed spans and retained words of each document."""
    min_doc_ids = {}
    for doc_id, text in documents:
        for window in windows(words(text), width):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    for doc_id, text in documents:
        sort_key = math.inf if doc_id is None else doc_id
        removed = covered_positions(
            words(text), width, lambda window: min_doc_ids[window] < sort_key
        )
        yield doc_id, len(words(text)), positions_to_spans(removed), [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]


def find_repeated_bytes(documents, threshold):
    """Yield the id, byte count, removed spans and retained bytes of each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        window for _, text in encoded_docs for window in windows(text, threshold)
    )
    for doc_id, text in encoded_docs:
        removed = covered_positions(text, threshold, lambda window: counts[window] > 1)
        yield doc_id, len(text), positions_to_spans(removed), bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )


def shingle_set(text, width):
    tokens = words((text or "").translate(_LOWER))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def similar_pairs(documents, threshold="0.8", width=5):
    """Return the edges between representatives with their Jaccard similarity, and each row's id and representative."""
    shingle_sets = [
        (doc_id, frozenset() if doc_id is None else shingle_set(text, width))
        for doc_id, text in documents
    ]
    representatives, edges = {}, {}
    for doc_id, shingles in shingle_sets:
        if shingles:
            representatives[shingles] = min(
                representatives.get(shingles, doc_id), doc_id
            )
    for (left_set, left_id), (right_set, right_id) in combinations(
        sorted(representatives.items(), key=lambda pair: pair[1]), 2
    ):
        similarity = Fraction(len(left_set & right_set), len(left_set | right_set))
        if left_id != right_id and similarity >= Fraction(threshold):
            edges[left_id, right_id] = max(
                edges.get((left_id, right_id), 0), float(similarity)
            )
    members = [
        (doc_id, representatives.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets
    ]
    return [(*pair, similarity) for pair, similarity in edges.items()], members


def near_duplicate_groups(documents, threshold="0.8", width=5):
    """Return the id, distinct shingle count and connected component of each document."""
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in documents]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    min_similarity = Fraction(threshold)
    for (left_id, left_set), (right_id, right_set) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        if not left_set.isdisjoint(right_set) and len(
            left_set & right_set
        ) >= min_similarity * len(left_set | right_set):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def find_contamination(documents, items, width):
    """Yield the id, word count, contaminated spans and matching benchmark item ids of each document."""
    ngram_index = {}
    for item_id, text in items:
        for window in windows(
            tokenize_words(text), min(width, len(tokenize_words(text)) or 1)
        ):
            ngram_index.setdefault(window, set()).add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, ngram_index))
    for doc_id, text in documents:
        tokens = tokenize_words(text)
        matched_positions = set().union(
            *(
                covered_positions(tokens, size, ngram_index.__contains__)
                for size in widths
            )
        )
        matched_ids = {
            item_id
            for size in widths
            for window in windows(tokens, size)
            for item_id in ngram_index.get(window, ())
        }
        yield doc_id, len(tokens), positions_to_spans(matched_positions), sorted(
            matched_ids
        )


def quality_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    repeated = covered_positions(tokens, 3, lambda window: counts[window] > 1)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def count_phrases(text, sample):
    """Count the phrases in a greedy longest-match parse of ``text`` against ``sample``."""
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count
