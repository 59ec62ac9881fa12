"""Ziv-Merhav cross-parsing: greedily split a text into the longest phrases that occur in a sample."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from parcelhouse.llm.arrays import TextBuffer, lengths_to_offsets

_LANE_BYTES = 256
_WARMUP_BYTES = 32

_PADDING, _UNKNOWN = 0, 1


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the per-state transitions of the suffix automaton, which matches exactly the substrings of ``sample``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """A sample's suffix automaton as a transition table, where a byte that cannot extend the match starts a new phrase.

    Each entry is twice the row offset of the next state, plus 1 at a phrase boundary. State 0 is only entered on a
    byte that is absent from the sample, and from there any byte starts a new phrase.
    """

    def __init__(self, sample: bytes):
        alphabet = sorted(set(sample))
        self._symbols = np.full(256, _UNKNOWN, np.uint8)
        self._symbols[alphabet] = np.arange(len(alphabet)) + _UNKNOWN + 1
        transitions = build_suffix_automaton(sample.translate(self._symbols))
        width = len(alphabet) + _UNKNOWN + 1

        states = np.repeat(
            np.arange(len(transitions)), [len(row) for row in transitions]
        )
        symbols = np.fromiter(
            (symbol for row in transitions for symbol in row), np.int32
        )
        targets = (
            2
            * width
            * np.fromiter(
                (target for row in transitions for target in row.values()), np.int32
            )
        )
        table = np.ones((len(transitions), width), np.int32)
        from_root = states == 0
        table[0, symbols[from_root]] += targets[from_root]
        table[1:] = table[0]
        table[states[~from_root], symbols[~from_root]] = targets[~from_root]
        table[:, _PADDING] = 2 * width * np.arange(len(transitions))
        self._table = table.ravel()

    def count_phrases(self, texts: TextBuffer) -> np.ndarray:
        """Count the phrases in each full text. A byte that is absent from the sample counts as its own phrase.

        Texts are split into fixed-size lanes that are parsed in lockstep. Each lane's start state is predicted from the
        tail of the previous lane. The few mispredictions are reparsed sequentially, for at most three parses per byte.
        """
        lanes, lane_offsets = self._lanes(texts)
        continues_text = np.ones(len(lanes) + 1, bool)
        continues_text[lane_offsets] = False
        continuations = np.flatnonzero(continues_text)

        start_states = np.zeros(len(lanes), np.int32)
        start_states[continuations], _ = self._parse(
            lanes[continuations - 1, -_WARMUP_BYTES:], start_states[continuations]
        )
        end_states, phrase_counts = self._parse(lanes, start_states)
        for lane in continuations[
            start_states[continuations] != end_states[continuations - 1]
        ]:
            while continues_text[lane] and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = self._parse_alone(
                    lanes[lane], int(start_states[lane])
                )
                lane += 1
        return np.diff(lengths_to_offsets(phrase_counts)[lane_offsets])

    def _lanes(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' symbols as padded fixed-size lanes, and the lane offsets of each text."""
        sizes = np.diff(texts.bounds)
        padding = -sizes % _LANE_BYTES
        is_text = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([sizes, padding]).ravel(),
        )
        symbols = np.full(len(is_text), _PADDING, np.uint8)
        symbols[is_text] = np.frombuffer(
            texts.data.tobytes().translate(self._symbols), np.uint8
        )
        return symbols.reshape(-1, _LANE_BYTES), lengths_to_offsets(
            (sizes + padding) // _LANE_BYTES
        )

    def _parse_alone(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self._table), 0
        for symbol in lane.tobytes():
            entry = table[state + symbol]
            state = entry >> 1
            phrase_count = phrase_count + (entry & 1)
        return state, phrase_count

    def _parse(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(states)
        for symbols in np.ascontiguousarray(lanes.T):
            entries = self._table.take(states + symbols)
            phrase_counts += entries & 1
            states = entries >> 1
        return states, phrase_counts


@lru_cache(maxsize=1)
def parsers_for(samples: tuple[bytes, ...]) -> list[CrossParser]:
    """Return one parser per sample, cached for reuse by all tasks in this process."""
    return [CrossParser(sample) for sample in samples]
