"""Minimum bin slack packing. Planning uses a length histogram, so its cost is independent of corpus size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

_TOLERANCES_PER_MILLE = (0, 2, 5, 10, 20, 40)


class BinPattern(NamedTuple):
    """The item ``lengths`` packed into one bin, and the number of ``bins`` that use this pattern."""

    lengths: tuple[int, ...]
    bins: int


def solve_subset_sum(
    histogram: Mapping[int, int], capacity: int, tolerance: int = 0
) -> list[int]:
    """Select the lengths from ``histogram`` with the largest sum that fits in ``capacity``.

    Reachable sums are tracked in a bitset, where bit ``s`` represents the sum ``s``. Lengths are added in descending
    order until a sum is within ``tolerance`` of the capacity, which saves short items for gaps only they can fill.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable = 1
    steps = []
    for length in sorted(
        (length for length in histogram if length <= capacity), reverse=True
    ):
        for _ in range(min(histogram[length], capacity // length)):
            steps.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> max(capacity - tolerance, 0):
            break
    remaining = reachable.bit_length() - 1
    selected = []
    for length, previous_reachable in reversed(steps):
        if not previous_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]


def _fill_bins(
    histogram: Mapping[int, int], capacity: int, tolerance: int
) -> list[BinPattern]:
    available, patterns = +Counter(histogram), []
    while available:
        longest = max(available)
        candidates = {**available, longest: available[longest] - 1}
        pattern_counts = Counter(
            [longest, *solve_subset_sum(candidates, capacity - longest, tolerance)]
        )
        n_bins = min(
            available[length] // count for length, count in pattern_counts.items()
        )
        patterns.append(BinPattern(tuple(pattern_counts.elements()), n_bins))
        available -= Counter(
            {length: count * n_bins for length, count in pattern_counts.items()}
        )
    return patterns


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Plan a packing that fills each bin with the longest remaining item and the best-fitting subset of the rest.

    A pattern remains the best fit until one of its lengths runs out, so it is computed once and reused. Requiring
    exact fits can exhaust the short items too early, so several slack tolerances are tried and the plan with the
    fewest bins is returned.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    tolerances = sorted(
        {capacity * per_mille // 1000 for per_mille in _TOLERANCES_PER_MILLE}
    )
    plans = (_fill_bins(histogram, capacity, tolerance) for tolerance in tolerances)
    return min(plans, key=lambda patterns: sum(pattern.bins for pattern in patterns))
