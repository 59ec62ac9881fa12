"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, ICML 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Sample = Mapping[str, np.ndarray]

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


class Condition(NamedTuple):
    """A comparison of a statistic with a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


class Rule(NamedTuple):
    """Rejects the rows that meet all of its conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def covers(self, statistics: Sample | Mapping[str, Column]) -> np.ndarray | Column:
        """Return whether each row matches the rule. Accepts NumPy arrays or Spark columns."""
        predicates = (
            _COMPARISONS[op](statistics[name], threshold)
            for name, op, threshold in self.conditions
        )
        return reduce(operator.and_, predicates)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first rule a row matches, or null if none does."""
    columns = {
        condition.statistic: col(condition.statistic)
        for rule in rules
        for condition in rule.conditions
    }
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(columns), str(rule))
    return case_expr


def _find_best_condition(
    sample: Sample, is_bad: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Find the condition with the highest FOIL gain on the rows in ``mask``. Ties go to the widest relative margin."""
    n_rows, n_bad = mask.sum(), is_bad[mask].sum()
    best, best_score = None, (0.0, np.inf)
    for name, column in sample.items():
        values, inverse = np.unique(column[mask], return_inverse=True)
        n_below, n_bad_below = (
            np.cumsum(np.bincount(inverse, weights))[:-1]
            for weights in (None, is_bad[mask])
        )
        for op, n_covered, true_positives in (
            ("<=", n_below, n_bad_below),
            (">", n_rows - n_below, n_bad - n_bad_below),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) * n_rows / (n_covered * n_bad)
            )
            if len(gains):
                low, high = values[gains.argmax() :][:2]
                score = (round(gains.max(), 9), (high - low) / (abs(high) + abs(low)))
                if score > best_score:
                    best = Condition(name, op, float(low + high) / 2)
                    best_score = score
    return best


def _grow_rule(sample: Sample, is_bad: np.ndarray, mask: np.ndarray) -> Rule:
    """Add conditions until the rule covers only bad rows or no condition has a positive gain."""
    rule = Rule(())
    while not is_bad[mask].all() and (
        condition := _find_best_condition(sample, is_bad, mask)
    ):
        rule = Rule((*rule.conditions, condition))
        mask = mask & rule.covers(sample)
    return rule


def _prune_rule(
    rule: Rule, sample: Sample, is_bad: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule with the fewest errors on the rows in ``mask``."""
    prefixes = [
        Rule(rule.conditions[: index + 1]) for index in range(len(rule.conditions))
    ]
    return min(
        prefixes, key=lambda prefix: (prefix.covers(sample) != is_bad)[mask].sum()
    )


def learn_rules(
    sample: Sample,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.002,
) -> list[Rule]:
    """Learn rules that predict the ``is_bad`` labels. The sample must be in random order.

    Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the rest. Learning stops at
    the first rule with precision below ``min_precision``, or whose true positives number fewer than two or less than
    the fraction ``min_support`` of the sample. This prevents fitting rules to label noise.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while is_bad[uncovered].any():
        # Stratified split: hold out every third row of each class for pruning.
        holdout = uncovered & (
            np.where(
                is_bad, np.cumsum(is_bad & uncovered), np.cumsum(~is_bad & uncovered)
            )
            % 3
            == 0
        )
        unpruned_rule = _grow_rule(sample, is_bad, uncovered & ~holdout)
        if not unpruned_rule.conditions:
            break
        rule = _prune_rule(unpruned_rule, sample, is_bad, holdout)
        covered = uncovered & rule.covers(sample)
        if is_bad[covered].sum() < max(
            2, min_support * len(is_bad), min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules
