"""Ordered threshold rules, learned by sequential covering and emitted as one Spark ``CASE`` expression.

Rules are grown by information gain and pruned on held-out rows, as in Cohen, "Fast Effective Rule
Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

Statistics = Mapping[str, np.ndarray]

_HOLDOUT_FRACTION = 1 / 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, statistics: Statistics) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first match rejects a row; unmatched rows are kept."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def conditions(self) -> list[str]:
        """Return each rule as a SQL predicate over the statistics, in order."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def first_match(self) -> Column:
        """Return a column with the text of each row's first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for condition in self.conditions():
            case_expr = case_expr.when(expr(condition), condition)
        return case_expr


def learn_decision_list(
    statistics: Statistics,
    labels: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 3,
    seed: int = 0,
) -> DecisionList:
    """Learn rules one at a time, removing the rows each rule covers. ``labels`` is true for rows to reject.

    Learning stops at the first rule with fewer than ``min_support`` true positives, or with precision
    below ``min_precision``, on the remaining rows.
    """
    holdout = np.random.default_rng(seed).random(len(labels)) < _HOLDOUT_FRACTION
    rules, uncovered = [], np.ones(len(labels), bool)
    while unpruned_rule := _grow_rule(statistics, labels, uncovered & ~holdout):
        rule = _prune_rule(unpruned_rule, statistics, labels, uncovered & holdout)
        rejected = uncovered & _rule_mask(rule, statistics)
        if labels[rejected].sum() < max(min_support, min_precision * rejected.sum()):
            break
        rules.append(rule)
        uncovered &= ~rejected
    return DecisionList(tuple(rules))


def _rule_mask(rule: Sequence[Condition], statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(statistics) for condition in rule])


def _grow_rule(
    statistics: Statistics, labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers no negatives or no split has positive gain."""
    rule = ()
    while 0 < labels[covered].sum() < covered.sum():
        candidates = [
            _find_best_split(name, above, values[covered], labels[covered])
            for name, values in statistics.items()
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule, covered = (*rule, condition), covered & condition.holds(statistics)
    return rule


def _find_best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, relative margin and condition of the best split on a statistic in the given direction."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    low, high = sorted(values[splits[gains.argmax()] :][:2].tolist())
    return (
        gains.max(),
        (high - low) / (abs(low) + abs(high)),
        Condition(name, above, _round_between(low, high)),
    )


def _round_between(low: float, high: float) -> float:
    """Return a threshold near the midpoint with few significant digits, to keep the rule readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 8
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _prune_rule(
    rule: tuple[Condition, ...],
    statistics: Statistics,
    labels: np.ndarray,
    holdout: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix that maximizes true positives minus false positives on the holdout set."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        return np.where(labels, 1, -1)[holdout & _rule_mask(prefix, statistics)].sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
