"""Learn a decision list of threshold rules by sequential covering.

Rules are grown by information gain and pruned on a holdout set, as in
W. Cohen, "Fast effective rule induction", 1995.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction, with its match count and precision on examples no earlier rule covers."""

    conditions: tuple[Condition, ...]
    matched: int
    precision: float

    def matches(self) -> Column:
        return reduce(
            operator.and_, (c.holds(F.col(c.statistic)) for c in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    empty_case = F.when(F.lit(False), F.lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.matches(), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: np.ndarray,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    max_conditions: int = 4,
    max_attempts: int = 50,
) -> list[Rule]:
    """Learn rules that predict `is_target` from `examples`, a record array of features.

    A rule is accepted if it reaches `min_precision` both on the held-out third and overall, and
    the rows it covers are removed. If it is rejected, only its positives are removed, as noise.
    """
    rules = []
    for _ in range(max_attempts):
        rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
        is_holdout = rank_in_class % 3 == 2
        unpruned = _grow_rule(
            examples[~is_holdout], is_target[~is_holdout], max_conditions
        )
        if not unpruned:
            break
        conditions = _prune_rule(unpruned, examples[is_holdout], is_target[is_holdout])
        matched = _match_mask(conditions, examples)
        holdout_labels = is_target[matched & is_holdout]
        precision = is_target[matched].mean()
        if (
            len(holdout_labels)
            and min(holdout_labels.mean(), precision) >= min_precision
        ):
            rules.append(Rule(tuple(conditions), int(matched.sum()), float(precision)))
        else:
            matched = _match_mask(unpruned, examples) & is_target
        examples = examples[~matched]
        is_target = is_target[~matched]
    return rules


def _match_mask(conditions: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return np.all([c.holds(examples[c.statistic]) for c in conditions], axis=0)


def _grow_rule(
    examples: np.ndarray, is_target: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while is_target.any() and not is_target.all() and len(conditions) < max_conditions:
        splits = [
            _best_split(name, is_above, examples[name], is_target)
            for name in examples.dtype.names
            for is_above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        matched = _match_mask([condition], examples)
        examples, is_target = examples[matched], is_target[matched]
    return conditions


def _best_split(
    name: str, is_above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the information gain, normalised margin and condition of the best threshold."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    row_counts = np.cumsum(np.bincount(inverse))[:-1]
    positive_counts = np.cumsum(np.bincount(inverse, is_target))[:-1]
    if is_above:
        row_counts = len(values) - row_counts
        positive_counts = is_target.sum() - positive_counts
    gains = positive_counts * np.log2(
        np.maximum(positive_counts, 1) / row_counts / is_target.mean()
    )
    best = gains.argmax()
    low, high = unique_values[best : best + 2].tolist()
    return (
        gains[best],
        (high - low) / values.std(),
        Condition(name, is_above, (low + high) / 2),
    )


def _prune_rule(
    conditions: list[Condition], examples: np.ndarray, is_target: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of `conditions` that minimises holdout error."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    return min(
        prefixes, key=lambda prefix: np.sum(_match_mask(prefix, examples) != is_target)
    )
