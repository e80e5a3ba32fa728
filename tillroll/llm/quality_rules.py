"""Interpretable quality rules: a decision list over text statistics, learned by sequential covering.

Each rule is grown on two thirds of the examples, one threshold at a time by FOIL information gain, and pruned on the
other third (Fürnkranz and Widmer, 1994; Cohen, 1995). The examples it covers are removed and the next rule is
learned from the rest. The list compiles to a single CASE expression.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.statistics import FEATURES, feature, feature_matrix, with_counts
from tillroll.llm.training import MAX_EXAMPLES, labelled_sample

_COMPARISONS = {">": operator.gt, "<": operator.lt}

# False rejections cost more: a later rule can catch a missed bad example, but cannot recover a rejected good one.
_FALSE_REJECTION_COST = 10


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a Spark column or an array of feature values."""
        return _COMPARISONS[self.comparison](values, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first rule whose conditions all hold applies; unmatched documents are kept."""

    rules: tuple[Rule, ...]

    def rejection(self) -> Column:
        """Return the first matching rule as a string, or null. Requires the columns added by `with_counts`."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                operator.and_,
                (condition.holds(feature(condition.feature)) for condition in rule),
            )
            case_expr = case_expr.when(matches, " and ".join(map(str, rule)))
        return case_expr


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from at most `max_examples` labelled documents.

    Each rule rejects at least `min_support` more bad examples than good ones. Without bad examples the list is empty.
    """
    features, is_good = feature_matrix(
        labelled_sample(docs, labels, label, max_examples)
    )
    return fit_decision_list(features, ~is_good, min_support)


def apply_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add the text counts, `base_failed`, the learned `rule` that rejects the document (if any), and `kept`.

    The base check needs no training: it fails texts with fewer than `min_words` words, including null and empty ones,
    and texts with more than `max_repeat_percent` of their words in repeated runs. Rows are evaluated independently.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    evaluated = with_counts(docs).withColumns(
        {"base_failed": base_failed, "rule": rules.rejection()}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def fit_decision_list(
    features: np.ndarray, is_bad: np.ndarray, min_support: int
) -> DecisionList:
    """Learn rules for the `is_bad` rows by sequential covering. `features` has one column per entry in `FEATURES`."""
    rules = []
    while is_bad.any():
        holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        rule = _prune_rule(
            _grow_rule(features[~holdout], is_bad[~holdout]),
            features[holdout],
            is_bad[holdout],
        )
        covered = _coverage_mask(rule, features)
        if (
            not rule
            or _net_gain(is_bad[covered & holdout]) < 0
            or _net_gain(is_bad[covered]) < min_support
        ):
            break
        rules.append(rule)
        features = features[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until no good example is covered or no split has positive gain."""
    rule: Rule = ()
    while is_bad.any() and not is_bad.all():
        splits = (
            _find_best_split(name, values, is_bad, op)
            for name, values in zip(FEATURES, features.T)
            for op in _COMPARISONS
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        covered = _coverage_mask((condition,), features)
        features, is_bad = features[covered], is_bad[covered]
    return rule


def _find_best_split(
    name: str, values: np.ndarray, is_bad: np.ndarray, comparison: str
) -> tuple[float, float, Condition | None]:
    """Find the best threshold on one feature. Return its gain, the relative width of its gap, and the condition."""
    order = np.argsort(values if comparison == "<" else -values, kind="stable")
    values = values[order]
    bad_counts = np.cumsum(is_bad[order])
    splits = np.flatnonzero((np.abs(np.diff(values)) > 1e-9) & (bad_counts[:-1] > 0))
    if len(splits) == 0:
        return 0.0, 0.0, None
    gains = bad_counts[splits] * np.log(
        bad_counts[splits] / (splits + 1) / is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2].tolist())
    return (
        float(gains.max()),
        (high - low) / np.ptp(values),
        Condition(name, comparison, _round_between(low, high)),
    )


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest decimal places that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (round(midpoint, digits) for digits in range(12))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, features: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Drop trailing conditions that do not improve the score on the holdout examples."""

    def score_prefix(prefix: Rule) -> float:
        covered_labels = is_bad[_coverage_mask(prefix, features)]
        return covered_labels.sum() - _FALSE_REJECTION_COST * (~covered_labels).sum()

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
    # Deduplicate by feature and comparison, keeping the last threshold because it is the tightest.
    return tuple({condition[:2]: condition for condition in best_prefix}.values())


def _net_gain(is_bad: np.ndarray) -> int:
    return int(2 * is_bad.sum() - len(is_bad))


def _coverage_mask(rule: Rule, features: np.ndarray) -> np.ndarray:
    columns = dict(zip(FEATURES, features.T))
    masks = (condition.holds(columns[condition.feature]) for condition in rule)
    return reduce(operator.and_, masks, np.ones(len(features), bool))
