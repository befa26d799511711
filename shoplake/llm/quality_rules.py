"""An interpretable quality filter: a decision list of threshold rules learned from labels.

Two fixed base rules run first: minimum word count and maximum repetition. The rest are learned by
sequential covering, following Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994).
Each rule is grown one condition at a time on two thirds of each class and pruned on the remaining
third. The examples it covers are removed before the next rule is learned.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shoplake.llm.frames import nest_columns, unnest_columns, deterministic_uniform
from shoplake.llm.text_statistics import (
    RATIO_FEATURES,
    feature,
    join_quality_labels,
    add_text_statistics,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the predicate on a Spark column or an array of feature values."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A document is rejected by the first matching rule and kept if none match."""

    rules: tuple[Rule, ...] = ()

    def rejected_by(self) -> Column:
        """Build a CASE WHEN expression that describes the first matching rule, or is null if none match."""
        reason = when(_is_too_short(), f"n_words < {MIN_WORDS}")
        reason = reason.when(
            _is_too_repetitive(), f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}"
        )
        for rule in self.rules:
            predicates = (
                condition.holds(feature(condition.feature)) for condition in rule
            )
            reason = reason.when(
                reduce(operator.and_, predicates), " and ".join(map(str, rule))
            )
        return reason

    def judge(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``rejected_by`` to the output of ``add_text_statistics``.

        The result depends only on the row's full, untruncated text, so duplicate rows get the same
        result and nulls in other columns have no effect. Null and empty texts fail the base rules.
        Existing columns with these three names are overwritten, and empty input returns an empty
        DataFrame.
        """
        reason = self.rejected_by()
        return doc_stats.withColumns(
            {
                "base_failed": _fails_base_rules(),
                "kept": reason.isNull(),
                "rejected_by": reason,
            }
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that no rule rejects, with only the input columns."""
        return unnest_columns(
            add_text_statistics(nest_columns(docs, text=col("text"))).filter(
                self.rejected_by().isNull()
            )
        )


def learn_rules(
    doc_stats: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_rules: int = 12,
    max_conditions: int = 3,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that predict a ``quality`` label of 0 among documents that pass the base rules.

    Rules are fitted on a uniform sample of at most ``max_examples`` labeled rows. Null and
    conflicting labels are ignored, and duplicate rows count once. With no examples, only the
    base rules apply.
    """
    examples = join_quality_labels(doc_stats.filter(~_fails_base_rules()), labels)
    features = [feature(name).alias(name) for name in RATIO_FEATURES]
    sample_key = deterministic_uniform(seed, "doc_id")
    # Downsample first so that each task does not send ``max_examples`` rows to the final limit.
    candidates = examples.filter(sample_key * examples.count() < 2 * max_examples)
    sample = (
        candidates.select(sample_key.alias("draw"), "quality", *features)
        .orderBy("draw", *RATIO_FEATURES)
        .limit(max_examples)
    )
    table = sample.toArrow()
    values = {name: table[name].to_numpy() for name in RATIO_FEATURES}
    return DecisionList(
        run_sequential_covering(
            LabeledExamples(values, table["quality"].to_numpy() == 0),
            max_rules,
            max_conditions,
        )
    )


@dataclass(frozen=True)
class LabeledExamples:
    """Feature ``values`` and a low-quality mask (``poor``) for labeled documents, in random order."""

    values: dict[str, np.ndarray]
    poor: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> LabeledExamples:
        return LabeledExamples(
            {name: column[mask] for name, column in self.values.items()},
            self.poor[mask],
        )

    def covered_by(self, rule: Rule) -> np.ndarray:
        """Return a mask of the examples that meet every condition of a non-empty ``rule``."""
        return np.all(
            [condition.holds(self.values[condition.feature]) for condition in rule],
            axis=0,
        )


def run_sequential_covering(
    examples: LabeledExamples, max_rules: int, max_conditions: int
) -> tuple[Rule, ...]:
    """Learn rules for low-quality examples, stopping when one is no better than chance on the holdout set."""
    rules = []
    while len(rules) < max_rules:
        rank_in_class = np.where(
            examples.poor, np.cumsum(examples.poor), np.cumsum(~examples.poor)
        )
        is_holdout = rank_in_class % 3 == 0
        rule = _prune_rule(
            _grow_rule(examples[~is_holdout], max_conditions), examples[is_holdout]
        )
        if not rule:
            break
        rules.append(rule)
        examples = examples[~examples.covered_by(rule)]
    return tuple(rules)


def _grow_rule(examples: LabeledExamples, max_conditions: int) -> Rule:
    """Greedily add the highest-gain condition until none has positive gain or ``max_conditions`` is reached."""
    rule: Rule = ()
    while len(rule) < max_conditions and examples.poor.any():
        splits = (
            _find_best_split(examples, name, above)
            for name in examples.values
            for above in (True, False)
        )
        gain, _, condition = max(splits, key=operator.itemgetter(0, 1))
        if gain <= 0:
            break
        rule += (condition,)
        examples = examples[examples.covered_by(rule)]
    return rule


def _find_best_split(
    examples: LabeledExamples, feature_name: str, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the highest FOIL gain, the relative margin at that split (a tiebreaker) and its condition."""
    order = np.argsort(examples.values[feature_name], kind="stable")[
        :: -1 if above else 1
    ]
    sorted_values = examples.values[feature_name][order]
    split_indices = np.flatnonzero(sorted_values[1:] != sorted_values[:-1])
    if not len(split_indices):
        return 0.0, 0.0, None
    true_positives = np.cumsum(examples.poor[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / examples.poor.mean()
    )
    last_covered, first_uncovered = sorted_values[split_indices[gains.argmax()] :][
        :2
    ].tolist()
    margin = (last_covered - first_uncovered) / (sorted_values[0] - sorted_values[-1])
    return (
        gains.max(),
        margin,
        Condition(feature_name, above, (last_covered + first_uncovered) / 2),
    )


def _prune_rule(rule: Rule, examples: LabeledExamples) -> Rule:
    """Return the shortest prefix of ``rule`` with the fewest errors, or an empty rule if none qualifies.

    A prefix qualifies if its true positives exceed its false positives by more than one standard error.
    """
    best_rule, best_score = (), 0
    for length in range(1, len(rule) + 1):
        covered_labels = examples.poor[examples.covered_by(rule[:length])]
        score = 2 * int(covered_labels.sum()) - len(covered_labels)
        if score > max(best_score, math.sqrt(len(covered_labels))):
            best_rule, best_score = rule[:length], score
    return best_rule


def _is_too_short() -> Column:
    return col("n_words") < MIN_WORDS


def _is_too_repetitive() -> Column:
    return 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")


def _fails_base_rules() -> Column:
    return _is_too_short() | _is_too_repetitive()
