"""Human-readable, editable quality rules learned from labels.

The learner uses sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen,
"Fast Effective Rule Induction", 1995). It grows a conjunction of threshold conditions on two thirds
of the examples, prunes it on the remaining third, removes the covered examples, and repeats. The
result is a decision list, which is applied to a corpus as a single ``CASE`` expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.llm.sampling import sample_labelled_documents
from starforge.llm.text_statistics import with_text_statistics

# Reject documents that are too short or too repetitive, regardless of the labels.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Candidate features, as Spark SQL expressions over the columns from ``with_text_statistics``.
FEATURE_EXPRESSIONS = (
    "n_symbols / greatest(word_chars, 1)",
    "n_upper / greatest(word_chars, 1)",
    "n_digits / greatest(word_chars, 1)",
    "n_exclamations / greatest(n_words, 1)",
    "n_pauses / greatest(n_words, 1)",
    "n_echo_words / greatest(n_words, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "word_chars / greatest(n_words, 1)",
    "n_words / greatest(n_lines, 1)",
    "n_words",
)

# Stop after this many consecutive random splits fail to produce an acceptable rule.
_SPLITS_PER_RULE = 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    measure: str
    above: bool
    threshold: float

    @property
    def sql(self) -> str:
        """The condition as a Spark SQL expression."""
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (examples[self.measure] > self.threshold) == self.above


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a document, with training coverage and precision."""

    conditions: tuple[Condition, ...]
    n_covered: int
    precision: float

    @property
    def sql(self) -> str:
        """The conjunction as a Spark SQL expression."""
        return " AND ".join(condition.sql for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A document that matches no rule is kept."""

    rules: tuple[Rule, ...] = ()

    @property
    def sql(self) -> str:
        """Spark SQL for the 1-based number of the first matching rule, or null if none matches."""
        cases = [
            f"WHEN {rule.sql} THEN {rule_no}"
            for rule_no, rule in enumerate(self.rules, 1)
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS INT)"


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 50_000,
    min_precision: float = 0.8,
    min_covered: int = 2,
) -> DecisionList:
    """Learn rules that reject documents with label 0, using ``sample_labelled_documents``.

    Only the features of at most ``max_documents`` documents are collected to the driver. Each rule
    must cover at least ``min_covered`` examples not covered by earlier rules, with a precision of
    at least ``min_precision``. The list is empty if there are no bad examples.
    """
    sample_df = with_text_statistics(
        sample_labelled_documents(documents, labels, max_documents)
    )
    feature_cols = [expr(feature).cast("double") for feature in FEATURE_EXPRESSIONS]
    table = sample_df.select("draw", "label", *feature_cols).toArrow().sort_by("draw")
    examples = {
        name: column.to_numpy()
        for name, column in zip(FEATURE_EXPRESSIONS, table.columns[2:])
    }
    return fit_sequential_covering(
        examples, table["label"].to_numpy() == 0, min_precision, min_covered
    )


def apply_rules(
    documents: DataFrame,
    rules: DecisionList,
    base_failure_condition: str = BASE_FAILURE_CONDITION,
) -> DataFrame:
    """Add the ``with_text_statistics`` columns plus ``base_failed``, ``rule_no`` and ``kept``.

    ``rule_no`` is the first rule that rejects the document, based on its full text. ``kept`` is
    true if no rule matches and the base check passes; null or empty text always fails that check.
    All rows are preserved, including duplicates, and existing columns with the same names are
    overwritten. No shuffle is required.
    """
    evaluated_df = with_text_statistics(documents).withColumns(
        {"base_failed": expr(base_failure_condition), "rule_no": expr(rules.sql)}
    )
    return evaluated_df.withColumn("kept", expr("NOT base_failed AND rule_no IS NULL"))


def fit_sequential_covering(
    examples: Examples, is_bad: np.ndarray, min_precision: float, min_covered: int
) -> DecisionList:
    """Learn rules that predict ``is_bad``, fitting each one on the examples not yet covered."""
    rng = np.random.default_rng(0)
    uncovered = np.ones(len(is_bad), bool)
    rules: list[Rule] = []
    failures = 0
    while (uncovered & is_bad).any() and failures < _SPLITS_PER_RULE:
        prune_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            prune_mask[
                rng.permutation(np.flatnonzero(uncovered & class_mask))[2::3]
            ] = True
        conditions = _prune_rule(
            _grow_rule(examples, is_bad, uncovered & ~prune_mask),
            examples,
            is_bad,
            prune_mask,
        )

        covered = _match_conditions(conditions, examples, uncovered)
        if (
            conditions
            and covered.sum() >= min_covered
            and is_bad[covered].mean() >= min_precision
        ):
            rules.append(
                Rule(
                    tuple(conditions), int(covered.sum()), float(is_bad[covered].mean())
                )
            )
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _match_conditions(
    conditions: Sequence[Condition], examples: Examples, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(examples) for condition in conditions)]
    )


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until only bad examples are covered or none has a positive gain."""
    conditions: list[Condition] = []
    while not is_bad[covered].all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_thresholds(
                feature, values[covered], is_bad[covered]
            )
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=lambda candidate: candidate[0])[1])
        covered = covered & conditions[-1].holds(examples)
    return conditions


def _find_best_thresholds(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Find the threshold with the highest FOIL gain in each direction, if that gain is positive.

    Each condition is paired with its gain and, as a tiebreaker, the normalized width of the gap
    between the values on either side of the threshold.
    """
    order = np.argsort(values)
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_indices = np.flatnonzero(np.diff(values) > 0)
    counts_by_direction = {
        True: (
            cumulative_bad[-1] - cumulative_bad[split_indices],
            len(values) - split_indices - 1,
        ),
        False: (cumulative_bad[split_indices], split_indices + 1),
    }
    candidates = []
    for above, (n_bad, n_covered) in counts_by_direction.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        if gains.max(initial=0) > 1e-9:
            low, high = values[split_indices[gains.argmax()] :][:2]
            score = (gains.max(), (high - low) / values.std())
            candidates.append(
                (score, Condition(feature, above, _pick_round_threshold(low, high)))
            )
    return candidates


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        value for value in rounded if abs(value - midpoint) <= (high - low) / 4
    )
    return next((value for value in candidates if value < high), float(low))


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of the conditions with the best accuracy on the pruning set."""
    if not conditions or not (prune_mask & is_bad).any():
        return conditions

    def score_prefix(length: int) -> int:
        covered = _match_conditions(conditions[:length], examples, prune_mask)
        return (covered & is_bad).sum() - (covered & ~is_bad).sum()

    return conditions[: max(range(1, len(conditions) + 1), key=score_prefix)]
