"""A text quality classifier based on a sparse set of weighted rules (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on text statistics. The path to each node becomes a candidate rule,
L1-regularized logistic regression selects a subset, and the selected rules are compiled into one column expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.llm import training
from textgate.llm.blocks import TextBlock, make_block_udf, to_struct_array
from textgate.llm.frames import unique_column_name
from textgate.llm.text_counts import COUNT_COLUMNS, compute_text_counts

# Maps each statistic to its (numerator, denominator) count columns. A denominator of None means the raw count.
STATISTICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_triple_share": ("n_dup_triples", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}

_LEARNING_RATE = 0.2
_MIN_LEAF_SIZE = 2
_MIN_GAIN = 1.0
_LASSO_STEPS = 1500


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a mapping of statistic names to NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: dict[str, Column]) -> Column:
        """Return the predicted probability as a native Spark column expression."""
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 15_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model on the statistics of at most ``max_rows`` labelled documents. No text is collected to the driver.

    ``labels`` has columns ``(doc_id, label)``, where 1 means good quality. A higher lasso ``penalty`` selects fewer
    rules. If the training set is empty or has only one class, the model has no rules and predicts the smoothed
    positive rate for every text (0.5 for an empty set).
    """
    counts_df = training.sample_labelled_examples(docs, labels, max_rows).withColumn(
        "counts", _counts("text")
    )
    columns = [
        value.alias(name)
        for name, value in _compute_statistics(F.col("counts")).items()
    ]
    sample = counts_df.select("draw", "label", *columns).toArrow().sort_by("draw")
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    targets = sample["label"].to_numpy()

    # Deduplicate rules that match the same examples, keeping the shortest.
    paths = sorted(
        _generate_boosted_rules(
            statistics, targets, trees, depth, np.random.default_rng(seed)
        ),
        key=len,
    )
    rules = list(
        {
            _evaluate_rule(rule, statistics).tobytes(): rule for rule in reversed(paths)
        }.values()
    )
    if not rules:
        return RuleEnsemble(training.prior_log_odds(targets), {})
    intercept, weights = fit_lasso_logistic(
        np.column_stack([_evaluate_rule(rule, statistics) for rule in rules]),
        targets,
        penalty,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def with_quality_score(
    docs: DataFrame, model: RuleEnsemble, name: str = "score"
) -> DataFrame:
    """Add the probability of good quality to ``docs`` as column ``name``, in a single scan with no shuffle.

    Each row is scored independently on its full text, so duplicate rows get the same score and ids may be null. Null
    text is treated as empty, with all statistics 0. An existing ``name`` column is replaced, and empty input returns
    an empty DataFrame.
    """
    counts_col = unique_column_name(docs, f"{name}_counts")
    score = model.probability(_compute_statistics(F.col(counts_col)))
    return (
        docs.withColumn(counts_col, _counts("text"))
        .withColumn(name, score)
        .drop(counts_col)
    )


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the L1 norm, using FISTA."""
    _, unique_indices, group_ids = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_index=True, return_inverse=True
    )
    group_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    means = rule_matrix.mean(axis=0)
    design = np.column_stack(
        [np.ones(len(unique_indices)), rule_matrix[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(design.T @ (design * group_weights[:, None]))[-1]
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))
    coefs = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = lookahead - step_size * (
            design.T
            @ (group_weights * training.sigmoid(design @ lookahead) - positive_weights)
        )
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = coefs + iteration / (iteration + 3) * (coefs - prev_coefs)
    return float(coefs[0] - means @ coefs[1:]), coefs[1:]


def _counts(text_col: str) -> Column:
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return make_block_udf(
        lambda texts: to_struct_array(compute_text_counts(TextBlock(texts))), schema
    )(text_col)


def _compute_statistics(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator]
        / (F.greatest(counts[denominator], F.lit(1)) if denominator else 1)
        for name, (numerator, denominator) in STATISTICS.items()
    }


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _generate_boosted_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the path to each non-root node of gradient-boosted trees, subsampling rows and features per tree."""
    margins = np.full(len(labels), training.prior_log_odds(labels))
    for _ in range(n_trees):
        probabilities = training.sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.choice(
            list(statistics), 2 * len(statistics) // 3, replace=False
        ).tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [
            ((), np.flatnonzero(rng.random(len(labels)) < 0.7))
        ]
        while nodes:
            path, rows = nodes.pop()
            columns = (
                {name: statistics[name][rows] for name in sampled_features}
                if len(path) < max_depth
                else {}
            )
            if split := _find_best_split(columns, residuals[rows], hessians[rows]):
                for condition in (split, split._replace(above=True)):
                    nodes.append(((*path, condition), rows[condition.holds(columns)]))
                    yield nodes[-1][0]
            elif path:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                margins[_evaluate_rule(path, statistics)] += _LEARNING_RATE * leaf_value


def _find_best_split(
    columns: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the ``<=`` condition of the split with the highest second-order gain, or None if no split qualifies.

    The threshold is the midpoint between two adjacent values.
    """
    best_split, best_gain = None, _MIN_GAIN
    total_sum = residuals.sum()
    total_weight = hessians.sum()
    for name, values in columns.items():
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_sum = np.cumsum(residuals[order])
        left_weight = np.cumsum(hessians[order])
        gains = (
            left_sum**2 / (left_weight + 1)
            + (total_sum - left_sum) ** 2 / (total_weight - left_weight + 1)
            - total_sum**2 / (total_weight + 1)
        )
        candidates = np.flatnonzero(values[:-1] < values[1:])
        candidates = candidates[
            (candidates + 1 >= _MIN_LEAF_SIZE)
            & (len(values) - candidates > _MIN_LEAF_SIZE)
        ]
        if (
            len(candidates)
            and gains[index := candidates[gains[candidates].argmax()]] > best_gain
        ):
            best_split = Condition(
                name, False, float(values[index] + values[index + 1]) / 2
            )
            best_gain = gains[index]
    return best_split
