import string
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    make_quality_examples,
    split_words,
)
from tests.support import rows
from textgate.llm import rule_ensemble
from textgate.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
    with_quality_score,
)
from textgate.llm.training import sigmoid


@pytest.fixture(scope="module")
def model(spark):
    texts, quality_labels = make_quality_examples(0, 300)
    return fit_rule_ensemble(documents(spark, texts), labels(spark, quality_labels))


def test_sparse_model_classifies_held_out_documents(spark, model):
    texts, quality_labels = make_quality_examples(1000, 200)
    scores = rows(with_quality_score(documents(spark, texts), model), "doc_id", "score")
    assert (
        np.mean(
            [
                (score >= 0.7) == label
                for (_, score), label in zip(scores, quality_labels)
            ]
        )
        >= 0.99
    )
    assert 1 <= len(model.weights) <= 10 and " if " in str(model)


def test_compiled_score_sums_weights_of_matching_rules(spark):
    is_short = Condition("words", False, 2.0)
    is_mostly_uppercase = Condition("capital_share", True, 0.5)
    model = RuleEnsemble(
        0.5, {(is_short,): -1.0, (is_short, is_mostly_uppercase): -2.0}
    )
    scored_df = with_quality_score(
        documents(spark, ["a b c", "A b", "A B", None]), model
    )
    expected = sigmoid(np.array([0.5, -0.5, -2.5, -0.5]))
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        expected
    )


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    chars = "".join(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    trigrams, windows = (
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for size in (3, 8)
    )
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if windows.count(window) > 1
        for offset in range(8)
    }

    def char_ratio(charset, denominator=max(len(chars), 1)):
        return sum(char in charset for char in chars) / denominator

    return {
        "words": len(words),
        "word_length": len(chars) / n_words,
        "words_per_line": len(words) / n_lines,
        "symbol_share": char_ratio("#*$%&|<>"),
        "capital_share": char_ratio(string.ascii_uppercase),
        "digit_share": char_ratio(string.digits),
        "punctuation_share": char_ratio(string.punctuation),
        "stops_per_word": char_ratio(".,;:", n_words),
        "exclamations_per_word": char_ratio("!?", n_words),
        "duplicate_line_share": (len(lines) - len(set(lines))) / n_lines,
        "repeat_word_share": len(repeated_positions) / n_words,
        "duplicate_triple_share": (len(trigrams) - len(set(trigrams))) / n_words,
        "doubled_word_share": sum(map(str.__eq__, words, words[1:])) / n_words,
    }


def test_statistics_and_compiled_scores_match_reference(spark, model):
    texts = [*EDGE_CASE_TEXTS, "No 1.\nNo 1.\n" * 9, *make_quality_examples(500, 40)[0]]
    statistics = rule_ensemble._compute_statistics(F.col("counts"))
    scored_df = with_quality_score(documents(spark, texts), model).withColumn(
        "counts", rule_ensemble._counts("text")
    )
    for doc_id, score, *values in rows(
        scored_df.withColumns(statistics), "doc_id", "score", *statistics
    ):
        expected = reference_statistics(texts[doc_id])
        active_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(condition.holds(expected) for condition in rule)
        ]
        assert dict(zip(statistics, values)) == pytest.approx(expected)
        assert score == pytest.approx(sigmoid(model.intercept + sum(active_weights)))


@pytest.mark.parametrize("seed", range(5))
def test_best_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(0, 12, 60).astype(float) for name in "abc"}
    residuals = rng.normal(size=60) + (features["b"] > 7)
    hessians = rng.random(60)

    def split_gain(split):
        masks = split.holds(features), ~split.holds(features)
        total = sum(
            residuals[mask].sum() ** 2 / (hessians[mask].sum() + 1) for mask in masks
        )
        return total if min(map(sum, masks)) >= 2 else 0

    candidate_splits = [
        (name, sum(pair) / 2)
        for name, values in features.items()
        for pair in pairwise(np.unique(values))
    ]
    best_split = max(
        (Condition(name, False, threshold) for name, threshold in candidate_splits),
        key=split_gain,
    )
    assert rule_ensemble._find_best_split(features, residuals, hessians) == best_split


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(1), 0.01
    features = rng.random((2000, 12)) < 0.4
    targets = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 5])
    ).astype(int)
    intercept, weights = fit_lasso_logistic(features, targets, penalty)
    errors = sigmoid(features @ weights + intercept) - targets
    gradient = errors @ features / len(errors)
    assert np.flatnonzero(weights).tolist() == [
        0,
        5,
    ] and errors.mean() == pytest.approx(0, abs=1e-6)
    assert (
        gradient[[0, 5]] == pytest.approx([-penalty, penalty], abs=1e-6)
        and np.abs(gradient).max() < penalty + 1e-6
    )


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(3, 120_000), prose(4, 50), prose(4, 50)]
    docs = documents(spark, texts, ids=[None] * len(texts)).withColumns(
        {"score": F.lit("x"), "score_counts": F.lit(7)}
    )
    scored_rows = with_quality_score(docs, model).collect()
    score_by_text = {row.text: row.score for row in scored_rows}
    assert (
        len(scored_rows) == len(texts)
        and score_by_text[None] == score_by_text[""]
        and score_by_text[texts[-1]] > 0.7
    )
    assert all(
        0 <= row.score == score_by_text[row.text] <= 1 and row.score_counts == 7
        for row in scored_rows
    )


def test_insufficient_labels_produce_no_rules(spark):
    empty_df = documents(spark, [])
    empty_model = fit_rule_ensemble(empty_df, labels(spark, []))
    assert (
        empty_model == RuleEnsemble(0.0, {})
        and with_quality_score(empty_df, empty_model).count() == 0
    )
    single_class_model = fit_rule_ensemble(
        documents(spark, [prose(seed, 30) for seed in range(8)]), labels(spark, [1] * 8)
    )
    assert not single_class_model.weights and sigmoid(
        single_class_model.intercept
    ) == pytest.approx(0.9)


def test_accepts_prose_much_longer_than_training_examples(spark, model):
    assert (
        with_quality_score(documents(spark, [prose(3, 20_000)]), model).first().score
        > 0.7
    )
