import random

import pytest

from tests.support import request, review, rows, table
from textgate.analysis.list_tuning import select_words_to_remove, select_covering_words
from textgate.jobs.list_upkeep import prune_word_list
from textgate.operators.greedy import LOOKAHEAD
from textgate.storage.outputs import read_output

WORDS = [f"w{number:02d}" for number in range(24)]

parametrize_lookahead = pytest.mark.parametrize("lookahead", [0, 2, LOOKAHEAD])


def make_random_requests(spark, seed):
    """Generate labelled requests whose words overlap heavily enough to invalidate most lookahead plans."""
    rng = random.Random(seed)
    word_sets = [set(rng.choices(WORDS, k=rng.randint(0, 4))) for _ in range(250)]
    labels = [rng.random() < 0.35 for _ in word_sets]
    requests_df = table(
        spark,
        "prompt_requests",
        [request(i, " ".join(words)) for i, words in enumerate(word_sets)],
    )
    reviews_df = table(
        spark, "review_labels", [review(i, i, label) for i, label in enumerate(labels)]
    )
    return word_sets, labels, requests_df, reviews_df


@parametrize_lookahead
def test_covering_words_match_naive_greedy_set_cover(spark, lookahead):
    word_sets, _, requests_df, _ = make_random_requests(spark, seed=lookahead)
    uncovered, expected = [words for words in word_sets if words], []
    total = len(uncovered)
    while uncovered:
        best_word = max(
            WORDS, key=lambda word: sum(word in words for words in uncovered)
        )
        marginal_gain = sum(best_word in words for words in uncovered)
        uncovered = [words for words in uncovered if best_word not in words]
        expected.append(
            (len(expected) + 1, best_word, marginal_gain, total - len(uncovered))
        )
    assert (
        rows(select_covering_words(requests_df, WORDS, coverage=1, lookahead=lookahead))
        == expected
    )


@parametrize_lookahead
def test_pruning_matches_naive_greedy_removal(spark, lookahead):
    word_sets, labels, requests_df, reviews_df = make_random_requests(
        spark, seed=lookahead
    )

    def count_errors(deny_words):
        return sum(
            bool(words & deny_words) != label for words, label in zip(word_sets, labels)
        )

    remaining_words, expected = set(WORDS), []
    while remaining_words:
        errors_after, best_word = min(
            (count_errors(remaining_words - {word}), word) for word in remaining_words
        )
        if errors_after >= count_errors(remaining_words):
            break
        expected.append(
            (
                len(expected) + 1,
                best_word,
                count_errors(remaining_words) - errors_after,
                errors_after,
            )
        )
        remaining_words.remove(best_word)
    assert len(expected) > 5
    assert (
        rows(
            select_words_to_remove(requests_df, WORDS, reviews_df, lookahead=lookahead)
        )
        == expected
    )


def test_selection_stops_at_exactly_90_percent_coverage(spark):
    requests_df = table(
        spark, "prompt_requests", [request(i, "w01" if i else "w02") for i in range(10)]
    )
    assert rows(select_covering_words(requests_df, WORDS)) == [(1, "w01", 9, 9)]


def test_pruned_list_preserves_order_and_case(spark, tmp_path):
    requests_df = table(
        spark, "prompt_requests", [request(1, "tea"), request(2, "spam")]
    )
    reviews_df = table(
        spark, "review_labels", [review(1, 1, False), review(2, 2, True)]
    )
    steps_df = prune_word_list(
        requests_df,
        "main",
        ["Zap", "TEA", "Spam", "tea", "spam"],
        reviews_df,
        str(tmp_path),
    )
    assert rows(steps_df) == [(1, "tea", 1, 0)]
    assert rows(read_output(spark, str(tmp_path))) == [
        ("main", ["Zap", "Spam", "spam"])
    ]
