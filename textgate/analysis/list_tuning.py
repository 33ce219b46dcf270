"""Greedy algorithms that shorten a word list or improve its accuracy, one word at a time.

Requests that match the same set of words are equivalent here, so the log is first aggregated to one weight per word
set. That table stays distributed, and ``greedy_steps`` iterates over it.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.functions.arrays import typed_literal, is_non_empty, empty_string_array
from textgate.functions.matching import Matcher, Words
from textgate.operators.greedy import LOOKAHEAD, greedy_steps
from textgate.operators.request_log import (
    drop_copies,
    latest_labels,
    prefilter_reviewed_requests,
    request_strings,
    find_word_hits,
)
from textgate.sources.tables import create_local_df
from textgate.storage.scratch import materialize


def select_covering_words(
    requests: DataFrame,
    words: Words,
    *,
    coverage: float = 0.9,
    lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Select words by greedy set cover until they match a ``coverage`` fraction of the requests the full list matches.

    Each step selects the word that matches the most uncovered requests (``gained``). ``covered`` is the running total.
    """
    word_sets = materialize(
        find_word_hits(requests, words)
        .groupBy("words")
        .agg(F.count("*").alias("weight"))
    )
    target = Fraction(str(coverage)) * (word_sets.agg(F.sum("weight")).first()[0] or 0)
    steps, covered = [], 0
    for step, (word, gain) in enumerate(
        greedy_steps(
            partial(_compute_marginal_gains, word_sets), _size(words), lookahead
        ),
        start=1,
    ):
        covered += gain
        steps.append((step, word, gain, covered))
        if covered >= target:
            break
    return create_local_df(
        requests.sparkSession,
        steps,
        "step int, word string, gained bigint, covered bigint",
    )


def _size(words: Words) -> int:
    return words.count() if isinstance(words, DataFrame) else len(words)


def _compute_marginal_gains(
    word_sets: DataFrame, picked: list[str], plan: list[str]
) -> DataFrame:
    """Compute gain deltas: an uncovered set adds its weight to each of its words until the first of them is selected."""
    first_planned_word = F.get(
        F.array_intersect(typed_literal(plan, "array<string>"), "words"), 0
    )
    uncovered = word_sets.filter(
        ~F.arrays_overlap("words", typed_literal(picked, "array<string>"))
    )
    exploded = uncovered.withColumn("first", first_planned_word).select(
        "weight", "first", F.explode("words").alias("word")
    )
    change_points = F.when(
        F.col("first") != F.col("word"), F.array(F.lit(None), "first")
    )
    gain_delta = F.when(F.col("after").isNull(), F.col("weight")).otherwise(
        -F.col("weight")
    )
    return exploded.withColumn("after", F.explode_outer(change_points)).withColumn(
        "change", gain_delta
    )


def select_words_to_remove(
    requests: DataFrame, words: Words, reviews: DataFrame, *, lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Greedily select words to remove while doing so reduces the list's error count on reviewed requests.

    An error is a false positive or a false negative. Each step removes the word with the largest error reduction
    (``saved``). ``errors`` is the remaining error count.
    """
    matched_words = F.coalesce(
        Matcher(words).words_in(request_strings()), empty_string_array()
    )
    screened = drop_copies(
        prefilter_reviewed_requests(requests, reviews).select(
            "request_id", matched_words.alias("words")
        )
    )
    labelled = screened.join(latest_labels(reviews), "request_id")
    word_sets = materialize(
        labelled.groupBy("words").agg(
            F.count_if(is_non_empty("words") != F.col("label")).alias("errors"),
            F.sum(F.when(F.col("label"), -1).otherwise(1)).alias("weight"),
        )
    )
    steps = []
    errors = word_sets.agg(F.sum("errors")).first()[0]
    for step, (word, reduction) in enumerate(
        greedy_steps(
            partial(_compute_error_reductions, word_sets), _size(words), lookahead
        ),
        start=1,
    ):
        errors -= reduction
        steps.append((step, word, reduction, errors))
    return create_local_df(
        requests.sparkSession,
        steps,
        "step int, word string, saved bigint, errors bigint",
    )


def _compute_error_reductions(
    word_sets: DataFrame, removed: list[str], plan: list[str]
) -> DataFrame:
    """Compute error reduction deltas: a set adds its weight to its last remaining word once all the others are removed."""
    planned_words = typed_literal(plan, "array<string>")
    removal_order = F.concat(
        F.array_intersect(planned_words, "words"),
        F.array_except("words", typed_literal(removed + plan, "array<string>")),
    )
    deltas = word_sets.select(
        F.try_element_at(removal_order, F.lit(-1)).alias("word"),
        F.try_element_at(removal_order, F.lit(-2)).alias("after"),
        F.col("weight").alias("change"),
    )
    is_within_plan = F.col("after").isNull() | F.array_contains(
        planned_words, F.col("after")
    )
    return deltas.filter(F.col("word").isNotNull() & is_within_plan)
