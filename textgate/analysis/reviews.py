"""Compare verdicts across behaviours and against human labels, sample requests for review and suggest new words."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.arrays import is_non_empty
from textgate.functions.matching import ListMatcher, Matcher, Words
from textgate.functions.tokens import distinct_tokens
from textgate.operators.gate import Behaviour, verdict_name, with_blocking_lists
from textgate.operators.request_log import (
    drop_copies,
    is_rejected,
    latest_labels,
    prefilter_reviewed_requests,
    select_distinct_requests,
    request_strings,
    review_outcome,
)
from textgate.sources.tables import create_local_df
from textgate.storage.scratch import materialize

_BEHAVIOURS = [behaviour.value for behaviour in Behaviour]
_OUTCOME_COUNTS = {
    "true_blocks": "true_block",
    "false_blocks": "false_block",
    "misses": "miss",
    "true_passes": "true_pass",
}


def _add_blocking_lists(
    requests: DataFrame, lists: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the parseable requests with a column of blocking list names per behaviour, parsing each payload once."""
    ignore_case_matcher = ListMatcher(lists)
    exact_case_matcher = ListMatcher(lists, case_sensitive=True)
    matchers = {
        behaviour: exact_case_matcher if behaviour.is_exact else ignore_case_matcher
        for behaviour in Behaviour
    }
    return with_blocking_lists(requests, matchers).filter(
        F.col(Behaviour.LOWER_DEEP.value).isNotNull()
    )


def find_behaviour_differences(requests: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return the parseable requests on which the behaviours disagree, with a blocked flag per behaviour."""
    blocked_flags = [
        is_non_empty(behaviour).alias(behaviour) for behaviour in _BEHAVIOURS
    ]
    verdicts = select_distinct_requests(
        _add_blocking_lists(requests, {"list": words}), "prompt_id", *blocked_flags
    )
    return verdicts.filter(F.least(*_BEHAVIOURS) != F.greatest(*_BEHAVIOURS))


def compute_confusion_counts(
    requests: DataFrame, lists: Mapping[str, Sequence[str]], reviews: DataFrame
) -> DataFrame:
    """Compute the confusion matrix for each list and behaviour over the reviewed, parseable requests."""
    evaluated = drop_copies(
        _add_blocking_lists(
            prefilter_reviewed_requests(requests, reviews), lists
        ).select("request_id", *_BEHAVIOURS)
    )
    label_counts = (
        evaluated.join(latest_labels(reviews), "request_id")
        .groupBy("label", *_BEHAVIOURS)
        .count()
    )
    predictions = label_counts.unpivot(
        ["label", "count"], _BEHAVIOURS, "behaviour", "blocking"
    )
    predictions = predictions.withColumn(
        "list_name", F.explode(F.lit(list(lists)).cast("array<string>"))
    )
    outcome = review_outcome(
        F.array_contains("blocking", F.col("list_name")), F.col("label")
    )
    counts = predictions.groupBy("list_name", "behaviour").agg(
        *(
            F.sum(F.when(outcome == kind, F.col("count"))).alias(name)
            for name, kind in _OUTCOME_COUNTS.items()
        )
    )
    combination_rows = [
        (name, behaviour) for name in lists for behaviour in _BEHAVIOURS
    ]
    all_combinations = create_local_df(
        requests.sparkSession, combination_rows, "list_name string, behaviour string"
    )
    return all_combinations.join(counts, ["list_name", "behaviour"], "left").fillna(0)


def mismatches(predictions: DataFrame, labels: DataFrame, join_key: str) -> DataFrame:
    """Return labelled records where ``blocked`` differs from ``should_block``, as a ``false_block`` or a ``miss``."""
    expected = F.coalesce("should_block", F.lit(False))
    misclassified = predictions.join(labels, join_key).filter(
        F.col("blocked") != expected
    )
    return misclassified.select(
        join_key, review_outcome(F.col("blocked"), expected).alias("kind")
    )


def sample_for_review(
    requests: DataFrame,
    words: Words,
    reviews: DataFrame,
    *,
    per_stratum: int = 10,
    seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of up to ``per_stratum`` unreviewed requests per tenant and verdict.

    The sample takes the smallest request id hashes, so it is deterministic. Spark applies the per-stratum limit
    within each task before the shuffle.
    """
    evaluated = select_distinct_requests(
        requests, "tenant_id", verdict_name(is_rejected(words)).alias("verdict")
    )
    unreviewed = evaluated.join(
        reviews.select("request_id").distinct(), "request_id", "left_anti"
    )
    strata = materialize(
        unreviewed.select(
            "request_id", F.struct("tenant_id", "verdict").alias("stratum")
        )
    )
    sample_window = Window.partitionBy("stratum").orderBy(
        F.xxhash64("request_id", F.lit(seed)), "request_id"
    )
    sampled = strata.withColumn("place", F.row_number().over(sample_window)).filter(
        F.col("place") <= per_stratum
    )
    stratum_sizes = strata.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "request_id", "stratum.*", "stratum_size"
    )


def suggested_words(
    requests: DataFrame,
    words: Words,
    reviews: DataFrame,
    *,
    min_count: int = 2,
    min_ratio: int = 5
) -> DataFrame:
    """Suggest words to add: tokens that indicate abuse among the reviewed requests that the list does not block.

    A token qualifies if it appears in at least ``min_count`` abusive requests, and its add-one smoothed frequency
    among them is at least ``min_ratio`` times its frequency among harmless ones. ``weight`` is the log of that ratio.
    """
    payloads = drop_copies(
        prefilter_reviewed_requests(requests, reviews).select("request_id", "args")
    )
    texts = payloads.join(latest_labels(reviews), "request_id").select(
        "label", request_strings().alias("strings")
    )
    evaluated = texts.filter(is_non_empty("strings")).withColumn(
        "hit", Matcher(words).any_hit(F.col("strings"))
    )
    # Append an empty sentinel token to every request so that its counts give the sizes of the two classes.
    tokens = evaluated.filter("not hit").select(
        "label",
        F.explode(F.array_append(distinct_tokens("strings"), "")).alias("token"),
    )
    counts = tokens.groupBy("token").agg(
        F.count_if("label").alias("abusive"),
        F.count_if(~F.col("label")).alias("harmless"),
    )
    counts = materialize(counts.filter(F.col("abusive") >= min_count))
    class_totals = (
        counts.filter(F.col("token") == "")
        .select(F.struct("abusive", "harmless"))
        .scalar()
    )

    numerator = (F.col("abusive") + 1).cast("decimal(19)") * (
        F.col("totals.harmless") + 2
    )
    denominator = (F.col("harmless") + 1).cast("decimal(19)") * (
        F.col("totals.abusive") + 2
    )
    weight = F.ln(numerator.cast("double") / denominator.cast("double"))
    return (
        counts.withColumn("totals", class_totals)
        .filter((F.col("token") != "") & (numerator >= min_ratio * denominator))
        .select("token", "abusive", "harmless", weight.alias("weight"))
    )
