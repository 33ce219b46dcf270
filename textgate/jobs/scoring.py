"""Train models on reviewed requests and use them to score later requests.

Each job trains on the reviewed requests received before ``cutoff`` and scores those received at or after it. It writes
``<output>/model``, then ``<output>/scores`` using the reloaded model, and finally ``<output>/quality``. Reviews of the
held-out requests are used only for the quality metrics.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.models import naive_bayes
from textgate.models.features import hit_features, word_features
from textgate.operators.request_log import drop_copies, latest_labels, find_word_hits
from textgate.storage.outputs import publish

log = logging.getLogger(__name__)


def score_abuse(
    requests: DataFrame, reviews: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Score the probability that each request should be blocked, as a baseline for measuring what a word list misses."""
    train_df, test_df = map(drop_copies, _split_by_cutoff(requests, cutoff))
    return _train_and_score(
        word_features, train_df, test_df, latest_labels(reviews), output
    )


def score_false_blocks(
    requests: DataFrame,
    words: Sequence[str],
    reviews: DataFrame,
    cutoff: datetime,
    output: str,
) -> DataFrame:
    """Score the probability that each word list hit is a false positive, to prioritize quarantined requests."""
    benign_labels = latest_labels(reviews).withColumn("label", ~F.col("label"))
    train_df, test_df = (
        find_word_hits(split_df, words, "args")
        for split_df in _split_by_cutoff(requests, cutoff)
    )
    return _train_and_score(hit_features, train_df, test_df, benign_labels, output)


def _split_by_cutoff(requests: DataFrame, cutoff: datetime) -> list[DataFrame]:
    is_before_cutoff = F.col("received_at") < cutoff
    return [
        requests.filter(condition).select("request_id", "args")
        for condition in (is_before_cutoff, ~is_before_cutoff)
    ]


def _train_and_score(
    featurize: Callable[[DataFrame], DataFrame],
    train_df: DataFrame,
    test_df: DataFrame,
    labels: DataFrame,
    output: str,
) -> DataFrame:
    model = publish(
        naive_bayes.train(featurize(train_df.join(labels, "request_id"))),
        f"{output}/model",
    )
    scores = publish(
        naive_bayes.score(featurize(test_df), model, "request_id"), f"{output}/scores"
    )
    metrics = publish(
        naive_bayes.quality(scores.join(labels, "request_id")), f"{output}/quality"
    ).first()
    log.info(
        "area under the ROC curve on %d held-out reviews: %s",
        metrics.examples,
        metrics.area_under_roc,
    )
    return scores
