import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import START_TIME, at_minute, request, review, rows, run_sql, table
from textgate.jobs.scoring import score_abuse
from textgate.models import naive_bayes
from textgate.models.latency import fit_power_laws
from textgate.models.themes import NO_THEME, assign_quarantine_themes
from textgate.plans.reviews import (
    TRAINING_CUTOFF,
    cluster_rejected_prompts,
    learn_block_score,
    rank_false_blocks,
)
from textgate.plans.reviews_sql import LABELLED_VERDICTS
from textgate.sources.tables import create_local_df
from textgate.storage.outputs import read_output


def area_under_roc(scored):
    positives, negatives = (
        np.array([score for score, label in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def get_requests_after_cutoff(data_dir):
    cutoff = TRAINING_CUTOFF.replace(tzinfo=None)
    return [
        row
        for row in run_sql(LABELLED_VERDICTS, data_dir).to_pylist()
        if row["received"] >= cutoff
    ]


@pytest.mark.parametrize(("scale", "at_least"), [("sf0.01", 0.8), ("sf0.1", 0.88)])
def test_block_score_predicts_held_out_reviews(spark, data_root, scale, at_least):
    labels = {
        row["request_id"]: row["label"]
        for row in get_requests_after_cutoff(data_root / scale)
    }
    scores = rows(learn_block_score(spark, str(data_root / scale)))
    assert [request_id for request_id, score in scores if 0 <= score <= 1] == sorted(
        labels
    )
    assert (
        area_under_roc([(score, labels[request_id]) for request_id, score in scores])
        >= at_least
    )


@pytest.mark.parametrize(("scale", "at_least"), [("sf0.01", 0.65), ("sf0.1", 0.85)])
def test_false_block_score_predicts_held_out_reviews(spark, data_root, scale, at_least):
    rejected_rows = [
        row
        for row in get_requests_after_cutoff(data_root / scale)
        if row["verdict"] == "rejected" and not row["unreadable"]
    ]
    labels = {row["request_id"]: row["label"] for row in rejected_rows}
    scores = rows(rank_false_blocks(spark, str(data_root / scale)))
    assert [request_id for request_id, score in scores if 0 <= score <= 1] == sorted(
        labels
    )
    assert (
        area_under_roc([(-score, labels[request_id]) for request_id, score in scores])
        >= at_least
    )


def test_scores_depend_only_on_payload_strings_and_reviews_before_cutoff(
    spark, tmp_path
):
    train_requests = [request(i, "sly" if i % 2 else "kind") for i in range(40)]
    test_requests = [
        request(50, "sly", at=9),
        request(51, at=9, args='["sly"]', user_id=7),
        request(52, "kind", at=9),
    ]
    requests_without_strings = [
        request(53, at=9, args="{"),
        request(54, at=9, args=None),
    ]
    requests_df = table(
        spark,
        "prompt_requests",
        [*train_requests, *test_requests, *test_requests, *requests_without_strings],
    )
    train_reviews = [review(i, i, i % 2 == 1) for i in range(40)]
    contradicting_reviews = [review(50, 50, False), review(52, 52, True)]

    scores = dict(
        rows(
            score_abuse(
                requests_df,
                table(spark, "review_labels", train_reviews),
                at_minute(9),
                str(tmp_path),
            )
        )
    )
    assert scores[50] == scores[51] > scores[53] == scores[54] > scores[52]
    rescored_df = score_abuse(
        requests_df,
        table(spark, "review_labels", train_reviews + contradicting_reviews),
        at_minute(9),
        str(tmp_path),
    )
    assert dict(rows(rescored_df)) == scores
    assert rows(read_output(spark, f"{tmp_path}/quality")) == [(2, 1, 0.0)]
    assert rows(read_output(spark, f"{tmp_path}/model"), "feature") == [
        ("",),
        ("kind",),
        ("sly",),
    ]


def test_requests_are_scored_without_training_data(spark, tmp_path):
    requests_df = table(spark, "prompt_requests", [request(1)])
    empty_reviews_df = table(spark, "review_labels", [])
    assert rows(
        score_abuse(requests_df, empty_reviews_df, START_TIME, str(tmp_path))
    ) == [(1, 0.5)]


def test_reported_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(2)
    scores = [
        rng.choice([0.0, 1.0, 0.5 + rng.random() * 1e-9, rng.random()])
        for _ in range(800)
    ]
    scored = [(score, rng.random() < 0.2 + score / 2) for score in scores]
    metrics = naive_bayes.quality(
        create_local_df(spark, scored, "score double, label boolean")
    ).first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(scored), abs=1e-12)


def test_power_law_fit_matches_least_squares_and_is_null_when_underdetermined(spark):
    sizes_df = create_local_df(
        spark,
        [(1, [10, 100, 1000, 0], [30, 300, 3000])],
        "suite_id bigint, list_sizes array<bigint>, text_lengths array<bigint>",
    )
    grid_points = {
        "spread": [(0, 0), (0, 2), (1, 1), (2, 0), (2, 1)],
        "collinear": [(0, 0), (1, 1), (2, 2)],
        "one list": [(1, 0), (1, 1), (1, 2)],
        "two points": [(0, 1), (2, 0), (3, 0), (9, 0)],
    }
    latencies = [3.0, 41.5, 20.25, 9.0, 77.0]
    timings = [
        (0, 1, "cpu", impl, *point, START_TIME, latency)
        for impl in grid_points
        for point, latency in zip(grid_points[impl], latencies)
    ]
    fits = {
        impl: fit
        for _, impl, *fit in rows(
            fit_power_laws(table(spark, "hook_timings", timings), sizes_df)
        )
    }

    design_matrix = [
        [1, math.log(10 ** (list_index + 1)), math.log(3 * 10 ** (text_index + 1))]
        for list_index, text_index in grid_points["spread"]
    ]
    assert fits.pop("spread") == pytest.approx(
        [5, *np.linalg.lstsq(design_matrix, np.log(latencies))[0]]
    )
    null_fit = [None, None, None]
    assert fits == {
        "collinear": [3, *null_fit],
        "one list": [3, *null_fit],
        "two points": [2, *null_fit],
    }


def test_synthetic_campaigns_are_clustered_into_themes(spark):
    # Three synthetic campaigns, each with two denylisted words and its own vocabulary, mixed with stop words.
    campaigns = [
        words.split()
        for words in (
            "spam bulk offer cheap",
            "scam phish bank login",
            "hack crack shell root",
        )
    ]
    stop_words = "the a of to and in is it you that was for".split()
    rng = random.Random(4)

    def make_text(*keywords):
        return " ".join([*rng.sample(stop_words, 6), *keywords])

    requests = [
        request(i, make_text(*rng.sample(campaigns[i % 3], 3))) for i in range(150)
    ]
    requests += [request(i, make_text()) for i in range(150, 900)] + [
        request(900, args="{"),
        requests[0],
    ]
    denylist = [word for campaign in campaigns for word in campaign[:2]]
    *themed_rows, unreadable_row = rows(
        assign_quarantine_themes(table(spark, "prompt_requests", requests), denylist)
    )

    assert unreadable_row == (900, NO_THEME, 1, [])
    assert [request_id for request_id, *_ in themed_rows] == list(range(150))
    for request_id, _, size, typical_words in themed_rows:
        assert (size, sorted(typical_words)) == (50, sorted(campaigns[request_id % 3]))


@pytest.mark.parametrize("data", ["supplied_data", "awkward_data", "empty_data"])
def test_every_rejected_request_gets_one_theme(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rejected_ids = run_sql(f"{LABELLED_VERDICTS} WHERE is_rejected", data_dir)[
        "request_id"
    ].to_pylist()
    themed_df = cluster_rejected_prompts(spark, data_dir)
    assert [request_id for (request_id,) in rows(themed_df, "request_id")] == sorted(
        rejected_ids
    )
    assert (
        themed_df.groupBy("theme", "theme_size")
        .count()
        .filter(F.col("count") != F.col("theme_size"))
        .isEmpty()
    )
