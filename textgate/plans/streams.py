"""Queries that replay the stored tables through the streaming jobs, restarting the jobs after every batch."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.analysis.feeds import find_false_positive_phrases
from textgate.operators.gate import Behaviour
from textgate.operators.policies import AUDIT
from textgate.plans.inputs import (
    CANDIDATE_LIST,
    MAIN_LIST,
    load_configured_policies,
    listed_words,
    read_request_log,
    read_review_log,
)
from textgate.sources.tables import SCHEMAS, read_table
from textgate.storage.scratch import new_scratch_path
from textgate.streaming import feeds, gates, list_edits, monitors, reviews, users
from textgate.streaming.replay import (
    TableReplaySource,
    LineReplaySource,
    in_order_of,
    replay,
    random_delivery,
)

# The gate is restarted with the candidate list once all requests logged before this timestamp have arrived.
LIST_CHANGE = datetime(2025, 3, 15, tzinfo=UTC)


def gate_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the streaming gate's accepted and rejected outputs."""
    words = listed_words(spark, data_dir)
    output_dir = new_scratch_path(spark, "gate-stream")
    requests = TableReplaySource(spark, data_dir, "prompt_requests")
    replay(
        lambda: gates.start_gate(requests.stream, MAIN_LIST, words, output_dir),
        requests,
    )
    return gates.read_gate(spark, output_dir).select(
        "request_id", "received_at", "tenant_id", "verdict"
    )


def gate_inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and blocking argument for each streamed request line under each top-level behaviour."""
    words = listed_words(spark, data_dir)
    output_dirs = {
        behaviour: new_scratch_path(spark, "inbox-stream")
        for behaviour in (Behaviour.LOWER_FLAT, Behaviour.EXACT_FLAT)
    }
    lines = LineReplaySource(spark, data_dir, "request_lines", random_delivery() % 2)
    streams = {
        behaviour: lines.stream_for(output_dir)
        for behaviour, output_dir in output_dirs.items()
    }

    def start_queries() -> list[StreamingQuery]:
        return [
            gates.start_file_gate(
                streams[behaviour], words, output_dir, behaviour=behaviour
            )
            for behaviour, output_dir in output_dirs.items()
        ]

    replay(start_queries, lines, deliveries=[0, 1])
    outputs = [
        gates.read_file_gate(spark, output_dir, SCHEMAS["request_lines"]).withColumn(
            "behaviour", F.lit(behaviour.value)
        )
        for behaviour, output_dir in output_dirs.items()
    ]
    return reduce(DataFrame.unionByName, outputs).select(
        "line_id", "behaviour", "outcome", "blocked_key"
    )


def stream_feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed request's verdict and blocking phrase, using the feeds as of the request time."""
    return feeds.read_feed_gate(spark, _replay_feed_gate(spark, data_dir)).select(
        "request_id", "verdict", "phrase"
    )


def retire_feed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire phrases that mostly caused false positives and return the feed gate's revised verdicts."""
    output_dir = _replay_feed_gate(spark, data_dir)
    false_positive_phrases = find_false_positive_phrases(
        feeds.read_feed_gate(spark, output_dir), read_review_log(spark, data_dir)
    )
    revised_verdicts = feeds.retire_phrases(
        false_positive_phrases, output_dir, "mistaken"
    )
    return revised_verdicts.select(
        "request_id",
        F.col("previous_phrase").alias("retired_phrase"),
        "verdict",
        "phrase",
    )


def _replay_feed_gate(spark: SparkSession, data_dir: str) -> str:
    """Replay all requests and feed updates through the feed gate and return its output directory."""
    request_log = read_request_log(spark, data_dir)
    phrases = read_table(spark, data_dir, "feed_phrases")
    # Replay requests in logged_at order, but never ahead of phrases added before their received_at time.
    batch_index = partial(in_order_of, request_log, "logged_at")
    requests = TableReplaySource(
        spark,
        data_dir,
        "prompt_requests",
        F.greatest(batch_index(), batch_index(applied_to="received_at")),
    )
    updates = TableReplaySource(
        spark, data_dir, "feed_updates", batch_index(applied_to="added_at")
    )
    output_dir = new_scratch_path(spark, "feed-stream")
    replay(
        lambda: feeds.start_feed_gate(
            requests.stream, updates.stream, output_dir, phrases=phrases
        ),
        updates,
        requests,
    )
    return output_dir


def restart_with_new_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch the gate to the candidate list mid-stream and return each request's verdict and the list used."""
    old_words = listed_words(spark, data_dir)
    output_dir = new_scratch_path(spark, "gate-stream")
    requests = TableReplaySource(
        spark,
        data_dir,
        "prompt_requests",
        (F.col("logged_at") >= LIST_CHANGE).cast("int"),
    )
    replay(
        lambda: gates.start_gate(requests.stream, MAIN_LIST, old_words, output_dir),
        requests,
        deliveries=[0],
    )
    new_words = listed_words(spark, data_dir, CANDIDATE_LIST)
    replay(
        lambda: gates.start_gate(
            requests.stream, CANDIDATE_LIST, new_words, output_dir
        ),
        requests,
        deliveries=[1],
    )
    return gates.read_gate(spark, output_dir).select(
        "request_id", "list_name", "verdict"
    )


def policy_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's blocking policy and audit row count from the streaming policy gate's three outputs."""
    policies = load_configured_policies(spark, data_dir)
    output_dir = new_scratch_path(spark, "policy-stream")
    requests = TableReplaySource(spark, data_dir, "prompt_requests")
    replay(
        lambda: gates.start_policy_gate(requests.stream, policies, output_dir), requests
    )
    return (
        gates.read_policy_gate(spark, output_dir)
        .groupBy("request_id")
        .agg(
            F.max("blocked_by").alias("blocked_by"),
            F.count_if(F.col("output") == AUDIT).alias("flags"),
        )
    )


def stream_hourly_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and rejections per tenant and hour, excluding requests logged over an hour late."""
    words = listed_words(spark, data_dir)
    output_dir = new_scratch_path(spark, "hourly-stream")
    requests = TableReplaySource(
        spark,
        data_dir,
        "prompt_requests",
        in_order_of(read_request_log(spark, data_dir), "logged_at"),
    )
    replay(
        lambda: monitors.start_hourly_counts(requests.stream, words, output_dir),
        requests,
    )
    return monitors.read_hourly_counts(spark, output_dir)


def stream_user_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with three or more rejections, along with each user's third rejected request."""
    words = listed_words(spark, data_dir)
    output_dir = new_scratch_path(spark, "strikes-stream")
    requests = TableReplaySource(spark, data_dir, "prompt_requests")
    replay(lambda: users.start_strikes(requests.stream, words, output_dir), requests)
    return users.read_repeat_offenders(spark, output_dir)


def stream_rejection_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's bursts of two or more rejections."""
    words = listed_words(spark, data_dir)
    output_dir = new_scratch_path(spark, "bursts-stream")
    requests = TableReplaySource(spark, data_dir, "prompt_requests")
    replay(lambda: users.start_bursts(requests.stream, words, output_dir), requests)
    return users.read_bursts(spark, output_dir)


def stream_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review labels with gate verdicts for reviews made within two days of the request."""
    words = listed_words(spark, data_dir)
    output_dir = new_scratch_path(spark, "review-stream")
    requests = TableReplaySource(spark, data_dir, "prompt_requests")
    labels = TableReplaySource(spark, data_dir, "review_labels")
    replay(
        lambda: reviews.start_review_outcomes(
            requests.stream, labels.stream, words, output_dir
        ),
        requests,
        labels,
    )
    return reviews.read_review_outcomes(spark, output_dir)


def stream_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active words after applying all list edits."""
    word_lists = read_table(spark, data_dir, "word_lists")
    output_dir = new_scratch_path(spark, "edit-stream")
    edits = TableReplaySource(spark, data_dir, "list_edits")
    replay(
        lambda: list_edits.start_list_edits(word_lists, edits.stream, output_dir), edits
    )
    return list_edits.read_current_words(spark, output_dir)


def stream_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency statistics for each matcher over a 24-hour sliding window."""
    timings = TableReplaySource(spark, data_dir, "hook_timings")
    output_dir = new_scratch_path(spark, "latency-stream")
    replay(lambda: monitors.start_latency_monitor(timings.stream, output_dir), timings)
    return monitors.read_latency_windows(spark, output_dir)
