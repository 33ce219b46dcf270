"""Queries that join traffic to a phrase table that may be too large for one machine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.analysis import feeds
from textgate.jobs.list_upkeep import (
    remove_redundant_phrases,
    validate_phrase_deliveries,
)
from textgate.jobs.review_exports import queue_for_rereview
from textgate.operators.phrase_join import screen_join
from textgate.operators.request_log import select_distinct_requests
from textgate.plans.inputs import read_request_log, read_review_log
from textgate.sources.tables import read_table
from textgate.storage.scratch import new_scratch_path


def _hits(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return feeds.find_request_phrase_hits(
        read_request_log(spark, data_dir),
        read_table(spark, data_dir, "feed_phrases"),
        *keys
    )


def screen_join_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that contain any feed phrase."""
    return select_distinct_requests(
        _hits(spark, data_dir, "request_id", "tenant_id", "prompt_id"),
        "tenant_id",
        "prompt_id",
    )


def screen_join_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain none of the benchmark passages."""
    passages = read_table(spark, data_dir, "benchmark").select(
        F.col("text").alias("phrase")
    )
    clean_df = screen_join(
        read_table(spark, data_dir, "documents"), "text", passages, keep="clean"
    )
    return clean_df.select("doc_id", "source")


def redundant_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed phrases that can be removed without changing any verdict, each with its covering phrase."""
    removed_df = remove_redundant_phrases(
        read_table(spark, data_dir, "feed_phrases"),
        new_scratch_path(spark, "reduced-phrases"),
    )
    return removed_df.select("phrase_id", "covered_by")


def feed_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's total matches and the matches unique to that feed."""
    return feeds.compute_feed_contributions(
        _hits(spark, data_dir, "request_id"),
        read_table(spark, data_dir, "feed_phrases"),
    )


def heavy_feed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: the few feed phrases that account for most matches."""
    return feeds.find_heavy_hitters(_hits(spark, data_dir, "request_id"))


def phrase_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of users who send the same feed phrases."""
    return feeds.find_user_components(_hits(spark, data_dir, "user_id"))


def feed_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue for re-review and return the requests made before their matching phrases were added to the feeds."""
    phrases = read_table(spark, data_dir, "feed_phrases").unionByName(
        read_table(spark, data_dir, "feed_updates")
    )
    queued_df = queue_for_rereview(
        read_request_log(spark, data_dir),
        phrases,
        new_scratch_path(spark, "second-look"),
    )
    return queued_df.select(
        "request_id", "tenant_id", "received_at", "phrases", "first_phrase", "known_at"
    )


def vet_feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each incoming phrase is accepted into the next phrase table, and the past traffic it matches."""
    updates, phrases = (
        read_table(spark, data_dir, name) for name in ("feed_updates", "feed_phrases")
    )
    traffic_logs = read_request_log(spark, data_dir), read_review_log(spark, data_dir)
    validated_df = validate_phrase_deliveries(
        updates, phrases, *traffic_logs, new_scratch_path(spark, "next-feed")
    )
    return validated_df.select("phrase_id", "status", "requests", "abusive", "harmless")
