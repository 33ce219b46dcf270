"""Queries for maintaining word lists and gateway policies."""

from pyspark.sql import DataFrame, SparkSession

from textgate.analysis import lists, policies
from textgate.analysis.list_history import (
    compute_verdicts_as_of,
    build_validity_periods,
)
from textgate.analysis.list_tuning import select_covering_words
from textgate.jobs.list_upkeep import prune_word_list
from textgate.plans.inputs import (
    CANDIDATE_LIST,
    MAIN_LIST,
    load_configured_policies,
    listed_words,
    read_request_log,
    read_review_log,
)
from textgate.sources.gateway_config import load_policies, read_config
from textgate.sources.tables import read_table
from textgate.storage.outputs import publish
from textgate.storage.scratch import new_scratch_path


def _load_word_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_validity_periods(
        read_table(spark, data_dir, "word_lists"),
        read_table(spark, data_dir, "list_edits"),
    )


def check_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and duplicate words in each list."""
    return lists.validate_word_lists(read_table(spark, data_dir, "word_lists"))


def list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the validity periods of each word in each list (SCD Type 2 history)."""
    return publish(
        _load_word_periods(spark, data_dir), new_scratch_path(spark, "list-history")
    )


def screen_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's point-in-time verdict, using the main list as of when the request was received."""
    return compute_verdicts_as_of(
        read_request_log(spark, data_dir),
        _load_word_periods(spark, data_dir),
        MAIN_LIST,
    )


def list_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on historical traffic of each word that the candidate list adds or drops."""
    old_words = listed_words(spark, data_dir)
    new_words = listed_words(spark, data_dir, CANDIDATE_LIST)
    return lists.compute_change_impact(
        read_request_log(spark, data_dir), old_words, new_words
    )


def list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and matched requests shared by each pair of lists."""
    return lists.compute_list_overlaps(
        read_request_log(spark, data_dir), read_table(spark, data_dir, "word_lists")
    )


def estimate_list_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each list's hit rate from a 10% random sample of requests."""
    return lists.estimate_hit_rates(
        read_request_log(spark, data_dir), read_table(spark, data_dir, "word_lists")
    )


def word_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each word in the main list matches, is the only match, and is confirmed by review."""
    return lists.build_word_scorecard(
        read_request_log(spark, data_dir),
        listed_words(spark, data_dir),
        read_review_log(spark, data_dir),
    )


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of words from the main list that co-occur in requests."""
    return lists.compute_cooccurrence(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def greedy_short_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select a subset of the main list that covers 90% of the requests it matches."""
    return select_covering_words(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def prune_list_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words to remove from the main list because they block more harmless requests than abusive ones."""
    words = listed_words(spark, data_dir)
    output_path = new_scratch_path(spark, "pruned-list")
    return prune_word_list(
        read_request_log(spark, data_dir),
        MAIN_LIST,
        words,
        read_review_log(spark, data_dir),
        output_path,
    )


def check_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find problems in the gateway configuration, including scopes and routes that match no traffic."""
    return policies.find_policy_problems(
        read_config(spark, data_dir), read_request_log(spark, data_dir)
    )


def policy_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged requests that each policy would have applied to, matched and blocked."""
    return policies.policy_effects(
        read_request_log(spark, data_dir), load_configured_policies(spark, data_dir)
    )


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose verdict or blocking policy would change under the candidate configuration."""
    old_policies = load_configured_policies(spark, data_dir)
    new_policies = load_policies(read_config(spark, data_dir, tables="candidate"))
    return policies.compare_configurations(
        read_request_log(spark, data_dir), old_policies, new_policies
    )


def unprotected_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes and tenants with requests that are not covered by any enforcing policy."""
    return policies.unprotected_traffic(
        read_request_log(spark, data_dir), load_configured_policies(spark, data_dir)
    )
