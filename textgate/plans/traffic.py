"""Queries on request traffic and main-list rejections by tenant, user and time."""

from pyspark.sql import DataFrame, SparkSession

from textgate.analysis import traffic, users
from textgate.plans.inputs import listed_words, read_request_log
from textgate.storage.outputs import publish
from textgate.storage.scratch import new_scratch_path


def payload_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload text volume per prompt, including how much a top-level scan misses."""
    return traffic.profile_payloads(read_request_log(spark, data_dir))


def unreadable_payload_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload parse failures by tenant, route and cause: truncated, duplicate key or invalid JSON."""
    return traffic.count_parse_failures(read_request_log(spark, data_dir))


def daily_block_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rejections and affected users per tenant and day, with subtotals."""
    return traffic.compute_block_rates(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def top_words_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently matched main-list words for each tenant."""
    return traffic.get_top_words(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def block_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which rejections spike above the previous day's baseline."""
    return traffic.detect_rejection_spikes(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def approx_rejected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's distinct rejected users per day and trailing week from stored daily sketches."""
    sketches = traffic.build_rejected_user_sketches(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )
    return traffic.estimate_rejected_users_by_day(
        publish(sketches, new_scratch_path(spark, "user-sketches"))
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with three or more rejected requests in any 24-hour window."""
    return users.repeat_offenders(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def retries_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejections followed by an accepted request from the same user within ten minutes."""
    return users.find_retries(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )
