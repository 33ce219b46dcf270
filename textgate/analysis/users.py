"""Per-user rejection and retry analysis. Traffic can be heavily skewed by user, so windows are bucketed by time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.matching import Words
from textgate.functions.timeslots import DAY, MINUTE, SECOND, microseconds, slot_number
from textgate.operators.hot_groups import with_running_sum
from textgate.operators.request_log import is_rejected, select_distinct_requests
from textgate.storage.scratch import materialize


def repeat_offenders(
    requests: DataFrame,
    words: Words,
    *,
    window_duration: timedelta = DAY,
    min_rejections: int = 3
) -> DataFrame:
    """Return the users with at least ``min_rejections`` rejections in a sliding window of ``window_duration``.

    ``peak`` is the highest rejection count in any window (start exclusive, end inclusive), and ``peak_at`` is when
    it was first reached. ``requests`` and ``rejected`` are the user's totals.
    """
    evaluated = select_distinct_requests(
        requests.filter(F.col("user_id").isNotNull()),
        "user_id",
        "received_at",
        is_rejected(words),
    )
    rejected_at = F.when(F.col("rejected"), F.col("received_at")).alias("at")
    counts = materialize(
        evaluated.groupBy("user_id", rejected_at).agg(
            F.count("*").alias("requests"), F.count_if("rejected").alias("rejected")
        )
    )
    totals = counts.groupBy("user_id").agg(
        F.sum("requests").alias("requests"), F.sum("rejected").alias("rejected")
    )

    # Compute the sliding count as a running sum: +1 when a rejection enters the window and -1 when it leaves.
    entry_event = F.struct("at", F.col("rejected").alias("change"))
    exit_event = F.struct(
        F.timestamp_micros(F.unix_micros("at") + microseconds(window_duration)).alias(
            "at"
        ),
        (-F.col("rejected")).alias("change"),
    )
    deltas = counts.filter("rejected > 0").select(
        "user_id", F.inline(F.array(entry_event, exit_event))
    )
    rolling_counts = with_running_sum(
        deltas, "user_id", "at", "change", slot=slot_number("at", SECOND), name="level"
    )
    peaks = (
        rolling_counts.filter(F.col("level") >= min_rejections)
        .groupBy("user_id")
        .agg(
            F.max("level").alias("peak"),
            F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
        )
    )
    return totals.join(peaks, "user_id")


def find_retries(
    requests: DataFrame, words: Words, *, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Pair each rejection with the same user's next accepted request for the same prompt, if within ``max_gap``.

    The retry must be strictly later, with ties broken by smallest request id. Several rejections can share a retry.
    """
    user_requests = requests.filter(F.col("user_id").isNotNull())
    time_columns = F.unix_micros("received_at").alias("at"), slot_number(
        "received_at", SECOND
    ).alias("second")
    evaluated = materialize(
        select_distinct_requests(
            user_requests, "user_id", "prompt_id", *time_columns, is_rejected(words)
        )
    )

    # Sort requests only within one-second buckets, and backfill each bucket's first accepted request to earlier ones.
    keys = ["user_id", "prompt_id"]
    accepted_request = F.when(~F.col("rejected"), F.struct("at", "request_id"))
    later_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = evaluated.groupBy(*keys, "second").agg(
        F.min(accepted_request).alias("first")
    )
    backfilled = buckets.select(
        *keys, "second", F.min("first").over(later_buckets_window).alias("carried")
    )
    same_bucket_window = (
        Window.partitionBy(*keys, "second")
        .orderBy(F.desc("at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        evaluated.join(backfilled, [*keys, "second"])
        .withColumn(
            "retry",
            F.coalesce(F.min(accepted_request).over(same_bucket_window), "carried"),
        )
        .withColumn("gap_us", F.col("retry.at") - F.col("at"))
        .filter(F.col("rejected") & (F.col("gap_us") <= microseconds(max_gap)))
        .select(
            "request_id",
            "user_id",
            F.col("retry.request_id").alias("retry_id"),
            "gap_us",
        )
    )
