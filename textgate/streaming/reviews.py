"""Join streaming reviews to the verdicts of streaming requests, regardless of which arrives first.

A stream-stream join would keep every review in state indefinitely and send all reviews of a request to one task.
Instead, an aggregation keeps one small state row per request and collapses duplicates and repeated lookups before the
shuffle. Once a request has both a verdict and a review, the verdict is emitted in every micro-batch that contains the
request or a review of it. These verdicts are then batch-joined to the new reviews and to the stored pending reviews.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.functions.matching import Words
from textgate.functions.timeslots import DAY, microseconds
from textgate.operators.request_log import is_rejected, review_outcome
from textgate.storage.keyed_table import KeyedTable
from textgate.streaming.runtime import cached, start_for_each_batch


def start_review_outcomes(
    requests_df: DataFrame,
    reviews_df: DataFrame,
    words: Words,
    job_dir: str,
    *,
    within: timedelta = 2 * DAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write, exactly once, the outcome of each review made between ``received_at`` and ``received_at + within``."""
    label_col = F.coalesce("should_block", F.lit(False)).alias("label")
    labels_df = reviews_df.select("request_id", "review_id", "reviewed_at", label_col)
    lookups_df = reviews_df.select("request_id", F.lit(True).alias("asked"))
    verdicts_df = (
        requests_df.select("request_id", "received_at", is_rejected(words))
        .unionByName(lookups_df, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            *(F.max(name).alias(name) for name in ("received_at", "rejected", "asked"))
        )
        .filter("asked and rejected is not null")
    )
    combined_df = verdicts_df.unionByName(labels_df, allowMissingColumns=True)
    outcomes_table = _outcomes_table(requests_df.sparkSession, job_dir)
    pending_table = _pending_reviews_table(requests_df.sparkSession, job_dir)
    join_batch = partial(_join_review_batch, outcomes_table, pending_table, within)
    return start_for_each_batch(
        combined_df, job_dir, join_batch, is_done=pending_table.has_applied, every=every
    )


def _join_review_batch(
    outcomes: KeyedTable,
    waiting: KeyedTable,
    within: timedelta,
    batch: DataFrame,
    label: str,
) -> None:
    """Upsert the outcomes, then the reviews whose pending status changed. The second write marks the batch as done."""
    with cached(batch):
        verdicts_df = batch.filter("asked").select(
            "request_id", "received_at", "rejected"
        )
        # Build the joins from the caller's session to get adaptive skew handling, which the batch's session lacks.
        pending_df = waiting.read(near=verdicts_df).filter("waits")
        new_reviews_df = batch.filter(F.col("asked").isNull()).withColumn(
            "waits", F.lit(False)
        )
        reviews_df = pending_df.unionByName(
            new_reviews_df.select(*pending_df.columns)
        ).join(verdicts_df, "request_id", "left")

        delay_micros = F.unix_micros("reviewed_at") - F.unix_micros("received_at")
        matched_df = reviews_df.filter(delay_micros.between(0, microseconds(within)))
        outcomes.upsert(
            matched_df.withColumn(
                "outcome", review_outcome(F.col("rejected"), F.col("label"))
            ),
            label,
        )
        is_pending = F.col("rejected").isNull()
        waiting.upsert(
            reviews_df.filter(is_pending != F.col("waits")).withColumn(
                "waits", is_pending
            ),
            label,
        )


def read_review_outcomes(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the outcomes written by ``start_review_outcomes``."""
    return _outcomes_table(spark, job_dir).read()


def _outcomes_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{job_dir}/outcomes",
        "review_id bigint, request_id bigint, outcome string",
        ["review_id"],
    )


def _pending_reviews_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    schema = "request_id bigint, review_id bigint, reviewed_at timestamp, label boolean, waits boolean"
    return KeyedTable(
        spark,
        f"{job_dir}/waiting",
        schema,
        keys=["request_id", "review_id"],
        bucket_by="request_id",
    )
