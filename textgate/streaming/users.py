"""Streaming jobs that track rejections per user and tolerate out-of-order data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.functions.matching import Words
from textgate.functions.timeslots import MINUTE, microseconds, slot_number
from textgate.operators.hot_groups import salt
from textgate.operators.request_log import is_rejected
from textgate.storage.keyed_table import KeyedTable
from textgate.streaming.runtime import deduplicate_stream, start_upsert_stream

# Number of rejections at which a user becomes a repeat offender.
STRIKES = 3

# A gap longer than this between a user's consecutive rejections ends a burst.
BURST_GAP = 10 * MINUTE


def _get_distinct_rejections(
    requests: DataFrame, words: Words, horizon: timedelta | None
) -> DataFrame:
    """Return deduplicated rejected requests with a non-null ``user_id``. Only their request IDs are kept in state."""
    user_requests_df = requests.filter(F.col("user_id").isNotNull())
    verdicts_df = user_requests_df.select(
        "request_id", "user_id", "received_at", is_rejected(words)
    )
    return deduplicate_stream(verdicts_df.filter("rejected"), horizon)


def start_strikes(
    requests: DataFrame,
    words: Words,
    folder: str,
    *,
    horizon: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each user's rejection count and earliest ``STRIKES`` rejections, enough to rank late data correctly."""
    table = _strikes_table(requests.sparkSession, folder)
    return start_upsert_stream(
        _get_distinct_rejections(requests, words, horizon),
        folder,
        table,
        merge=_changed_users,
        every=every,
    )


def _changed_users(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Pre-aggregate the batch with a salt to avoid skew, merge it with the stored rows, and return the updated users."""
    agg_exprs = [
        F.sum("strikes").alias("strikes"),
        F.slice(F.sort_array(F.flatten(F.collect_list("earliest"))), 1, STRIKES).alias(
            "earliest"
        ),
    ]
    strikes_df = batch.withColumns(
        {
            "strikes": F.lit(1),
            "earliest": F.array(F.struct("received_at", "request_id")),
        }
    )
    partial_agg_df = strikes_df.groupBy(
        "user_id", salt("request_id").alias("part")
    ).agg(*agg_exprs)
    grouped_by_user = stored.unionByName(
        partial_agg_df, allowMissingColumns=True
    ).groupBy("user_id")
    return grouped_by_user.agg(*agg_exprs, F.count("part").alias("new_parts")).filter(
        "new_parts > 0"
    )


def read_repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with at least three ``strikes``, with the ID and time of their third rejected request."""
    third_strike = F.get("earliest", STRIKES - 1)
    offenders_df = (
        _strikes_table(spark, folder).read().filter(F.col("strikes") >= STRIKES)
    )
    return offenders_df.select(
        "user_id",
        "strikes",
        third_strike["request_id"].alias("third_request_id"),
        third_strike["received_at"].alias("third_at"),
    )


def _strikes_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "user_id bigint, strikes bigint, earliest array<struct<received_at:timestamp, request_id:bigint>>"
    return KeyedTable(
        spark, f"{folder}/strikes", schema, keys=["user_id"], bucket_by="user_id"
    )


def start_bursts(
    requests: DataFrame,
    words: Words,
    folder: str,
    *,
    horizon: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the first and last rejection time and the rejection count per user and ``BURST_GAP``-long time slot.

    Rejections in the same slot always belong to the same burst, so a burst is a sequence of slots. Unlike session
    windows, slots need no watermark: a rejection can arrive arbitrarily late and still merge two bursts.
    """
    slots_df = (
        _get_distinct_rejections(requests, words, horizon)
        .groupBy("user_id", slot_number("received_at", BURST_GAP).alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("rejected"),
        )
    )
    return start_upsert_stream(
        slots_df, folder, _slots_table(requests.sparkSession, folder), every=every
    )


def read_bursts(spark: SparkSession, folder: str, *, at_least: int = 2) -> DataFrame:
    """Return open and closed bursts with ``at_least`` or more rejections. A user has at most 144 slots per day."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(user_window)
    )
    slots_df = (
        _slots_table(spark, folder)
        .read()
        .withColumn("opens", gap_micros > microseconds(BURST_GAP))
    )
    return (
        slots_df.withColumn("burst", F.count_if("opens").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("rejected").alias("rejected"),
        )
        .filter(F.col("rejected") >= at_least)
        .drop("burst")
    )


def _slots_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "user_id bigint, slot bigint, first_at timestamp, last_at timestamp, rejected bigint"
    return KeyedTable(spark, f"{folder}/slots", schema, keys=["user_id", "slot"])
