"""Streaming metrics for requests and call timings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.analysis.latency import filter_valid_timings
from textgate.functions.matching import Words
from textgate.functions.timeslots import (
    DAY,
    HOUR,
    format_interval,
    microseconds,
    utc_hour,
)
from textgate.operators.request_log import is_rejected
from textgate.sources.tables import SCHEMAS
from textgate.storage.keyed_table import KeyedTable
from textgate.streaming.runtime import (
    deduplicate_stream,
    read_committed_output,
    start_append_stream,
    start_upsert_stream,
)


def start_hourly_counts(
    requests: DataFrame,
    words: Words,
    folder: str,
    *,
    late_after: timedelta = HOUR,
    horizon: timedelta | None = None,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Count requests and rejections per tenant and UTC hour of ``received_at``, regardless of arrival order.

    Requests logged more than ``late_after`` after receipt go to a separate late-data output instead. Lateness is
    computed per row rather than from a watermark, so the counts do not depend on micro-batch boundaries.
    """
    is_late = F.unix_micros("logged_at") - F.unix_micros("received_at") > microseconds(
        late_after
    )
    hour = utc_hour("received_at").alias("hour_start")
    evaluated_df = requests.filter(~is_late).select(
        "request_id", "tenant_id", hour, is_rejected(words)
    )
    counts_df = (
        deduplicate_stream(evaluated_df, horizon)
        .groupBy("tenant_id", "hour_start")
        .agg(F.count("*").alias("requests"), F.count_if("rejected").alias("rejected"))
    )
    return [
        start_upsert_stream(
            counts_df, folder, _hourly_table(requests.sparkSession, folder), every=every
        ),
        start_append_stream(
            deduplicate_stream(requests.filter(is_late), horizon),
            f"{folder}/late",
            every=every,
        ),
    ]


def read_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts written by ``start_hourly_counts``, including hours that are still open."""
    return _hourly_table(spark, folder).read()


def read_late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late requests that ``start_hourly_counts`` excluded from its counts."""
    return read_committed_output(spark, f"{folder}/late", SCHEMAS["prompt_requests"])


def _hourly_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "tenant_id string, hour_start timestamp, requests bigint, rejected bigint"
    return KeyedTable(
        spark, f"{folder}/hours", schema, keys=["hour_start", "tenant_id"]
    )


def start_latency_monitor(
    timings: DataFrame,
    folder: str,
    *,
    window_duration: timedelta = DAY,
    slide_duration: timedelta = 6 * HOUR,
    slow_threshold_us: float = 100,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate call latency per CPU and matcher over sliding windows.

    There is no watermark, so late timings are still counted. State grows by a few rows a day per CPU and matcher.
    """
    window_stats_df = (
        filter_valid_timings(timings)
        .groupBy(
            "cpu",
            "impl",
            F.window(
                "measured_at",
                format_interval(window_duration),
                format_interval(slide_duration),
            ),
        )
        .agg(
            F.count("*").alias("calls"),
            F.avg("elapsed_us").alias("mean_us"),
            F.max("elapsed_us").alias("max_us"),
            F.count_if(F.col("elapsed_us") > slow_threshold_us).alias("slow_calls"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return start_upsert_stream(
        window_stats_df,
        folder,
        _latency_table(timings.sparkSession, folder),
        every=every,
    )


def read_latency_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the windowed latency statistics written by ``start_latency_monitor``."""
    return _latency_table(spark, folder).read()


def _latency_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = """cpu string, impl string, window_start timestamp,
                calls bigint, mean_us double, max_us double, slow_calls bigint"""
    return KeyedTable(
        spark, f"{folder}/windows", schema, keys=["window_start", "cpu", "impl"]
    )
