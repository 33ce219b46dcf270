"""Traffic and rejection metrics. Functions that take ``requests`` accept the raw request log, including duplicates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.arrays import array_sum
from textgate.functions.json_grammar import ERROR_CAUSES
from textgate.functions.json_text import json_string_lengths, unreadable_cause
from textgate.functions.matching import Words
from textgate.functions.timeslots import HOUR, slot_number, slot_start, utc_day
from textgate.operators.request_log import (
    is_rejected,
    select_distinct_requests,
    find_word_hits,
)

# 2**14 registers per sketch: a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_block_rates(requests: DataFrame, words: Words) -> DataFrame:
    """Count requests, rejections and distinct rejected users per tenant and UTC day, with subtotals.

    ``level`` is ``tenant_day``, ``tenant``, ``day`` or ``all``, and distinguishes a null tenant from a subtotal.
    """
    evaluated = select_distinct_requests(
        requests,
        "tenant_id",
        utc_day("received_at").alias("day"),
        "user_id",
        is_rejected(words),
    )
    # Pre-aggregate, because the cube replicates each input row once per grouping set.
    counts = evaluated.groupBy(
        "tenant_id", "day", F.when(F.col("rejected"), F.col("user_id")).alias("user_id")
    ).agg(F.count("*").alias("requests"), F.count_if("rejected").alias("rejected"))
    totals = counts.cube("tenant_id", "day").agg(
        F.lit(["tenant_day", "tenant", "day", "all"])[F.grouping_id()].alias("level"),
        F.sum("requests").alias("requests"),
        F.sum("rejected").alias("rejected"),
        F.count_distinct("user_id").alias("rejected_users"),
    )
    block_rate = (F.col("rejected") / F.col("requests")).alias("block_rate")
    return totals.select(
        "level",
        "tenant_id",
        "day",
        "requests",
        "rejected",
        "rejected_users",
        block_rate,
    )


def get_top_words(requests: DataFrame, words: Words, *, top_n: int = 5) -> DataFrame:
    """Return each tenant's ``top_n`` words by number of matching requests, breaking ties by ascending word."""
    hits = find_word_hits(requests, words, "tenant_id").select(
        "tenant_id", F.explode("words").alias("word")
    )
    counts = hits.groupBy("tenant_id", "word").agg(F.count("*").alias("requests"))
    rank = F.row_number().over(
        Window.partitionBy("tenant_id").orderBy(F.desc("requests"), "word")
    )
    return counts.select("tenant_id", rank.alias("place"), "word", "requests").filter(
        F.col("place") <= top_n
    )


def detect_rejection_spikes(
    requests: DataFrame,
    words: Words,
    *,
    history_hours: int = 24,
    factor: float = 3,
    min_rejections: int = 5
) -> DataFrame:
    """Return the UTC hours with at least ``min_rejections`` rejections and over ``factor`` times their ``baseline``.

    The baseline is the mean number of hourly rejections over the preceding ``history_hours``, including hours with
    no traffic. Hours without a full lookback period in the log are excluded.
    """
    hour = slot_number("received_at", HOUR)
    evaluated = select_distinct_requests(
        requests, hour.alias("hour"), is_rejected(words)
    )
    hourly = evaluated.groupBy("hour").agg(
        F.count("*").alias("requests"), F.count_if("rejected").alias("rejected")
    )

    # Explode each hour's counts into the following hours to avoid an unpartitioned window over the whole time range.
    lag = F.col("lag")
    totals = (
        hourly.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(history_hours))))
        .groupBy((F.col("hour") + lag).alias("hour"))
        .agg(
            F.sum(F.when(lag == 0, F.col("requests"))).alias("requests"),
            F.sum(F.when(lag == 0, F.col("rejected"))).alias("rejected"),
            F.sum(F.when(lag > 0, F.col("rejected")).otherwise(0)).alias("earlier"),
        )
    )
    has_history = F.col("hour") >= requests.agg(F.min(hour)).scalar() + history_hours
    is_spike = (F.col("rejected") >= min_rejections) & (
        F.col("rejected") * history_hours > factor * F.col("earlier")
    )
    return totals.filter(has_history & is_spike).select(
        slot_start(F.col("hour"), HOUR).alias("hour_start"),
        "requests",
        "rejected",
        (F.col("earlier") / history_hours).alias("baseline"),
    )


def build_rejected_user_sketches(requests: DataFrame, words: Words) -> DataFrame:
    """Count ``rejected`` requests and build a HyperLogLog sketch of their ``users``, per tenant and UTC day.

    Requests with a null ``user_id`` are excluded.
    """
    user_requests = requests.filter(F.col("user_id").isNotNull())
    evaluated = select_distinct_requests(
        user_requests,
        "tenant_id",
        utc_day("received_at").alias("day"),
        "user_id",
        is_rejected(words),
    )
    return (
        evaluated.filter("rejected")
        .groupBy("tenant_id", "day")
        .agg(
            F.count("*").alias("rejected"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )


def estimate_rejected_users_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate each tenant's daily and trailing 7-day distinct rejected users from the daily sketches."""
    lag = F.col("lag")
    exploded = sketches.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return (
        exploded.groupBy("tenant_id", F.date_add("day", lag).alias("day"))
        .agg(
            F.max(F.when(lag == 0, F.col("rejected"))).alias("rejected"),
            F.max(F.when(lag == 0, F.hll_sketch_estimate("users"))).alias("users_day"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_week"),
        )
        .filter(F.col("rejected").isNotNull())
    )


def estimate_rejected_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each tenant's distinct rejected ``users`` over an inclusive date range from the daily sketches."""
    return (
        sketches.filter(F.col("day").between(start_date, end_date))
        .groupBy("tenant_id")
        .agg(
            F.sum("rejected").alias("rejected"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
    )


def profile_payloads(requests: DataFrame) -> DataFrame:
    """Profile payloads per prompt: text volume, nesting depth and the strings that a top-level-only scan would miss."""
    lengths_by_depth = F.col("shape.by_depth")
    string_count = F.array_size(F.flatten(lengths_by_depth))
    top_level_count = F.zeroifnull(
        F.when(F.col("shape.is_object"), F.array_size(F.get(lengths_by_depth, 1)))
    )
    depths = F.transform(
        lengths_by_depth, lambda lengths, depth: F.when(F.size(lengths) > 0, depth)
    )
    payload_stats = select_distinct_requests(
        requests.withColumn("shape", json_string_lengths("args")),
        "prompt_id",
        F.col("shape").isNull().alias("unreadable"),
        string_count.alias("strings"),
        array_sum(F.flatten(lengths_by_depth)).alias("chars"),
        (string_count - top_level_count).alias("hidden_strings"),
        F.array_max(depths).alias("max_depth"),
    )
    return payload_stats.groupBy("prompt_id").agg(
        F.count("*").alias("requests"),
        F.count_if("unreadable").alias("unreadable"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("strings", "chars", "hidden_strings")
        ),
        F.max("max_depth").alias("max_depth"),
    )


def count_parse_failures(requests: DataFrame) -> DataFrame:
    """Return the tenants and routes with ``unreadable`` payloads, with a count for each cause of parse failure."""
    parse_results = select_distinct_requests(
        requests, "tenant_id", "route_path", unreadable_cause("args").alias("cause")
    )
    counts = parse_results.groupBy("tenant_id", "route_path").agg(
        F.count("*").alias("requests"),
        F.count("cause").alias("unreadable"),
        *(F.count_if(F.col("cause") == cause).alias(cause) for cause in ERROR_CAUSES),
    )
    return counts.filter("unreadable > 0")
