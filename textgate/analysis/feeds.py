"""Analysis of phrase tables from external feeds. These can be as large as the request log, so they are matched with joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.automata import BROADCAST_LIMIT
from textgate.operators.components import connected_components
from textgate.operators.hot_groups import with_group_total
from textgate.operators.phrase_join import phrase_hits
from textgate.operators.request_log import latest_labels, request_strings
from textgate.sources.word_lists import is_usable
from textgate.storage.scratch import materialize


def find_request_phrase_hits(
    requests: DataFrame,
    phrases: DataFrame,
    *keys: str,
    broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Return the distinct ``(*keys, phrase)`` rows where a lowercased phrase matches a parseable request."""
    return phrase_hits(
        requests, keys, request_strings(), phrases, broadcast_limit=broadcast_limit
    )


def add_covering_phrase(
    phrases: DataFrame, *, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Return the valid phrase rows with ``covered_by``, the ID of the shortest phrase that each one contains.

    Ties are broken by the smallest ``phrase_id``. The rows where ``covered_by`` equals ``phrase_id`` block exactly
    the same requests as the full table.
    """
    valid_phrases = phrases.filter(is_usable("phrase")).withColumn(
        "pattern", F.lower("phrase")
    )
    patterns = materialize(
        valid_phrases.groupBy("pattern").agg(F.min("phrase_id").alias("first_id"))
    )
    substring_hits = phrase_hits(
        patterns,
        ["pattern"],
        F.array("pattern"),
        phrases,
        broadcast_limit=broadcast_limit,
    )
    covering_ids = (
        substring_hits.join(patterns.withColumnRenamed("pattern", "phrase"), "phrase")
        .groupBy("pattern")
        .agg(
            F.min_by("first_id", F.struct(F.length("phrase"), "first_id")).alias(
                "covered_by"
            )
        )
    )
    # AQE can split a skewed phrase key in this join only if neither side is an unmaterialized aggregation.
    return valid_phrases.join(materialize(covering_ids), "pattern").drop("pattern")


def compute_feed_contributions(hits: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count each feed's phrases, phrases with at least one hit (``live_phrases``) and matched requests.

    ``hits`` has columns ``(request_id, phrase)``. ``sole_requests`` counts the requests that no other feed matches.
    A null feed is treated as its own group.
    """
    hits = materialize(hits)
    valid_phrases = phrases.filter(is_usable("phrase"))
    feed_phrases = materialize(
        valid_phrases.select("feed", F.lower("phrase").alias("phrase")).distinct()
    )
    matched_phrases = (
        hits.select("phrase").distinct().withColumn("live_phrases", F.lit(1))
    )
    by_phrase = feed_phrases.join(matched_phrases, "phrase", "left").select(
        "feed", F.lit(1).alias("phrases"), "live_phrases"
    )

    request_feeds = (
        hits.join(feed_phrases, "phrase").select("request_id", "feed").distinct()
    )
    is_only_feed = F.count("*").over(Window.partitionBy("request_id")) == 1
    by_request = request_feeds.select(
        "feed",
        F.lit(1).alias("requests"),
        is_only_feed.cast("int").alias("sole_requests"),
    )

    counts = by_phrase.unionByName(by_request, allowMissingColumns=True).fillna(0)
    return counts.groupBy("feed").agg(
        *(F.sum(name).alias(name) for name in counts.columns if name != "feed")
    )


def find_retroactive_hits(
    requests: DataFrame, phrases: DataFrame, *, broadcast_limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Return the requests that match only phrases whose earliest ``added_at`` is after the request's ``received_at``.

    The ``phrases`` column counts the matching phrases. ``first_phrase`` is the one added first, at ``known_at``.
    """
    valid_phrases = phrases.filter(is_usable("phrase"))
    first_seen = materialize(
        valid_phrases.groupBy(F.lower("phrase").alias("phrase")).agg(
            F.min("added_at").alias("known_at")
        )
    )
    hits = find_request_phrase_hits(
        requests,
        first_seen,
        "request_id",
        "received_at",
        broadcast_limit=broadcast_limit,
    )
    earliest = F.min(F.struct("known_at", "phrase"))
    return (
        hits.join(first_seen, "phrase")
        .groupBy("request_id", "received_at")
        .agg(
            F.count("*").alias("phrases"),
            earliest["phrase"].alias("first_phrase"),
            earliest["known_at"].alias("known_at"),
        )
        .filter("known_at > received_at")
        .drop("received_at")
    )


def vetted_phrases(
    deliveries: DataFrame, phrases: DataFrame, requests: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add a ``status`` and match counts (``requests``, ``abusive``, ``harmless``) to each delivered phrase.

    The status is the first that applies: ``unusable`` (null or empty), ``covered`` (contains one of ``phrases``),
    ``held`` (matches more harmless than abusive requests, based on their latest reviews), otherwise ``admitted``.
    """
    patterns = materialize(
        deliveries.filter(is_usable("phrase"))
        .select(F.lower("phrase").alias("pattern"))
        .distinct()
    )
    covered = phrase_hits(patterns, ["pattern"], F.array("pattern"), phrases)
    hits = find_request_phrase_hits(
        requests, deliveries, "request_id"
    ).withColumnRenamed("phrase", "pattern")
    labelled_hits = hits.join(latest_labels(reviews), "request_id", "left")
    label = F.col("label")
    counts = {
        "requests": F.count("request_id"),
        "abusive": F.count_if(label),
        "harmless": F.count_if(~label),
    }
    pattern_stats = labelled_hits.unionByName(
        covered, allowMissingColumns=True
    ).groupBy("pattern")
    pattern_stats = pattern_stats.agg(
        F.count("phrase").alias("covers"),
        *(count.alias(name) for name, count in counts.items())
    )

    status = (
        F.when(F.isnull("phrase") | (F.col("phrase") == ""), "unusable")
        .when(F.col("covers") > 0, "covered")
        .when(F.col("harmless") > F.col("abusive"), "held")
        .otherwise("admitted")
    )
    # AQE can split a skewed phrase key in this join only if neither side is an unmaterialized aggregation.
    enriched = deliveries.join(
        materialize(pattern_stats), F.lower("phrase") == F.col("pattern"), "left"
    )
    return enriched.select(*deliveries.columns, status.alias("status"), *counts).fillna(
        0, list(counts)
    )


def find_heavy_hitters(hits: DataFrame, *, share: float = 0.005) -> DataFrame:
    """Return the phrases that account for at least the fraction ``share`` of all ``hits`` ``(request_id, phrase)``.

    Counts are exact, since an approximate sketch would save very little once requests are deduplicated.
    """
    counts = materialize(hits.groupBy("phrase").agg(F.count("*").alias("requests")))
    return counts.filter(
        F.col("requests") / counts.agg(F.sum("requests")).scalar() >= share
    )


def find_user_components(hits: DataFrame) -> DataFrame:
    """Find the connected components of users linked by shared phrases in ``hits`` ``(user_id, phrase)``.

    ``ring_id`` is the smallest user ID in the component. Each user is linked only to the smallest user ID for each of
    their phrases, which yields the same components as generating all pairwise edges.
    """
    hits = materialize(hits.filter(F.col("user_id").isNotNull()))
    edges = with_group_total(
        hits, "phrase", F.min, F.col("user_id"), split_by="user_id", name="parent"
    )
    roots = connected_components(
        edges.withColumnRenamed("user_id", "node")
    ).withColumnRenamed("node", "user_id")
    users = hits.select("user_id").distinct().join(roots, "user_id", "left")
    members = users.select("user_id", F.coalesce("root", "user_id").alias("ring_id"))
    members_with_size = with_group_total(
        members, "ring_id", F.sum, F.lit(1), split_by="user_id", name="ring_size"
    )
    return members_with_size.select("user_id", "ring_id", "ring_size")


def find_false_positive_phrases(verdicts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each ``phrase`` that blocked more ``harmless`` than ``abusive`` requests, based on their latest reviews."""
    blocked_requests = verdicts.filter("phrase IS NOT NULL").select(
        "request_id", "phrase"
    )
    counts = F.count_if(~F.col("label")).alias("harmless"), F.count_if("label").alias(
        "abusive"
    )
    return (
        blocked_requests.join(latest_labels(reviews), "request_id")
        .groupBy("phrase")
        .agg(*counts)
        .filter("harmless > abusive")
    )
