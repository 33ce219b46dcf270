"""Deduplicate the request log to one row per request, the starting point for all traffic reports.

The log can contain a request many times, always as exact duplicates. When a report does not need the payload, it is
screened during the scan and dropped, so only narrow rows are shuffled. Duplicates are removed map-side before that
shuffle, so even a request that makes up a third of the log cannot overload a task.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.arrays import is_non_empty
from textgate.functions.json_text import json_strings
from textgate.functions.matching import Matcher, Words
from textgate.operators.bloom import BloomFilter
from textgate.operators.deletion_vectors import (
    DeletionVectors,
    ensure_addressable,
    row_address,
)


def request_strings() -> Column:
    """Extract the string values from a logged request's ``args``, or null if it cannot be parsed."""
    return json_strings("args")


def is_rejected(words: Words | Matcher) -> Column:
    """Return the ``rejected`` column, which is true if a word matches the request or its payload cannot be parsed."""
    return F.coalesce(Matcher.of(words).any_hit(request_strings()), F.lit(True)).alias(
        "rejected"
    )


def select_distinct_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and ``columns``, with one row per request."""
    return requests.select("request_id", *columns).distinct()


def drop_copies(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, keeping all columns. The result is partitioned by that key, ready for a join."""
    return requests.dropDuplicates(["request_id"])


def deduplicate_requests(requests: DataFrame) -> Iterator[DataFrame]:
    """Deduplicate requests without shuffling payloads, returning all columns in chunks for ``publish``.

    Duplicates after the first occurrence are identified from the ID column alone and marked in deletion vectors. All
    rows with a null ID are kept.
    """
    addressable_df = ensure_addressable(requests)
    addresses = addressable_df.select(
        "request_id", row_address(addressable_df).alias("address")
    ).filter("request_id IS NOT NULL")
    duplicate_ids = addresses.groupBy("request_id").agg(
        F.min("address").alias("first"), F.count("*").alias("copies")
    )
    duplicate_ids = duplicate_ids.filter("copies > 1").select(
        F.col("request_id").alias("repeated_id"), "first"
    )
    # The null-safe join key prevents reuse of the aggregation's partitioning, where a skewed ID could not be split.
    duplicate_rows = addresses.join(
        duplicate_ids, F.col("request_id").eqNullSafe(F.col("repeated_id"))
    ).filter("address != first")
    return DeletionVectors(duplicate_rows.select("address.*")).remaining(addressable_df)


def find_word_hits(
    requests: DataFrame, words: Words | Matcher, *columns: Column | str
) -> DataFrame:
    """Return one row per matching request, with ``columns`` and the sorted, lowercased ``words`` that matched."""
    matches_df = requests.select(
        "request_id",
        *columns,
        Matcher.of(words).words_in(request_strings()).alias("words")
    )
    return matches_df.filter(is_non_empty("words")).distinct()


def latest_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(request_id, label)`` per reviewed request, where ``label`` is true if the latest review says block."""
    latest_label = F.max_by("should_block", F.struct("reviewed_at", "review_id"))
    return reviews.groupBy("request_id").agg(
        F.coalesce(latest_label, F.lit(False)).alias("label")
    )


def prefilter_reviewed_requests(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Drop most unreviewed requests with a Bloom filter, without a shuffle. All reviewed requests are kept."""
    return BloomFilter(reviews, F.xxhash64("request_id")).sift(requests)


def review_outcome(blocked: Column, label: Column) -> Column:
    """Classify a verdict against its label as ``true_block``, ``false_block``, ``miss`` or ``true_pass``."""
    return (
        F.when(blocked & label, "true_block")
        .when(blocked, "false_block")
        .when(label, "miss")
        .otherwise("true_pass")
    )
