"""Word list analysis: validation, overlap and change impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.arrays import is_non_empty
from textgate.functions.matching import ListMatcher, Matcher, Words
from textgate.operators.request_log import (
    latest_labels,
    select_distinct_requests,
    request_strings,
    find_word_hits,
)
from textgate.sources.word_lists import extract_list_patterns, load_lists
from textgate.storage.scratch import stored


def validate_word_lists(word_lists: DataFrame) -> DataFrame:
    """Count each list's ``entries``, null words, empty words, case-insensitive duplicates and distinct ``patterns``.

    A list is ``valid`` if its array is non-null and contains no null or empty words. An empty array is valid.
    """
    word = F.col("word")
    entries = word_lists.select(
        "list_name",
        F.col("words").isNotNull().alias("is_set"),
        F.posexplode_outer("words").alias("place", "word"),
    )
    counts = entries.groupBy("list_name", "is_set").agg(
        F.count("place").alias("entries"),
        (F.count("place") - F.count(word)).alias("null_words"),
        F.count_if(word == "").alias("empty_words"),
        F.count_if(word != "").alias("usable"),
        F.count_distinct(F.when(word != "", F.lower(word))).alias("patterns"),
    )
    duplicate_count = (F.col("usable") - F.col("patterns")).alias("repeats")
    is_valid = (F.col("is_set") & (F.col("usable") == F.col("entries"))).alias("valid")
    return counts.select(
        "list_name",
        "entries",
        "null_words",
        "empty_words",
        duplicate_count,
        "patterns",
        is_valid,
    )


def compute_change_impact(
    requests: DataFrame, old_words: Words, new_words: Words
) -> DataFrame:
    """Count the matching ``requests``, changed verdicts and affected tenants for each added or dropped word.

    A request is ``flipped`` if it matches only one of the two lists.
    """
    old_patterns, new_patterns = (
        Matcher(words)
        .pattern_table(requests.sparkSession)
        .select("word", F.lit(change_type).alias("change"))
        for words, change_type in ((old_words, "dropped"), (new_words, "added"))
    )
    change_type = F.when(F.count("*") == 1, F.min("change")).otherwise("kept")
    word_diff = stored(
        old_patterns.union(new_patterns)
        .groupBy("word")
        .agg(change_type.alias("change")),
        "listed-words",
    )
    hits = find_word_hits(
        requests, word_diff.withColumnRenamed("word", "phrase"), "tenant_id"
    )
    is_flipped = (
        F.size(F.collect_set("change").over(Window.partitionBy("request_id"))) == 1
    )
    counts = (
        hits.select("request_id", "tenant_id", F.explode("words").alias("word"))
        .join(word_diff, "word")
        .withColumn("flipped", is_flipped)
        .groupBy("word")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("flipped").alias("flipped"),
            F.count_distinct(F.when(F.col("flipped"), F.col("tenant_id"))).alias(
                "tenants"
            ),
        )
    )
    return word_diff.filter("change != 'kept'").join(counts, "word", "left").fillna(0)


def build_word_scorecard(
    requests: DataFrame, words: Words, reviews: DataFrame
) -> DataFrame:
    """Return each word's hit count, exclusive hit count and the fraction of its reviewed hits that were confirmed."""
    matcher = Matcher(words)
    hits = find_word_hits(requests, matcher, "received_at").join(
        latest_labels(reviews), "request_id", "left"
    )
    scores = (
        hits.select(
            F.explode("words").alias("word"),
            (F.size("words") == 1).alias("sole"),
            "received_at",
            "label",
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("sole").alias("sole_requests"),
            F.max("received_at").alias("last_hit_at"),
            F.count("label").alias("reviewed"),
            F.avg(F.col("label").cast("int")).alias("confirmed_share"),
        )
    )
    all_words = matcher.pattern_table(requests.sparkSession).select("word")
    return all_words.join(scores, "word", "left").fillna(
        0, ["requests", "sole_requests", "reviewed"]
    )


def compute_cooccurrence(requests: DataFrame, words: Words) -> DataFrame:
    """Return the word pairs that match the same ``requests``, with the Jaccard similarity of their request sets."""
    word_sets = (
        find_word_hits(requests, words)
        .groupBy(F.col("words").alias("members"))
        .agg(F.count("*").alias("requests"))
    )
    union_size = F.col("requests_a") + F.col("requests_b") - F.col("requests")
    return _aggregate_pair_counts(word_sets).select(
        F.col("a").alias("word_a"),
        F.col("b").alias("word_b"),
        "requests",
        (F.col("requests") / union_size).alias("jaccard"),
    )


def compute_list_overlaps(requests: DataFrame, word_lists: DataFrame) -> DataFrame:
    """For every pair of lists, count the shared words and the requests that match each list and both lists."""
    matcher = ListMatcher(load_lists(word_lists))
    hits = select_distinct_requests(
        requests, matcher.lists_in(request_strings()).alias("members")
    ).filter(is_non_empty("members"))
    request_counts = hits.groupBy("members").agg(F.count("*").alias("requests"))
    lists_by_word = (
        extract_list_patterns(word_lists)
        .groupBy("word")
        .agg(F.sort_array(F.collect_set("list_name")).alias("members"))
    )
    word_counts = lists_by_word.groupBy("members").agg(
        F.count("*").alias("shared_words")
    )
    # Add a zero-count set containing every list so that pairs with no overlap still get a row.
    all_lists_row = requests.sparkSession.range(0, 1, 1, 1).select(
        matcher.all_lists().alias("members")
    )

    set_counts = request_counts.unionByName(
        word_counts, allowMissingColumns=True
    ).unionByName(all_lists_row, allowMissingColumns=True)
    return _aggregate_pair_counts(set_counts.fillna(0)).select(
        F.col("a").alias("list_a"),
        F.col("b").alias("list_b"),
        "shared_words",
        F.col("requests_a").alias("hit_a"),
        F.col("requests_b").alias("hit_b"),
        F.col("requests").alias("hit_both"),
    )


def _aggregate_pair_counts(set_counts: DataFrame) -> DataFrame:
    """Sum the counts of sorted ``members`` sets by pair ``a < b``, and add each member's total ``requests``.

    Members are configured words or list names, and identical sets are already aggregated, so the number of pairs is
    bounded by the configuration rather than by traffic volume.
    """
    count_columns = [name for name in set_counts.columns if name != "members"]
    exploded = set_counts.select("*", F.posexplode("members").alias("place", "a"))
    pairs = exploded.withColumn(
        "b", F.explode(F.slice("members", F.col("place") + 1, F.size("members")))
    )
    totals = pairs.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    member_total = F.max(F.when(F.col("a") == F.col("b"), F.col("requests")))
    return totals.withColumns(
        {
            f"requests_{side}": member_total.over(Window.partitionBy(side))
            for side in "ab"
        }
    ).filter("a != b")


def estimate_hit_rates(
    requests: DataFrame, word_lists: DataFrame, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each list's hit rate by matching against a random ``fraction`` of the requests.

    Sampling is by a hash of the request id, so it is deterministic and duplicates are sampled together.
    """
    matcher = ListMatcher(load_lists(word_lists))
    is_sampled = (
        F.shiftrightunsigned(F.xxhash64("request_id", F.lit(seed)), 11)
        < fraction * 2**53
    )
    with_sample_flag = requests.withColumn("drawn", is_sampled).withColumn(
        "args", F.when(F.col("drawn"), F.col("args"))
    )
    evaluated = select_distinct_requests(
        with_sample_flag, "drawn", matcher.lists_in(request_strings()).alias("lists")
    )
    counts = (
        evaluated.groupBy("drawn", "lists")
        .count()
        .withColumn("list_name", F.explode(matcher.all_lists()))
    )
    totals = counts.groupBy("list_name").agg(
        F.sum("count").alias("requests"),
        F.sum(F.when(F.col("drawn"), F.col("count"))).alias("sampled"),
        F.sum(
            F.when(F.array_contains("lists", F.col("list_name")), F.col("count"))
        ).alias("hit"),
    )
    per_list = (
        word_lists.select("list_name").join(totals, "list_name", "left").fillna(0)
    )
    return per_list.select(
        "list_name",
        "requests",
        "sampled",
        F.try_divide("hit", "sampled").alias("hit_rate"),
    )
