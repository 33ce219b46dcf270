"""Evaluate each list in a test suite against each of the suite's samples. All functions take ``parse_suites`` output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.functions.arrays import array_sum
from textgate.functions.matching import match_per_row_words
from textgate.sources.suites import compute_suite_sizes, filter_valid_suites

EXACT_CASE = "exact_case"
IGNORE_CASE = "ignore_case"
SUITE_BEHAVIOURS = (EXACT_CASE, IGNORE_CASE)


def suite_verdicts(suites: DataFrame, *behaviours: str) -> DataFrame:
    """Return the expected and actual verdict for each list, sample and behaviour in each valid suite.

    Each suite is one file and is evaluated within a single task, without a shuffle. Each list is compiled once per
    behaviour, so the cost scales with the sum of the list size and the text length, not their product.
    """
    lists = filter_valid_suites(suites).select(
        "suite_id", "samples", F.posexplode("lists").alias("list_pos", "list")
    )
    hits = [
        match_per_row_words(
            "list.words", "samples.text", case_sensitive=name == EXACT_CASE
        )
        for name in behaviours
    ]
    evaluated = lists.withColumn(
        "hits", F.map_from_arrays(F.lit(list(behaviours)), F.array(*hits))
    )
    runs = evaluated.select(
        "*",
        F.col("list.name").alias("list_name"),
        F.explode("hits").alias("behaviour", "blocked"),
    )

    expected = F.col("sample.should_block")
    actual = F.col("blocked")[F.col("sample_pos")]
    return runs.select(
        "*", F.posexplode("samples").alias("sample_pos", "sample")
    ).select(
        "suite_id",
        "behaviour",
        "list_pos",
        "sample_pos",
        "list_name",
        F.col("sample.name").alias("sample_name"),
        F.length("sample.text").cast("bigint").alias("text_length"),
        expected.alias("expected_block"),
        actual.alias("actual_blocked"),
        (expected == actual).alias("matches_expected"),
    )


def summarize_suite_results(suites: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Report whether each suite ``passed`` under each behaviour, given the mismatched verdicts.

    An invalid suite fails and has null counts.
    """
    is_valid = F.col("status") == "ok"
    counts = mismatches.groupBy("suite_id", "behaviour").agg(
        F.count_if("actual_blocked").alias("false_blocks"),
        F.count_if("expected_block").alias("misses"),
    )
    runs = suites.withColumn(
        "combinations", F.array_size("lists").cast("bigint") * F.array_size("samples")
    )
    runs = runs.withColumn("behaviour", F.explode(F.lit(list(SUITE_BEHAVIOURS))))
    return runs.join(counts, ["suite_id", "behaviour"], "left").select(
        "suite_id",
        "file_path",
        "status",
        "behaviour",
        "combinations",
        *(
            F.when(is_valid, F.zeroifnull(name)).alias(name)
            for name in ("false_blocks", "misses")
        ),
        (is_valid & F.col("misses").isNull()).alias("passed"),
    )


def summarize_workloads(suites: DataFrame) -> DataFrame:
    """Return each valid suite's list, sample and word counts, and its min, max and floored mean text length."""
    sample_count = F.size("text_lengths").cast("bigint")
    return compute_suite_sizes(suites).select(
        "suite_id",
        F.size("list_sizes").cast("bigint").alias("lists"),
        sample_count.alias("samples"),
        "word_count",
        F.array_min("text_lengths").alias("min_length"),
        F.array_max("text_lengths").alias("max_length"),
        F.floor(F.try_divide(array_sum("text_lengths"), sample_count)).alias(
            "mean_length"
        ),
    )
