"""Maintenance jobs for word lists and phrase tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.analysis.feeds import vetted_phrases, add_covering_phrase
from textgate.analysis.list_tuning import select_words_to_remove
from textgate.functions.matching import Words, to_phrase_table
from textgate.storage.outputs import publish
from textgate.storage.scratch import stored


def prune_word_list(
    requests: DataFrame, list_name: str, words: Words, reviews: DataFrame, output: str
) -> DataFrame:
    """Write the list pruned by ``select_words_to_remove``, preserving order and case, and return the removal steps."""
    removal_steps = select_words_to_remove(requests, words, reviews)
    retained = to_phrase_table(requests.sparkSession, words).join(
        removal_steps, F.lower("phrase") == F.col("word"), "left_anti"
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "phrase")))["phrase"]
    publish(
        retained.agg(F.lit(list_name).alias("list_name"), ordered_words.alias("words")),
        output,
    )
    return removal_steps


def validate_phrase_deliveries(
    deliveries: DataFrame,
    phrases: DataFrame,
    requests: DataFrame,
    reviews: DataFrame,
    output: str,
) -> DataFrame:
    """Backtest delivered phrases on logged traffic before they go live, and return the ``vetted_phrases`` result.

    ``<output>/phrases`` holds the next phrase table: the current table plus the admitted rows, unchanged. The other
    rows go to ``<output>/set_aside`` with their status and counts. A rerun replaces both outputs.
    """
    vetted = stored(
        vetted_phrases(deliveries, phrases, requests, reviews), "vetted-phrases"
    )
    is_admitted = F.col("status") == "admitted"
    publish(vetted.filter(~is_admitted), f"{output}/set_aside")
    publish(
        phrases.unionByName(vetted.filter(is_admitted).select(*phrases.columns)),
        f"{output}/phrases",
    )
    return vetted


def remove_redundant_phrases(phrases: DataFrame, output: str) -> DataFrame:
    """Write the phrase table without rows that affect no verdict, and return the removed rows with ``covered_by``."""
    coverage = add_covering_phrase(phrases)
    is_needed = F.col("covered_by") == F.col("phrase_id")
    publish(coverage.filter(is_needed).drop("covered_by"), output)
    return coverage.filter(~is_needed)
