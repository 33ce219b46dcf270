"""Named word lists, stored as rows of ``(list_name, words)``."""

import logging
from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.errors import WordListError
from textgate.functions.automata import BROADCAST_LIMIT
from textgate.sources.config_files import (
    is_config_file,
    read_config_file,
    required,
    validate_string_list,
)
from textgate.sources.tables import (
    SCHEMAS,
    collect_configuration,
    collect_within_limit,
    create_local_df,
    read_parquet,
)
from textgate.storage.scratch import stored

log = logging.getLogger(__name__)


def read_word_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read word lists from Parquet, or from a JSON or YAML file of the form ``deny_word_lists: [{name, words}]``."""
    if not is_config_file(path):
        return read_parquet(spark, path, "word_lists")
    entries = required(read_config_file(spark, path), "deny_word_lists")
    rows = [
        (
            required(entry, "name"),
            validate_string_list(required(entry, "words"), "words"),
        )
        for entry in entries
    ]
    return create_local_df(spark, rows, SCHEMAS["word_lists"])


def filter_valid_words(
    words: Sequence[str | None] | None, description: str
) -> list[str]:
    """Drop null and empty entries from ``words``, logging a warning. An empty word would match every text."""
    entries = list(words or [])
    _warn_invalid_words(description, entries.count(None), entries.count(""))
    return [word for word in entries if word not in (None, "")]


def _warn_invalid_words(description: str, null_count: int, empty_count: int) -> None:
    if null_count or empty_count:
        log.warning(
            "%s: ignoring %d null and %d empty words",
            description,
            null_count,
            empty_count,
        )


def load_list(word_lists: DataFrame, name: str) -> list[str] | DataFrame:
    """Load one list's valid words, preserving order and spelling. Raise if the list is missing or duplicated.

    A list over ``BROADCAST_LIMIT`` bytes is returned as a ``(place, phrase)`` DataFrame instead of being collected.
    """
    too_large = F.octet_length(F.to_json(F.struct("words"))) > BROADCAST_LIMIT
    list_df = word_lists.filter(F.col("list_name") == name)
    rows = list_df.select(
        too_large.alias("too_large"), F.when(~too_large, F.col("words")).alias("words")
    ).take(2)
    if len(rows) != 1:
        raise WordListError(
            f"word list {name!r} is {'defined more than once' if rows else 'missing'}"
        )
    if not rows[0].too_large:
        return filter_valid_words(rows[0].words, f"word list {name!r}")
    return collect_valid_lists(
        list_df.select("list_name", "words"), lambda name: f"word list {name!r}"
    )[name]


def load_lists(word_lists: DataFrame) -> dict[str, list[str] | DataFrame]:
    """Load the valid words of every list, keyed by name. Lists with no valid words are included."""
    return collect_valid_lists(
        word_lists.select("list_name", "words"), lambda name: f"word list {name!r}"
    )


def collect_valid_lists(
    lists: DataFrame, describe: Callable[[Hashable], str]
) -> dict[Hashable, list[str] | DataFrame]:
    """Collect valid words by key from ``(key, words)`` rows. Return DataFrames if the total is too big to broadcast."""
    lists = lists.toDF("key", "words")
    if (rows := collect_within_limit(lists, BROADCAST_LIMIT)) is not None:
        loaded = [
            (key, filter_valid_words(words, describe(key))) for key, words in rows
        ]
    else:
        # Each list is a single row read by one task, so repartition its words before processing them.
        words_df = lists.select(
            "key", F.posexplode("words").alias("place", "phrase")
        ).filter(is_usable("phrase"))
        words_df = stored(words_df.repartitionByRange("key", "place"), "listed-words")
        loaded = []
        counts = (
            F.zeroifnull(F.array_size(F.filter("words", check)))
            for check in (F.isnull, _is_empty, is_usable)
        )
        for key, null_count, empty_count, valid_count in collect_configuration(
            lists.select("key", *counts), "list names"
        ):
            _warn_invalid_words(describe(key), null_count, empty_count)
            loaded.append(
                (
                    key,
                    (
                        words_df.filter(F.col("key") == key).drop("key")
                        if valid_count
                        else []
                    ),
                )
            )
    if len(dict(loaded)) < len(loaded):
        raise WordListError("a word list is defined more than once")
    return dict(loaded)


def _is_empty(word: Column) -> Column:
    return word == ""


def is_usable(word: Column | str) -> Column:
    """Return a filter condition that keeps words that are neither null nor empty."""
    return (F.col(word) if isinstance(word, str) else word) != ""


def extract_list_patterns(word_lists: DataFrame) -> DataFrame:
    """Explode the lists into distinct ``(list_name, word)`` rows of lowercased valid words."""
    words_df = word_lists.select("list_name", F.explode("words").alias("word"))
    return (
        words_df.filter(is_usable("word"))
        .withColumn("word", F.lower("word"))
        .distinct()
    )
