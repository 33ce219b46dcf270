"""Feature extraction for requests. Each function adds a ``features`` column, an array of distinct strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.arrays import empty_string_array
from textgate.functions.tokens import LETTER_TOKEN_PATTERN, distinct_tokens
from textgate.operators.request_log import request_strings


def word_features(requests: DataFrame) -> DataFrame:
    """Add bag-of-words features to each request: the distinct tokens of its strings."""
    with_strings = requests.withColumn("_strings", request_strings())
    return with_strings.withColumn(
        "features", F.coalesce(distinct_tokens("_strings"), empty_string_array())
    ).drop("_strings")


def hit_features(hits: DataFrame) -> DataFrame:
    """Add bag-of-words, matched-word and hit-count features to the output of ``find_word_hits``.

    False positives tend to come from a single listed word, often matched as a substring of a longer, harmless word.
    """
    substring_hits = F.filter(
        F.array_except("words", "features"),
        lambda word: word.rlike(rf"\A{LETTER_TOKEN_PATTERN}\z"),
    )
    count_features = F.array(
        _capped_count_feature("hits", F.size("words")),
        _capped_count_feature("plain hits", F.size("words") - F.size(substring_hits)),
    )
    match_features = F.transform(
        "words", lambda word: F.concat(F.lit("listed: "), word)
    )
    return word_features(hits).withColumn(
        "features", F.concat("features", match_features, count_features)
    )


def _capped_count_feature(name: str, count: Column) -> Column:
    return F.concat(
        F.lit(f"{name}: "),
        F.when(count >= 3, "3 or more").otherwise(count.cast("string")),
    )
