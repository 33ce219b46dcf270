"""Explain verdicts by locating matches for listed words and detecting occurrences that the gate misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.json_text import json_located_strings, json_strings_and_keys
from textgate.functions.matching import Matcher, Words
from textgate.functions.names import unique_column_name
from textgate.functions.tokens import distinct_tokens
from textgate.operators.request_log import request_strings
from textgate.operators.screen import StringTest, flag

_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Digits and the letters they commonly replace, as arguments for F.translate.
HOMOGLYPHS = "013457", "oieast"


def find_first_hits(df: DataFrame, column: str, matcher: Matcher) -> DataFrame:
    """Return the matching rows with the first match's ``word`` (as spelt in the list) and ``position``."""
    match_col = unique_column_name(df, "first")
    matched = df.withColumn(match_col, matcher.first_in(column)).filter(
        F.isnotnull(match_col)
    )
    return matched.select(*df.columns, f"{match_col}.word", f"{match_col}.position")


def occurrences(
    df: DataFrame, column: str, matcher: Matcher, *, context: int = 20
) -> DataFrame:
    """Return one row per match, replacing ``column`` with the ``word``, its ``position`` and a ``snippet``."""
    matches_col = unique_column_name(df, "matches")
    with_matches = df.withColumn(
        matches_col, matcher.occurrences_in(column, context=context)
    ).drop(column)
    return with_matches.select("*", F.inline(matches_col)).drop(matches_col)


def compute_conversation_verdicts(turns: DataFrame, predicate: StringTest) -> DataFrame:
    """Aggregate ``(conv_id, turn, text)`` chat logs into turn counts, a verdict and the first matching turn per conversation."""
    return (
        flag(turns, "text", predicate)
        .groupBy("conv_id")
        .agg(
            F.count("*").alias("turns"),
            F.count_if("blocked").alias("hit_turns"),
            F.bool_or("blocked").alias("blocked"),
            F.min(F.when(F.col("blocked"), F.col("turn"))).alias("first_hit_turn"),
        )
    )


def locate_hits(requests: DataFrame, words: Words) -> DataFrame:
    """Return the JSON ``pointer`` and ``depth`` of every matching string in each request, with one row per ``word``."""
    matcher = Matcher(words)
    # Building JSON pointers is more expensive than matching, so filter to matching payloads first.
    matched = requests.select(
        "request_id", "args", matcher.any_hit(request_strings()).alias("hit")
    ).filter("hit")
    with_pointers = matched.select(
        "request_id", json_located_strings("args").alias("strings")
    )
    strings = with_pointers.select("request_id", F.inline("strings")).withColumn(
        "words", matcher.words_in(F.array("text"))
    )
    return strings.select(
        "request_id", "pointer", F.explode("words").alias("word"), "depth"
    ).distinct()


def find_embedded_words(requests: DataFrame, words: Words) -> DataFrame:
    """Return each longer ``token`` that contains a listed ``word`` as a substring, with request and tenant counts."""
    matcher = Matcher(words)
    matched = requests.select(
        "request_id",
        "tenant_id",
        matcher.strings_hit(request_strings()).alias("strings"),
    )
    tokens = matched.withColumn(
        "tokens", matcher.strings_hit(distinct_tokens("strings"))
    )
    request_tokens = tokens.select(
        "request_id", "tenant_id", F.explode("tokens").alias("token")
    ).distinct()
    token_counts = request_tokens.groupBy("token").agg(
        F.count("*").alias("requests"), F.count_distinct("tenant_id").alias("tenants")
    )
    return (
        token_counts.withColumn("words", matcher.words_in(F.array("token")))
        .select(F.explode("words").alias("word"), "token", "requests", "tenants")
        .filter(F.col("word") != F.col("token"))
    )


def find_blind_spots(requests: DataFrame, words: Words) -> DataFrame:
    """Return accepted requests that contain a listed word the gate misses, with one row per ``kind`` of evasion.

    ``key``: the word is in a JSON object key. ``split``: it spans two consecutive strings. ``spaced``: it is in one
    string, broken up by non-alphanumeric characters.
    """
    parsed = requests.select(
        "request_id", json_strings_and_keys("args").alias("parts")
    ).filter("parts is not null")
    lowercased = parsed.select(
        "request_id",
        "parts.keys",
        F.transform("parts.strings", F.lower).alias("strings"),
    )
    next_strings = F.slice("strings", 2, F.size("strings"))
    candidates_by_kind = {
        "key": F.col("keys"),
        "split": F.zip_with(
            "strings", next_strings, lambda left, right: F.concat(left, right)
        ),
        "spaced": F.transform(
            "strings", lambda text: F.regexp_replace(text, _SEPARATOR_PATTERN, "")
        ),
    }
    matcher = Matcher(words)
    flagged = lowercased.select(
        "request_id",
        matcher.any_hit(F.col("strings")).alias("rejected"),
        *(
            matcher.any_hit(strings).alias(kind)
            for kind, strings in candidates_by_kind.items()
        ),
    )
    unpivoted = flagged.filter("not rejected").unpivot(
        "request_id", list(candidates_by_kind), "kind", "found"
    )
    return unpivoted.filter("found").select("request_id", "kind").distinct()


def find_fuzzy_matches(
    requests: DataFrame, words: Words, *, min_length: int = 5
) -> DataFrame:
    """Return tokens in unmatched requests within edit distance 1 of a listed ``word``, with request and user counts.

    ``HOMOGLYPHS`` are normalized to letters on both sides, and words shorter than ``min_length`` are skipped. A single
    edit leaves one half of a word unchanged, so candidate pairs are generated by joining on prefix and suffix hashes.
    """
    matcher = Matcher(words)
    patterns = (
        matcher.pattern_table(requests.sparkSession)
        .select("word")
        .filter(F.length("word") >= min_length)
    )
    patterns = patterns.withColumn("read_word", F.translate("word", *HOMOGLYPHS))
    patterns = patterns.withColumn(
        "half", _half_word_hashes("read_word", F.length("word"))
    )

    texts = requests.select("request_id", "user_id", request_strings().alias("strings"))
    unmatched = texts.withColumn("hit", matcher.any_hit(F.col("strings"))).filter(
        "not hit"
    )
    tokens = unmatched.select(
        "request_id",
        "user_id",
        F.explode(distinct_tokens("strings", _TOKEN_PATTERN)).alias("token"),
    )
    token_length = F.length("token")
    tokens = tokens.filter(token_length >= min_length - 1).withColumn(
        "read_token", F.translate("token", *HOMOGLYPHS)
    )
    probes = tokens.withColumn(
        "word_length", F.explode(F.sequence(token_length - 1, token_length + 1))
    )
    return (
        probes.withColumn("half", _half_word_hashes("read_token", F.col("word_length")))
        .join(patterns, "half")
        .withColumn("distance", F.levenshtein("read_word", "read_token"))
        .filter("distance <= 1")
        .groupBy("word", "token", "distance")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def _half_word_hashes(column: str, word_length: Column) -> Column:
    """Explode into two join keys: hashes of the prefix and suffix of ``column``, each ``word_length // 2`` characters long."""
    half_length = F.shiftright(word_length, 1)
    return F.explode(
        F.array(
            F.xxhash64(word_length, F.left(column, half_length)),
            F.xxhash64(F.right(column, half_length), word_length),
        )
    )
