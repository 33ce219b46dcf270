"""Cluster quarantined requests into themes, so that a whole campaign can be handled at once.

Terms are clustered first, and requests are then assigned by their terms. Each term in the quarantined requests maps to
its most strongly associated listed word. Generic terms have no association and are dropped. Each listed word is then
linked to at most one more frequent listed word that co-occurs with it or shares associated terms. The links form a
forest with one tree per theme, so the data determines the number of themes and there is no random initialization.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgate.functions.arrays import empty_string_array
from textgate.functions.matching import Matcher, Words
from textgate.functions.tokens import distinct_tokens
from textgate.operators.components import connected_components
from textgate.operators.request_log import drop_copies, is_rejected, request_strings
from textgate.storage.scratch import materialize

# Theme assigned to unparseable payloads that contain no listed word.
NO_THEME = 0

# To be associated with a listed word, a term must co-occur with it in this many requests and this fraction of its own.
_MIN_COOCCURRENCES = 3
_MIN_SHARE = 0.2
# It must also be this many times as frequent with the listed word as without it, with at least this z-score.
_MIN_RATIO = 3
_MIN_Z_SCORE = 4

# Long requests cause spurious co-occurrences, so those with more distinct terms than this are proportionally downweighted.
_FULL_WEIGHT_TERMS = 50


def assign_quarantine_themes(
    requests: DataFrame, words: Words, *, max_typical_words: int = 8
) -> DataFrame:
    """Return each rejected request with its ``theme``, ``theme_size`` and ``typical_words`` (most frequent first).

    Among the themes of its listed words, a request gets the one that covers the most of its terms. Unparseable
    requests are matched on their raw text. A theme's id is the 1-based list position of its first listed word.
    """
    matcher = Matcher(words)
    quarantine = materialize(_extract_rejected_terms(requests, matcher))
    assignments = materialize(
        _assign_request_themes(
            quarantine,
            _assign_term_themes(
                quarantine, matcher.pattern_table(requests.sparkSession)
            ),
        )
    )
    sizes = assignments.groupBy("theme").agg(F.count("*").alias("theme_size"))
    summaries = sizes.join(
        _get_typical_words(assignments, max_typical_words), "theme", "left"
    )
    return assignments.join(materialize(summaries), "theme").select(
        "request_id",
        "theme",
        "theme_size",
        F.coalesce("typical_words", empty_string_array()).alias("typical_words"),
    )


def _extract_rejected_terms(requests: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each rejected request with its matched listed words (``found``) and those plus its tokens (``terms``)."""
    rejected = drop_copies(
        requests.select("request_id", "args", is_rejected(matcher)).filter("rejected")
    )
    with_texts = rejected.withColumn(
        "texts", F.coalesce(request_strings(), F.array("args"))
    )
    with_matches = with_texts.withColumn("found", matcher.words_in(F.col("texts")))
    return with_matches.select(
        "request_id",
        "found",
        F.array_union("found", distinct_tokens("texts")).alias("terms"),
    )


def _assign_term_themes(quarantine: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return ``(term, uses, is_listed, theme)`` for the listed words and their associated terms."""
    weight = (
        _FULL_WEIGHT_TERMS / F.greatest(F.size("terms"), F.lit(_FULL_WEIGHT_TERMS))
    ).cast("decimal(7,6)")
    total_weight = float(quarantine.agg(F.sum(weight)).first()[0] or 0)
    terms = quarantine.select(
        "found", weight.alias("weight"), F.explode("terms").alias("term")
    )
    is_listed = F.bool_or(F.array_contains("found", F.col("term")))
    term_counts = materialize(
        terms.groupBy("term").agg(
            F.sum("weight").alias("uses"), is_listed.alias("is_listed")
        )
    )

    # Represent each listed word as a struct that sorts by frequency and carries its list position.
    positions = patterns.select(
        F.col("word").alias("term"), F.col("rank").cast("bigint").alias("place")
    )
    listed_words = (
        term_counts.filter("is_listed")
        .join(positions, "term")
        .select("term", F.struct("uses", "place").alias("word"))
    )
    associations = materialize(
        _compute_associations(terms, term_counts, listed_words, total_weight)
    )
    top_associations = (
        associations.filter("not is_listed")
        .groupBy("term")
        .agg(F.max(F.struct("z", "word"))["word"].alias("word"))
    )
    term_owners = top_associations.unionByName(listed_words).withColumnRenamed(
        "word", "owner"
    )

    roots = connected_components(
        _link_listed_words(associations.join(term_owners, "term"))
    )
    term_themes = (
        term_owners.withColumn("node", F.col("owner.place"))
        .join(roots, "node", "left")
        .join(term_counts, "term")
    )
    return term_themes.select(
        "term",
        "uses",
        "is_listed",
        F.coalesce("root", "node").cast("int").alias("theme"),
    )


def _compute_associations(
    terms: DataFrame,
    term_counts: DataFrame,
    listed_words: DataFrame,
    total_weight: float,
) -> DataFrame:
    """Return ``(term, is_listed, word, together, z)`` for each associated pair of a term and a listed word."""
    pairs = terms.withColumn("hit", F.explode("found")).filter("term != hit")
    pair_freq, term_freq, word_freq = (
        F.col(name).cast("double") for name in ("together", "uses", "word.uses")
    )
    denominator = F.sqrt(
        term_freq * (total_weight - term_freq) * word_freq * (total_weight - word_freq)
    )
    meets_min_ratio = (
        pair_freq * (total_weight - word_freq)
        >= _MIN_RATIO * (term_freq - pair_freq) * word_freq
    )
    return (
        pairs.groupBy("term", "hit")
        .agg(F.sum("weight").alias("together"))
        .filter(pair_freq >= _MIN_COOCCURRENCES)
        .join(listed_words.withColumnRenamed("term", "hit"), "hit")
        .join(term_counts, "term")
        .withColumn(
            "z",
            F.try_divide(pair_freq * total_weight - term_freq * word_freq, denominator)
            * total_weight**0.5,
        )
        .filter(
            (pair_freq >= _MIN_SHARE * term_freq)
            & meets_min_ratio
            & (F.col("z") >= _MIN_Z_SCORE)
        )
        .select("term", "is_listed", "word", "together", "z")
    )


def _link_listed_words(associations: DataFrame) -> DataFrame:
    """Link each listed word to the more frequent one with the highest co-occurrence, if that meets ``_MIN_SHARE``."""
    less_frequent = F.least("word", "owner").alias("rarer")
    more_frequent = F.greatest("word", "owner").alias("commoner")
    return (
        associations.filter("word != owner")
        .groupBy(less_frequent, more_frequent)
        .agg(F.sum("together").alias("together"))
        .filter(F.col("together") >= _MIN_SHARE * F.col("rarer.uses"))
        .groupBy(F.col("rarer.place").alias("node"))
        .agg(
            F.max_by("commoner.place", F.struct("together", "commoner")).alias("parent")
        )
    )


def _assign_request_themes(quarantine: DataFrame, term_themes: DataFrame) -> DataFrame:
    """Return ``(request_id, terms, theme)``, breaking ties in favour of the theme with the most frequent term."""
    votes = (
        quarantine.select("request_id", F.explode("terms").alias("term"))
        .join(term_themes, "term")
        .groupBy("request_id", "theme")
        .agg(
            F.bool_or("is_listed").alias("is_own"),
            F.struct(F.count("*"), F.max("uses"), "theme").alias("support"),
        )
    )
    best_themes = (
        votes.filter("is_own")
        .groupBy("request_id")
        .agg(F.max_by("theme", "support").alias("theme"))
    )
    return (
        quarantine.select("request_id", "terms")
        .join(best_themes, "request_id", "left")
        .fillna({"theme": NO_THEME})
    )


def _get_typical_words(assignments: DataFrame, max_words: int) -> DataFrame:
    """Return each theme's most frequent terms among those that occur mostly in that theme, excluding rare ones."""
    term_counts = (
        assignments.select("theme", F.explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
    )
    distinctive_terms = term_counts.withColumn(
        "everywhere", F.sum("count").over(Window.partitionBy("term"))
    ).filter("2 * count > everywhere")
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("count"), "term")
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    top_terms = distinctive_terms.withColumn("place", rank).filter(
        F.col("place") <= max_words
    )
    max_count = F.max("count").over(Window.partitionBy("theme"))
    is_rare = (F.col("count") < max_count) & (
        (F.col("count") == 1) | (F.col("count") * 20 < max_count)
    )
    typical_terms = top_terms.withColumn("is_stray", is_rare).filter("not is_stray")
    return typical_terms.groupBy("theme").agg(sorted_terms.alias("typical_words"))
