"""Case-insensitive substring join between records and a phrase table.

The join strategy depends on the size of the phrase table. A small table is broadcast as an automaton, and a larger one
stays distributed. In that case ``screen_join``, which must not shuffle the rows it keeps, looks up their text in a
persisted dictionary, while ``phrase_hits`` rewrites the substring predicate as two equi-joins whose cost grows with
the sum of the input sizes:

1. A single scan extracts the excerpts that may contain a phrase (see ``functions.anchors``) and discards all other
   text. Joining them to the distinct ``(anchor, offset, length)`` of the phrases gives the candidate spans. Phrases
   that share all three values are deduplicated, so a common prefix cannot multiply the candidates.
2. Each span is extracted from its excerpt and equi-joined to the full phrases. Only this step confirms a match.

A hot phrase or anchor skews only the streamed side of a join, which adaptive query execution (AQE) splits.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.anchors import (
    broadcast_anchor_filters,
    extract_excerpts,
    build_anchor_filter_entries,
    extract_phrase_anchors,
    build_phrase_filter_entries,
)
from textgate.functions.automata import BROADCAST_LIMIT, collect_phrases_within_limit
from textgate.functions.matching import Matcher
from textgate.operators.screen import Columns, keep_blocked, keep_clean
from textgate.storage.scratch import materialize


def phrase_hits(
    records: DataFrame,
    keys: Sequence[str],
    strings: Column,
    phrases: DataFrame,
    *,
    broadcast_limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Return the distinct ``(*keys, phrase)`` rows where one of a record's ``strings`` contains the lowercased phrase.

    ``phrases`` must have a ``phrase`` column. Null and empty phrases are ignored.
    """
    patterns = (
        phrases.filter(F.col("phrase") != "")
        .select(F.lower("phrase").alias("phrase"))
        .distinct()
    )
    if records.isStreaming:
        matcher = Matcher(patterns)
    elif (
        phrase_rows := collect_phrases_within_limit(
            patterns, min(broadcast_limit, BROADCAST_LIMIT)
        )
    ) is not None:
        matcher = Matcher(phrase for (phrase,) in phrase_rows)
    else:
        return _find_hits_with_shuffle_join(records, keys, strings, patterns).distinct()
    matches_df = records.select(
        F.struct(*keys).alias("key"), matcher.words_in(strings).alias("found")
    )
    return matches_df.select("key.*", F.explode("found").alias("phrase")).distinct()


def screen_join(
    df: DataFrame,
    columns: Columns,
    phrases: DataFrame,
    *,
    keep: Literal["clean", "blocked"],
) -> DataFrame:
    """Anti- or semi-join a table or stream with a phrase table of any size. Text is scanned once and not shuffled."""
    if keep not in ("clean", "blocked"):
        raise ValueError(f"keep must be 'clean' or 'blocked', not {keep!r}")
    return (keep_clean if keep == "clean" else keep_blocked)(df, columns, phrases)


def build_anchor_probes(
    records: DataFrame, keys: Sequence[str], strings: Column, filters: Broadcast
) -> DataFrame:
    """Return each ``_anchor`` that passes ``filters``, with its ``_key``, ``_excerpt`` and byte offset ``_lead``."""
    excerpts = records.select(
        F.struct(*keys).alias("_key"),
        extract_excerpts(strings, filters).alias("_excerpts"),
    )
    excerpts = excerpts.select(
        "_key", F.inline("_excerpts").alias("_width", "_lead", "_shortest", "_excerpt")
    )
    return excerpts.withColumn(
        "_anchor", F.substring("_excerpt", F.col("_lead") + 1, F.col("_width"))
    )


def cut_spans(probes: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join probes to anchors and return ``(_key, _cut)``, where ``_cut`` holds the bytes of a candidate phrase span."""
    start = F.col("_lead") - F.col("_offset")
    length = F.col("_length")
    in_bounds = (start >= 0) & length.between(
        F.col("_shortest"), F.length("_excerpt") - start
    )
    spans = probes.join(anchors, "_anchor").filter(in_bounds)
    return spans.select(
        "_key", F.substring("_excerpt", start + 1, length).alias("_cut")
    )


def _find_hits_with_shuffle_join(
    records: DataFrame, keys: Sequence[str], strings: Column, patterns: DataFrame
) -> DataFrame:
    patterns = materialize(patterns)
    anchors = materialize(extract_phrase_anchors(patterns))
    filters = broadcast_anchor_filters(
        build_anchor_filter_entries(anchors).unionByName(
            build_phrase_filter_entries(patterns)
        )
    )
    spans = cut_spans(build_anchor_probes(records, keys, strings, filters), anchors)
    binary_phrases = patterns.select(F.col("phrase").cast("binary").alias("_cut"))
    hits = spans.join(binary_phrases, "_cut", "left_semi")
    # Do not output the join key itself. If a later stage could reuse its partitioning, AQE would not split hot phrases.
    return hits.select("_key.*", F.col("_cut").cast("string").alias("phrase"))
