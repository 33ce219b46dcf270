"""Compile word lists into column expressions.

A word *matches* a string if it is a literal substring of it, with no word boundaries, trimming or normalization.
Case-insensitive matching first lowercases both sides using the full Unicode mapping. Strings are matched independently.

The expressions take an ``array<string>`` and skip null elements. A null array produces a null result, which
distinguishes an invalid JSON payload from one with no matches.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, reduce
from typing import Literal, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textgate.errors import WordListError
from textgate.functions import sql_predicates
from textgate.functions.arrays import bind_once, typed_literal
from textgate.functions.automata import Entries, build_automata, collect_if_small
from textgate.functions.casing import lower, lowercaser
from textgate.functions.json_text import make_string_extractor
from textgate.functions.masking import MASKED_TYPE, mask_payloads
from textgate.functions.scanner import Scanner, match_per_row_words_batch
from textgate.functions.sieve import build_regex_prefilter
from textgate.sources.tables import create_local_df

Strategy = Literal["auto", "native", "automaton"]

# An in-memory list, or a DataFrame with a ``phrase`` column whose null and empty values are ignored. A DataFrame is
# ordered by its ``place`` column, if present.
Words = Iterable[str] | DataFrame

# Number of consecutive ``place`` values ranked in each window partition.
_RANK_BUCKET_SIZE = 1 << 20


def to_phrase_table(spark: SparkSession, words: Words) -> DataFrame:
    """Convert ``words`` to a DataFrame with columns ``(place, phrase)``."""
    if not isinstance(words, DataFrame):
        return create_local_df(
            spark,
            list(enumerate(_validate_words(words))),
            "place bigint, phrase string",
        )
    sort_key = F.col("place") if "place" in words.columns else F.hash("phrase")
    return words.filter(F.col("phrase") != "").select(
        sort_key.cast("bigint").alias("place"), "phrase"
    )


def _validate_words(words: Iterable[str]) -> Iterator[str]:
    if words is None or isinstance(words, str):
        raise WordListError(
            f"Invalid patterns: expected a list of words, got {words!r}"
        )
    for index, word in enumerate(words):
        if not isinstance(word, str) or not word:
            raise WordListError(
                f"Invalid patterns: entry {index} is {word!r}, not a non-empty string"
            )
        yield word


def _spellings(words: Iterable[str], case_sensitive: bool) -> dict[str, str]:
    """Map each distinct pattern, in list order, to the original spelling of its first occurrence."""
    spellings = {}
    for word in _validate_words(words):
        spellings.setdefault(word if case_sensitive else lower(word), word)
    return spellings


def _pattern_column(case_sensitive: bool) -> Column:
    return (F.col("phrase") if case_sensitive else F.lower("phrase")).alias("phrase")


def _scanner(entries: Entries, case_sensitive: bool) -> Scanner:
    # Built outside Scanner, which is serialized to executors and so must not reference a cached function.
    entries = collect_if_small(entries)
    normalize = str if case_sensitive else lowercaser()
    prefilter = (
        None
        if isinstance(entries, DataFrame)
        else build_regex_prefilter(entries, case_sensitive, normalize)
    )
    return Scanner(build_automata(entries), normalize, prefilter)


def _apply_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    # Mark as nondeterministic to prevent filter pushdown past the UDF, which would scan every text twice.
    return F.arrow_udf(kernel, return_type).asNondeterministic()(*columns)


class Matcher:
    """Validates a word list of any size and builds match expressions for ``select`` or ``withColumn``.

    Both strategies return the same results. ``"automaton"`` scans each text once, regardless of list size. ``"native"``
    uses only built-in functions and needs no Python worker, but scans each text once per word; ``"auto"`` selects it
    for lists of at most one word. Match positions and DataFrame-backed word lists always use the automaton.
    """

    def __init__(
        self, words: Words, *, case_sensitive: bool = False, strategy: Strategy = "auto"
    ):
        if strategy not in ("auto", "native", "automaton"):
            raise ValueError(f"unknown strategy {strategy!r}")
        self.case_sensitive = case_sensitive
        if isinstance(words, DataFrame):
            self._table = to_phrase_table(words.sparkSession, words)
            self._spellings = None
            self._native = False
        else:
            self._table = None
            self._spellings = _spellings(words, case_sensitive)
            self._native = strategy == "native" or (
                strategy == "auto" and len(self._spellings) <= 1
            )

    @classmethod
    def of(cls, words: "Words | Matcher", *, case_sensitive: bool = False) -> Self:
        """Build a matcher for ``words``, or reuse it if it is one, so that a multi-step job compiles the list once."""
        if not isinstance(words, Matcher):
            return cls(words, case_sensitive=case_sensitive)
        if words.case_sensitive != case_sensitive:
            raise WordListError(
                f"a matcher with case_sensitive={case_sensitive} is needed here"
            )
        return words

    @property
    def patterns(self) -> list[str]:
        """The distinct words of an in-memory list, in list order, lowercased if matching is case-insensitive."""
        if self._spellings is None:
            raise WordListError(
                "a table of words is never fetched whole: use pattern_table"
            )
        return list(self._spellings)

    def pattern_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(word, rank, spelling)``: each distinct pattern, its 1-based rank and its first spelling."""
        if self._table is None:
            ranked = [
                (pattern, rank, word)
                for rank, (pattern, word) in enumerate(self._spellings.items(), start=1)
            ]
            return create_local_df(
                spark, ranked, "word string, rank int, spelling string"
            )
        entries_df = self._table.select(
            _pattern_column(self.case_sensitive).alias("word"),
            F.struct("*").alias("first"),
        )
        deduped_df = entries_df.groupBy("word").agg(F.min("first").alias("first"))
        deduped_df = deduped_df.withColumn(
            "part", F.floor(F.col("first.place") / _RANK_BUCKET_SIZE)
        )
        bucket_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
        offsets_df = (
            deduped_df.groupBy("part")
            .count()
            .select("part", bucket_offset.alias("earlier"))
        )
        rank = (
            F.col("earlier")
            + F.row_number().over(Window.partitionBy("part").orderBy("first"))
        ).cast("int")
        return deduped_df.join(offsets_df, "part").select(
            "word", rank.alias("rank"), F.col("first.phrase").alias("spelling")
        )

    def any_hit(self, strings: Column) -> Column:
        """Return whether any of ``strings`` contains a pattern."""
        if self._native:
            return F.exists(strings, self._native_hit)
        scanner = self._scanner
        return _apply_arrow_udf(lambda rows: scanner.any_hit(rows), "boolean", strings)

    def each_hit(self, groups: Column, *, whole: bool = False) -> Column:
        """For each array in ``groups``, return whether any string contains a pattern (equals one, with ``whole``)."""
        if self._native:
            predicate = self._native_equal if whole else self._native_hit
            return F.transform(groups, lambda strings: F.exists(strings, predicate))
        scanner = self._scanner
        return _apply_arrow_udf(
            lambda rows: scanner.each_hit(rows, whole), "array<boolean>", groups
        )

    def strings_hit(self, strings: Column) -> Column:
        """Filter ``strings`` to those that contain a pattern, preserving case, order and duplicates."""
        if self._native:
            return F.filter(strings, self._native_hit)
        scanner = self._scanner
        return _apply_arrow_udf(
            lambda rows: scanner.strings_hit(rows), "array<string>", strings
        )

    def words_in(self, strings: Column) -> Column:
        """Return the sorted distinct patterns found in any of ``strings``."""
        if self._native:
            matched_patterns = F.transform(
                F.transform(strings, self._comparable), self._native_words
            )
            return F.sort_array(F.array_distinct(F.flatten(matched_patterns)))
        scanner = self._scanner
        return _apply_arrow_udf(
            lambda rows: scanner.labels(rows, pa.string(), whole=False),
            "array<string>",
            strings,
        )

    def occurrences_in(self, text: Column | str, *, context: int = 0) -> Column:
        """Return all matches in ``text``, including overlapping ones, as ``array<struct<position, word, snippet>>``.

        Positions are 1-based code point offsets, and snippets extend ``context`` code points on either side of the
        match. Both refer to the lowercased text if matching is case-insensitive.
        """
        scanner = self._scanner
        return_type = "array<struct<position:int, word:string, snippet:string>>"
        return _apply_arrow_udf(
            lambda texts: scanner.occurrences(texts, context), return_type, text
        )

    def first_in(self, text: Column | str) -> Column:
        """Return the earliest match in ``text`` as ``struct<position, rank, word>``, or null if there is none.

        Ties on start position are broken by list order. ``rank`` is the 1-based index among the distinct patterns,
        and ``word`` is the original spelling from the list.
        """
        if self._table is None:
            ranked = enumerate(self._spellings.items(), start=1)
            entries = {
                pattern: ({"rank": rank, "word": word},)
                for rank, (pattern, word) in ranked
            }
        else:
            labels = F.array(F.struct("rank", F.col("spelling").alias("word"))).alias(
                "labels"
            )
            entries = self.pattern_table(self._table.sparkSession).select(
                F.col("word").alias("phrase"), labels
            )
        scanner = _scanner(entries, self.case_sensitive)
        return _apply_arrow_udf(
            lambda texts: scanner.earliest(texts),
            "struct<position:int, rank:int, word:string>",
            text,
        )

    def masked_json(self, payload: Column | str, *, mask: str = "*") -> Column:
        """Return ``struct<text, masked>``: the JSON with each matched character replaced by ``mask``, and their count.

        Only string values are searched; everything else is preserved exactly. Returns null for an invalid payload.
        """
        extractor = make_string_extractor()
        mask_args = (self._scanner, not self.case_sensitive, mask)
        return _apply_arrow_udf(
            lambda texts: mask_payloads(texts, extractor.strings(texts), *mask_args),
            MASKED_TYPE,
            payload,
        )

    def register(
        self, spark: SparkSession, name: str, *, payload_type: str = "string"
    ) -> None:
        """Register the word list as four SQL predicates, none of which returns null.

        ``name(value)`` checks every string in a value; ``name_flat(value)`` checks only the value or its direct values.
        ``name_json(text)`` and ``name_json_flat(text)`` do the same for JSON text, and return true if it is invalid.

        With the automaton strategy, the first two accept any type. Native predicates are SQL functions that Spark
        inlines into the query, so they must declare a single input type, ``payload_type``.
        """
        if self._native:
            sql_predicates.create_sql_functions(
                spark, name, self.patterns, self.case_sensitive, payload_type
            )
        else:
            sql_predicates.register_scanner(spark, name, self._scanner)

    @cached_property
    def _scanner(self) -> Scanner:
        if self._table is None:
            return _scanner(
                {pattern: (pattern,) for pattern in self._spellings},
                self.case_sensitive,
            )
        patterns_df = self._table.select(
            _pattern_column(self.case_sensitive)
        ).distinct()
        return _scanner(
            patterns_df.withColumn("labels", F.array("phrase")), self.case_sensitive
        )

    @cached_property
    def _pattern_array(self) -> Column:
        return typed_literal(self.patterns, "array<string>")

    def _comparable(self, text: Column) -> Column:
        return text if self.case_sensitive else F.lower(text)

    def _native_hit(self, text: Column) -> Column:
        has_match = bind_once(
            self._comparable(text),
            lambda normalized: F.exists(self._pattern_array, normalized.contains),
        )
        return F.coalesce(has_match, F.lit(False))

    def _native_equal(self, text: Column) -> Column:
        return F.coalesce(
            F.array_contains(self._pattern_array, self._comparable(text)), F.lit(False)
        )

    def _native_words(self, text: Column) -> Column:
        return F.filter(self._pattern_array, lambda pattern: text.contains(pattern))


class ListMatcher:
    """Matches multiple word lists, keyed by name or number, in a single pass using a shared automaton."""

    def __init__(
        self, lists: Mapping[str | int, Words], *, case_sensitive: bool = False
    ):
        self.keys = sorted(lists)
        has_int_keys = any(isinstance(key, int) for key in lists)
        self._key_type, self._array_type = (
            (pa.int64(), "array<bigint>")
            if has_int_keys
            else (pa.string(), "array<string>")
        )
        if spark := next(
            (
                words.sparkSession
                for words in lists.values()
                if isinstance(words, DataFrame)
            ),
            None,
        ):
            phrase_dfs = (
                to_phrase_table(spark, words).withColumn("key", F.lit(key))
                for key, words in lists.items()
            )
            by_pattern = reduce(DataFrame.union, phrase_dfs).groupBy(
                _pattern_column(case_sensitive)
            )
            entries = by_pattern.agg(F.collect_set("key").alias("labels"))
        else:
            entries = defaultdict(tuple)
            for key, words in lists.items():
                for pattern in _spellings(words, case_sensitive):
                    entries[pattern] += (key,)
        self._scanner = _scanner(entries, case_sensitive)

    def all_lists(self) -> Column:
        """Return the sorted keys of all lists as an array literal."""
        return typed_literal(self.keys, self._array_type)

    def lists_in(self, strings: Column, *, whole: bool = False) -> Column:
        """Return the sorted keys of the lists that match any of ``strings``. ``whole`` requires an exact match."""
        scanner, key_type = self._scanner, self._key_type
        return _apply_arrow_udf(
            lambda rows: scanner.labels(rows, key_type, whole),
            self._array_type,
            strings,
        )

    @staticmethod
    def lists_in_fields(
        record: Column, searches: Mapping[str, tuple["ListMatcher", str, bool]]
    ) -> Column:
        """Return a struct of ``lists_in`` results, one per named ``(matcher, field of record, whole)`` search.

        All searches share a single UDF, so they run in the same Python call as a parser that produces ``record``.
        """
        specs = [
            (matcher._scanner, matcher._key_type, field, whole)
            for matcher, field, whole in searches.values()
        ]
        names = list(searches)

        def search(rows: pa.Array) -> pa.Array:
            fields = dict(zip((field.name for field in rows.type), rows.flatten()))
            results = [
                scanner.labels(fields[field], key_type, whole)
                for scanner, key_type, field, whole in specs
            ]
            return pa.StructArray.from_arrays(results, names)

        schema = ", ".join(
            f"{name} {matcher._array_type}"
            for name, (matcher, _, _) in searches.items()
        )
        return _apply_arrow_udf(search, schema, record)


def match_per_row_words(
    words: Column | str, texts: Column | str, *, case_sensitive: bool = False
) -> Column:
    """Return whether each of a row's ``texts`` contains any of that row's ``words``. Neither may contain nulls."""
    normalize = str if case_sensitive else lowercaser()
    return _apply_arrow_udf(
        lambda *arrays: match_per_row_words_batch(*arrays, normalize),
        "array<boolean>",
        words,
        texts,
    )
