"""Detect personally identifiable information (PII) using regex detectors and context patterns learned from the corpus.

Uses bootstrapped extraction (Brin, 1998; Agichtein and Gravano, 2000). An *instance* is a string that could identify
someone, and a *pattern* is the one or two words immediately before or after it. Regex detector matches are the seeds.
Confidence propagates over the bipartite pattern-instance graph: each pattern is scored from its accepted instances
and passes that score to its other instances, which support further patterns in the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.llm.blocks import (
    Spans,
    TextBlock,
    make_block_udf,
    counts_to_offsets,
    iter_blocks,
    group_structs_by_text,
    window_hashes,
)
from textgate.llm.frames import stage
from textgate.llm.spans import (
    Detector,
    DetectedSpan,
    byte_ranges,
    coverage_mask,
    detect,
    span_fields,
    prefilter_texts,
    prefilter_lines,
)
from textgate.sources.tables import collect_configuration


def _extract_digits(match: regex.Match) -> bytes:
    return match[0].translate(None, b"+ ().-")


def _is_ip_address(match: regex.Match) -> bool:
    return all(
        int(octet.lstrip(b"0")[:4] or b"0") <= 255 for octet in match[0].split(b".")
    )


def _is_card_number(match: regex.Match) -> bool:
    if not 14 <= len(digits := _extract_digits(match)) <= 19:
        return False
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


# Detectors for known PII formats. The leading lookbehinds do not change what matches: they prevent a failed match
# from being retried at every character of a long token.
PII_DETECTORS = {
    "email": Detector(
        regex.compile(
            rb"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        )
    ),
    "ip": Detector(
        regex.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address
    ),
    "card": Detector(regex.compile(rb"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": Detector(
        regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}

# Candidate instances: digit groups, or a token containing a digit or "@". Both need at least six characters.
_DIGIT_GROUPS_PATTERN = rb"[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\w@])"
_TOKEN_PATTERN = rb"(?=[A-Za-z_.%+-]*+[0-9@])[\w.%+@-]*\w"
_CANDIDATE_DETECTOR = Detector(
    regex.compile(
        rb"(?<![\w.%%+@\x80-\xff-])(?:%b|%b)" % (_DIGIT_GROUPS_PATTERN, _TOKEN_PATTERN)
    ),
    lambda match: len(match[0]) >= 6,
)

# Every instance contains one of these characters, unless user-supplied seeds add other shapes.
_PREFILTER_PATTERN = "[0-9@]"

# Regex for each symbol in a seed's word shape. Non-ASCII characters are treated as lowercase letters.
_SHAPE_PATTERNS = {"A": rb"[A-Z]++", "a": rb"[a-z\x80-\xff]++", "0": rb"[0-9]++"}

# Context windows as (precedes the instance, width in words).
_CONTEXT_WINDOWS = ((True, 1), (True, 2), (False, 1), (False, 2))

# Log2 size of the broadcast bitmap filter that selects which n-grams to count: 8 MB regardless of corpus size.
_FILTER_BITS = 26

_MENTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, instance: bigint, patterns: array<bigint>>>"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, confidence: double>>"
)


def find_personal_data(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    passes: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row of ``docs``, with spans as ``(kind, start, end, confidence)`` structs.

    Offsets are in code points, end-exclusive. Spans are sorted by start, then in ``PII_DETECTORS`` order. Detector
    matches are always reported with confidence 1. Other mentions of an accepted instance are labeled ``likely_<kind>``.
    ``seeds`` optionally supplies extra instances of any kind as ``(kind, value)`` rows. These are matched wherever they
    appear verbatim, and all strings with the same word shape (e.g. two capitalized words) become candidate instances.

    A pattern's confidence for a kind is the confidence-weighted fraction of its distinct instances with that kind,
    multiplied by the fraction of its corpus-wide occurrences that are adjacent to any instance. A pattern is trusted
    if it reaches ``min_confidence`` and has at least ``min_support`` accepted instances. ``passes`` limits how many
    hops confidence propagates from a seed. Only hashes of instances and patterns are persisted or shuffled.

    Texts are scanned in full. Null and empty texts have no spans. Each input row produces one output row, even if its
    ID is null or duplicated. Repeated mentions of an instance do not add support. Other columns are not read. Empty
    input produces empty output.
    """
    extract = partial(
        _extract_mentions, shapes=[] if seeds is None else _compile_seed_shapes(seeds)
    )
    doc_mentions = docs.select(
        "doc_id", make_block_udf(extract, _MENTIONS_SCHEMA)("text").alias("mentions")
    )
    staged_docs = stage(
        doc_mentions.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    mentions = staged_docs.select("row", F.inline("mentions"))

    labeled = mentions.filter("kind IS NOT NULL").select("instance", "kind")
    if seeds is not None:
        user_seeds = seeds.select("value", "kind").dropna()
        labeled = labeled.union(
            user_seeds.select(
                make_block_udf(_hash_instances, "bigint")("value"), "kind"
            )
        )
    accepted = stage(
        labeled.groupBy("instance").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("trust")
        ),
        "seeds",
    )

    graph = _build_pattern_graph(docs, mentions, min_support, min_confidence)
    for _ in range(passes):
        discovered = stage(
            _discover_instances(graph, accepted, min_support, min_confidence),
            "discovered-instances",
        )
        if discovered.isEmpty():
            break
        accepted = accepted.unionByName(discovered)

    likely_span = F.struct(F.concat(F.lit("likely_"), "kind"), "start", "end", "trust")
    unlabeled = mentions.filter("kind IS NULL").select(
        "row", "instance", "start", "end"
    )
    inferred = (
        unlabeled.join(accepted, "instance")
        .groupBy("row")
        .agg(F.collect_list(likely_span).cast(_SPANS_SCHEMA).alias("added"))
    )
    return staged_docs.join(inferred, "row", "left").select(
        "doc_id", _combine_spans("mentions", "added").alias("spans")
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Build the ``(pattern, instance, weight)`` edge list, pruning patterns that can never meet the thresholds.

    ``weight`` is the contribution of one instance with confidence 1 to the pattern's confidence.
    """
    cooccurrences = mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = stage(cooccurrences.groupBy("pattern", "instance").count(), "pattern-edges")
    pattern_stats = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    supported = pattern_stats.filter(F.col("instances") >= min_support)
    supported = stage(
        supported.withColumn("wording", F.shiftrightunsigned("pattern", 1)), "patterns"
    )
    specificity = F.least(F.col("mentions") / F.col("occurrences"), F.lit(1.0))
    eligible = supported.join(_count_ngrams(docs, supported), "wording").filter(
        specificity >= min_confidence
    )
    weights = eligible.select(
        "pattern", (specificity / (F.col("instances") + 1)).alias("weight")
    )
    return stage(
        edges.drop("count").join(stage(weights, "pattern-weights"), "pattern"),
        "pattern-graph",
    )


def _discover_instances(
    graph: DataFrame, accepted: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Return ``(instance, kind, trust)`` for instances that co-occur with a trusted pattern and are not yet accepted."""
    confidence = F.sum(F.col("weight") * F.col("trust"))
    scores = graph.join(accepted, "instance").groupBy("pattern", "kind")
    scores = scores.agg(
        F.round(confidence, 9).alias("trust"), F.count("*").alias("support")
    )
    trusted_patterns = scores.filter(
        (F.col("trust") >= min_confidence) & (F.col("support") >= min_support)
    )
    candidates = graph.join(
        stage(trusted_patterns, "trusted-patterns"), "pattern"
    ).groupBy("instance")
    best_matches = candidates.agg(F.max(F.struct("trust", "kind")).alias("best"))
    return best_matches.join(accepted, "instance", "left_anti").select(
        "instance", "best.kind", "best.trust"
    )


def _count_ngrams(docs: DataFrame, target_ngrams: DataFrame) -> DataFrame:
    """Count the n-gram hashes in ``target_ngrams`` across ``docs``, returning ``(wording, occurrences)``.

    The result may include a few extra n-grams that are false positives of the bitmap filter.
    """
    slots = target_ngrams.select((F.col("wording") % (1 << _FILTER_BITS)).alias("slot"))
    bitmap_words = slots.groupBy(F.expr("slot div 64").alias("word"))
    bitmap_words = bitmap_words.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = []
            for texts in iter_blocks(batch["text"]):
                block = TextBlock(pc.ascii_lower(texts))
                for ngram_hashes, _ in _hash_ngrams(block, block.words()).values():
                    slot = ngram_hashes & (1 << _FILTER_BITS) - 1
                    matches.append(
                        ngram_hashes[
                            broadcast_bitmap.value[slot >> 6] >> (slot & 63) & 1 == 1
                        ]
                    )
            yield pa.record_batch(
                list(np.unique(np.concatenate(matches), return_counts=True)),
                ["wording", "count"],
            )

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "wording bigint, count bigint"
    )
    return partial_counts.groupBy("wording").agg(F.sum("count").alias("occurrences"))


def _hash_ngrams(
    block: TextBlock, words: Spans
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the 63-bit hash and first word index of every word n-gram in ``block``, keyed by n-gram width."""
    hashes = block.hashes(words)
    text_ids = words.owners()
    windows = {
        width: window_hashes(hashes, text_ids, width)
        for width in {width for _, width in _CONTEXT_WINDOWS}
    }
    return {
        width: ((ngrams >> np.uint64(1)).view(np.int64), starts)
        for width, (ngrams, starts) in windows.items()
    }


def _compile_seed_shapes(seeds: DataFrame) -> list[regex.Pattern]:
    """Compile a regex for each distinct seed shape: its sequence of uppercase, lowercase, digit and other characters."""
    shape = F.col("value")
    for pattern, symbol in (
        (r"[A-Z]+", "A"),
        (r"[a-z\P{ASCII}]+", "a"),
        (r"[0-9]+", "0"),
    ):
        shape = F.regexp_replace(shape, pattern, symbol)
    shape_rows = collect_configuration(
        seeds.filter("value != ''").select(shape).distinct(), "the shapes of the seeds"
    )
    regexes = (
        b"".join(
            _SHAPE_PATTERNS.get(char) or regex.escape(char.encode()) for char in shape
        )
        for (shape,) in shape_rows
    )
    return [
        regex.compile(rb"(?<![\w\x80-\xff])%b(?![\w\x80-\xff])" % shape)
        for shape in regexes
    ]


def _extract_mentions(texts: pa.Array, shapes: list[regex.Pattern]) -> pa.Array:
    """Extract each text's instances and their context patterns.

    A pattern is encoded as its n-gram hash plus a low bit that is set if it precedes the instance.
    """
    block, row_indices = prefilter_texts(
        pc.ascii_lower(texts), "" if shapes else _PREFILTER_PATTERN
    )
    lines = prefilter_lines(block, _PREFILTER_PATTERN)
    spans = detect(block, lines, PII_DETECTORS)
    candidates = set(detect(block, lines, {None: _CANDIDATE_DETECTOR}))
    if shapes:
        cased_bytes = TextBlock(texts.take(row_indices)).raw
        candidates |= {
            DetectedSpan(*match.span(), None)
            for shape in shapes
            for match in shape.finditer(cased_bytes, overlapped=True)
        }
    covered = coverage_mask(block, spans)
    spans += sorted(
        span for span in candidates if not covered[span.start : span.end].any()
    )
    spans.sort(key=lambda span: span.start)
    starts, ends = byte_ranges(spans)
    text_ids = block.text_at(starts)
    words = block.words()

    ngrams = _hash_ngrams(block, words)
    patterns = np.zeros((len(spans), len(_CONTEXT_WINDOWS)), np.int64)
    has_pattern = np.zeros((len(spans), len(_CONTEXT_WINDOWS)), bool)
    for i, (is_before, width) in enumerate(_CONTEXT_WINDOWS):
        first_word = (
            np.searchsorted(words.ends, starts, "right") - width
            if is_before
            else np.searchsorted(words.starts, ends)
        )
        has_pattern[:, i] = in_bounds = (first_word >= words.bounds[text_ids]) & (
            first_word + width <= words.bounds[text_ids + 1]
        )
        hashes, ngram_starts = ngrams[width]
        patterns[in_bounds, i] = (
            hashes[np.searchsorted(ngram_starts, first_word[in_bounds])] << 1
            | is_before
        )

    fields = span_fields(block, spans)
    fields["instance"] = _hash_instances(
        pa.array([block.raw[start:end] for start, end, _ in spans], pa.string())
    )
    fields["patterns"] = pa.ListArray.from_arrays(
        counts_to_offsets(has_pattern.sum(axis=1)).astype(np.int32),
        patterns[has_pattern],
    )
    return group_structs_by_text(row_indices[text_ids], len(texts), fields)


def _hash_instances(values: pa.Array) -> pa.Array:
    block = TextBlock(pc.ascii_lower(values))
    full_spans = Spans(
        block.bounds[:-1], block.bounds[1:] - 1, np.arange(block.size + 1)
    )
    return pa.array(block.hashes(full_spans).view(np.int64))


def _combine_spans(mentions_col: str, inferred_col: str) -> Column:
    """Merge detector matches with inferred spans, sorted by start. The sort is stable, so ties stay in detector order."""
    detected = F.filter(mentions_col, lambda mention: mention.kind.isNotNull())
    detected_spans = F.transform(
        detected,
        lambda mention: F.struct(mention.kind, mention.start, mention.end, F.lit(1.0)),
    )
    spans = F.concat(
        detected_spans.cast(_SPANS_SCHEMA),
        F.coalesce(inferred_col, F.array().cast(_SPANS_SCHEMA)),
    )
    return F.array_sort(
        spans, lambda left, right: F.signum(left.start - right.start).cast("int")
    )
