"""Detect word-level periodic runs (maximal repetitions) in text using string synchronizing sets.

A *run* is a maximal word sequence whose smallest period repeats several times. At scale ``tau``, position ``i`` is
*synchronizing* if, among the ``tau``-word windows starting at ``i`` through ``i + tau``, the first or last has the
minimum hash (Kempa and Kociumaka, STOC 2019). This depends only on the next ``2 * tau`` words, the position's *context*,
so synchronizing positions have the same offsets in every repetition, and two with equal contexts give a candidate period.

Windows with a period of at most ``tau / 3`` are excluded because their hashes would tie. They lie in runs already found
at a smaller scale. Periods too short for any scale are found by comparing the text with a shifted copy of itself. Outside
the excluded regions, any ``tau`` consecutive positions include a synchronizing one, so scale ``tau`` finds every run of
three or more repetitions with a period in ``[1.5 * tau, 3 * tau)``. Hashes only generate candidates: every run is
verified against the actual words.
"""

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.llm.blocks import (
    GOLDEN_RATIO_64,
    Spans,
    TextBlock,
    make_block_udf,
    counts_to_offsets,
    group_structs_by_text,
    concat_ranges,
    run_start_mask,
    scramble,
    to_struct_array,
)
from textgate.llm.frames import unique_column_name

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

# Minimum number of repetitions for which detection is guaranteed.
LEAST_EXPONENT = 3

_FIRST_SCALE = 4

# Sentinel for excluded windows, greater than any truncated window hash.
_LEFT_OUT = np.uint32(1 << 31)


def with_periodic_runs(
    docs: DataFrame, *, min_exponent: float = 4, min_length: int = 6
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` columns to ``docs`` in a single scan with no shuffle.

    ``runs`` holds ``(start, length, period)`` in words, zero-indexed and sorted by start, then period. A run is reported
    if it is at least ``min_length`` words long and at least ``min_exponent`` times its period. ``collapsed`` is the text
    with every word after the first period of a run removed, along with the whitespace preceding that word.

    Texts are searched in full, in ``O(n log n)`` time. Null and empty texts have no runs and collapse to themselves.
    Rows are processed independently, so duplicates get identical results and other columns may be null. Existing
    ``runs`` and ``collapsed`` columns are overwritten. Empty input produces empty output.
    """
    if min_exponent < LEAST_EXPONENT:
        raise ValueError(f"min_exponent must be at least {LEAST_EXPONENT}")
    exponent = Fraction(min_exponent).limit_denominator(1000)

    def detect_runs(texts: pa.Array) -> pa.Array:
        block = TextBlock(texts)
        words = block.words()
        # Prefix each text with a unique separator so that runs cannot cross text boundaries.
        text_offsets = words.bounds + np.arange(block.size + 1) + 1
        symbols = np.insert(
            _encode_words(block, words), words.bounds, ~np.arange(block.size + 1)
        )
        runs = starts, ends, periods = find_runs(symbols)
        lengths = ends - starts
        keep_mask = (lengths >= min_length) & (
            lengths * exponent.denominator >= periods * exponent.numerator
        )
        starts, ends, periods = runs[:, keep_mask]
        text_ids = np.searchsorted(text_offsets, starts, "right") - 1
        fields = {
            "start": starts - text_offsets[text_ids],
            "length": ends - starts,
            "period": periods,
        }
        collapsed = _remove_word_ranges(
            block,
            words,
            *_merge_ranges(starts + periods - text_ids - 1, ends - text_ids - 1),
        )
        collapsed = pc.if_else(texts.is_valid(), collapsed, None)
        return to_struct_array(
            {
                "runs": group_structs_by_text(text_ids, block.size, fields),
                "collapsed": collapsed,
            }
        )

    temp_col = unique_column_name(docs, "found")
    result_df = docs.withColumn(
        temp_col, make_block_udf(detect_runs, f"runs {RUNS}, collapsed string")("text")
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in ("runs", "collapsed")}
    ).drop(temp_col)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Find all runs of three or more repetitions, sorted by start, then period.

    The three rows of the result hold the starts, ends and periods. Negative symbols are separators and must be
    unique. ``symbols`` must begin and end with a separator.
    """
    max_text_length = np.diff(np.flatnonzero(symbols < 0)).max(initial=1) - 1
    short_period_runs = [
        _stretches(symbols, period)
        for period in range(1, _period_range(_FIRST_SCALE).start)
    ]
    runs = _deduplicate_runs(np.concatenate(short_period_runs, axis=1))
    hashes = scramble(symbols.astype(np.uint64) + GOLDEN_RATIO_64)
    scale = 1
    while _period_range(scale).start * LEAST_EXPONENT <= max_text_length:
        if scale >= _FIRST_SCALE:
            positions = synchronizing_set(hashes, scale, runs)
            contexts = hashes[positions] * GOLDEN_RATIO_64 + hashes[positions + scale]
            new_runs = _verify_candidates(
                symbols,
                *_find_candidates(positions, contexts, _period_range(scale)),
                2 * scale,
            )
            runs = _deduplicate_runs(np.concatenate([runs, new_runs], axis=1))
        hashes = scramble(hashes[:-scale] * GOLDEN_RATIO_64 + hashes[scale:])
        scale = 2 * scale
    return runs[:, np.lexsort((runs[2], runs[0]))]


def synchronizing_set(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Return the synchronizing positions, given the hashes of all ``scale``-symbol windows and the short-period runs."""
    ranks = (hashes >> np.uint64(33)).astype(np.uint32)
    starts, ends, _ = runs[:, (3 * runs[2] <= scale) & (runs[1] - runs[0] >= scale)]
    ranks[concat_ranges(starts, ends - starts - scale + 1)] = _LEFT_OUT
    window_min = ranks
    for level in range(int(math.log2(scale))):
        window_min = np.minimum(window_min[: -(1 << level)], window_min[1 << level :])
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= window_min[:-1]) & (endpoint_min != _LEFT_OUT)
    )


def _period_range(scale: int) -> range:
    return range(3 * scale // 2, 3 * scale)


def _stretches(symbols: np.ndarray, period: int) -> np.ndarray:
    """Find the runs with a given short period by comparing ``symbols`` with itself shifted by ``period``."""
    starts, ends = _find_true_ranges(symbols[:-period] == symbols[period:])
    is_run = ends - starts >= (LEAST_EXPONENT - 1) * period
    return np.array(
        [starts[is_run], ends[is_run] + period, np.full(is_run.sum(), period)]
    )


def _find_candidates(
    positions: np.ndarray, contexts: np.ndarray, period_range: range
) -> np.ndarray:
    """Return the positions whose context recurs at a distance in ``period_range``, along with those distances.

    Contexts are never highly periodic, so each recurs fewer than nine times within the maximum distance.
    """
    order = np.argsort(contexts, kind="stable")
    positions = positions[order]
    contexts = contexts[order]
    candidates = []
    for lag in count(1):
        distances = positions[lag:] - positions[:-lag]
        is_near_match = (contexts[lag:] == contexts[:-lag]) & (
            distances < period_range.stop
        )
        indices = np.flatnonzero(is_near_match & (distances >= period_range.start))
        candidates.append(np.array([positions[indices], distances[indices]]))
        if not is_near_match.any():
            return np.concatenate(candidates, axis=1)


def _verify_candidates(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, context: int
) -> np.ndarray:
    """Verify candidates against ``symbols`` and return the runs containing them.

    Candidates from the same run are at most one period apart, so their merged regions cover the entire run.
    """
    period_offsets = periods * len(symbols)
    region_starts = np.maximum(positions - periods, 0)
    region_ends = np.minimum(positions + periods + context, len(symbols) - periods)
    region_starts, region_ends = _merge_ranges(
        period_offsets + region_starts, period_offsets + region_ends
    )
    bounds = counts_to_offsets(region_ends - region_starts)
    periods, region_starts = np.divmod(region_starts, len(symbols))
    indices = concat_ranges(region_starts, np.diff(bounds))
    match_starts, match_ends = _find_true_ranges(
        symbols[indices] == symbols[indices + np.repeat(periods, np.diff(bounds))]
    )
    region_ids = np.searchsorted(bounds, match_starts, "right") - 1
    is_maximal = (match_starts > bounds[region_ids]) & (
        match_ends < bounds[region_ids + 1]
    )
    starts = indices[match_starts]
    match_lengths = match_ends - match_starts
    periods = periods[region_ids]
    runs = np.array([starts, starts + match_lengths + periods, periods])
    return runs[:, is_maximal & (match_lengths >= (LEAST_EXPONENT - 1) * periods)]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs on ``(start, end)``, keeping the smallest period.

    A run that is also found at a multiple of its period has the same bounds both times.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_start_mask(runs[0], runs[1])]


def _find_true_ranges(marks: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(marks, prepend=False, append=False)).reshape(-1, 2).T


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _encode_words(block: TextBlock, words: Spans) -> np.ndarray:
    """Dictionary-encode words so that two share an integer code if and only if they are equal."""
    return pc.dictionary_encode(
        _cut(block, words.starts, words.ends)
    ).indices.to_numpy()


def _remove_word_ranges(
    block: TextBlock, words: Spans, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges removed. A range must not include the first word of a text."""
    # Also drop the newlines that separate texts within the block.
    keep_ends = np.sort(np.append(words.ends[starts - 1], block.bounds[1:] - 1))
    keep_starts = np.sort(np.append(words.ends[ends - 1], block.bounds[:-1]))
    segments = pa.LargeListArray.from_arrays(
        np.searchsorted(keep_starts, block.bounds), _cut(block, keep_starts, keep_ends)
    )
    return pc.binary_join(segments, pa.scalar(b"", pa.large_binary())).cast(pa.string())


def _cut(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract sorted, non-overlapping byte ranges from ``block`` as a binary array."""
    offsets = np.append(np.column_stack([starts, ends]), len(block.raw))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(block.raw)]
    return pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers).take(
        np.arange(len(starts)) * 2
    )
