"""Detect typed text spans with regular expressions and summarize the results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from textgate.llm.blocks import TextBlock


class Detector(NamedTuple):
    """A regex whose leftmost non-overlapping matches are filtered by ``accepts``. It must not match a line feed."""

    pattern: regex.Pattern
    accepts: Callable[[regex.Match], bool] = bool


class DetectedSpan(NamedTuple):
    """A byte range within a block, labelled with the kind of match."""

    start: int
    end: int
    kind: str | None


def prefilter_texts(texts: pa.Array, pattern: str) -> tuple[TextBlock, np.ndarray]:
    """Return a block of the texts that match the RE2 ``pattern``, and their indices in ``texts``."""
    indices = _matching_indices(texts, pattern)
    return TextBlock(texts.take(indices)), indices


def prefilter_lines(block: TextBlock, pattern: str) -> list[tuple[int, int]]:
    """Return the byte ranges of the lines in ``block`` that match the RE2 ``pattern``."""
    lines = block.lines()
    buffers = [
        None,
        pa.py_buffer(np.append(lines.starts, len(block.raw))),
        pa.py_buffer(block.raw),
    ]
    indices = _matching_indices(
        pa.Array.from_buffers(pa.large_binary(), len(lines.starts), buffers), pattern
    )
    return list(zip(lines.starts[indices].tolist(), lines.ends[indices].tolist()))


def detect(
    block: TextBlock,
    lines: list[tuple[int, int]],
    detectors: dict[str | None, Detector],
) -> list[DetectedSpan]:
    """Run each detector on ``lines`` and return the spans in detector order. Spans of different kinds may overlap."""
    return [
        DetectedSpan(*match.span(), kind)
        for kind, detector in detectors.items()
        for start, end in lines
        for match in detector.pattern.finditer(block.raw, start, end)
        if detector.accepts(match)
    ]


def coverage_mask(block: TextBlock, spans: Sequence[DetectedSpan]) -> np.ndarray:
    """Return a boolean mask of the bytes in ``block`` that are covered by any span."""
    covered = np.zeros(len(block.data), bool)
    for span in spans:
        covered[span.start : span.end] = True
    return covered


def byte_ranges(spans: Sequence[DetectedSpan]) -> np.ndarray:
    """Return the start and end offsets of ``spans`` as an array of shape ``(2, n)``."""
    return np.array([span[:2] for span in spans], np.int64).reshape(-1, 2).T


def span_fields(
    block: TextBlock, spans: Sequence[DetectedSpan]
) -> dict[str, pa.Array | np.ndarray]:
    """Return the ``kind``, ``start`` and ``end`` arrays of ``spans``, with code point offsets relative to each text."""
    starts, ends = block.code_point_offsets(byte_ranges(spans))
    return {
        "kind": pa.array([span.kind for span in spans], pa.string()),
        "start": starts,
        "end": ends,
    }


def span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return the summary columns ``n_<kind>``, ``base_sha256`` and ``spans``.

    ``n_<kind>`` counts the spans of each base kind, ``base_sha256`` hashes the serialized base-kind spans, and
    ``spans`` serializes all spans. Spans are serialized in input order as comma-separated ``kind:start:end`` entries.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def serialize(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]


def _matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
