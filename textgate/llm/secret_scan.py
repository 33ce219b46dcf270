"""Detect credentials by matching known patterns and by finding high-entropy strings.

A candidate is a maximal run of characters from one character class. Shannon entropy is computed over a sliding window
and updated incrementally from the counts of the characters entering and leaving it. Windowing detects a key embedded
in a long, low-entropy string, which the entropy of the whole string would miss.
"""

import string
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from textgate.llm.blocks import (
    TextBlock,
    make_block_udf,
    counts_to_offsets,
    group_structs_by_text,
    concat_ranges,
)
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


class CharacterClass(NamedTuple):
    """A printable ASCII alphabet and the minimum entropy, in bits, to flag ``window`` consecutive characters of it."""

    name: str
    alphabet: str
    window: int
    min_bits: float


# Ordered from smallest alphabet to largest. About 99% of random windows meet each entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, 24, 3.0),
    CharacterClass("base36", string.ascii_uppercase + string.digits, 20, 3.35),
    CharacterClass("base64", string.ascii_letters + string.digits + "+/_-", 24, 3.85),
)

# Allowlist of high-entropy strings that are not secrets. A match anywhere in a candidate suppresses it.
ALLOWED_PATTERNS = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # a UUID
    r"^(?>[A-Za-z][a-z]{2,}|[A-Z]{3,}(?![a-z0-9])|[A-Za-z]?[a-z]?[0-9]{0,8}(?![^+/_-])[+/_-]?)++$",  # an identifier or path
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # a placeholder or sequential characters
    r"^sha(1|256|384|512)-",  # a subresource integrity digest
)

_KEYWORDS = "password|passwd|secret|token|api_?key"

# Known secret patterns: an assignment to a credential keyword, an AWS access key id, and a long hexadecimal string.
SECRET_DETECTORS = {
    "assign": Detector(
        regex.compile(
            rf"""(?i)({_KEYWORDS})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""".encode()
        ),
        lambda match: len(match[2]) >= 6,
    ),
    "access": Detector(regex.compile(rb"AKIA[A-Z0-9]{16,}")),
    "hex": Detector(regex.compile(rb"[0-9a-f]{24,}")),
}

# Sums of c * log2(c) use fixed-point units of 2 ** -24 so that rounding error does not accumulate along a string.
_FIXED_POINT_SCALE = 1 << 24


def with_secrets(
    docs: DataFrame,
    *,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed_patterns: Sequence[str] = ALLOWED_PATTERNS,
    allowed_values: Collection[str] = (),
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, entropy)`` to ``docs``, in a single scan with no shuffle.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by their order in
    ``SECRET_DETECTORS`` and ``classes``. Known-pattern matches are always reported and have null entropy. A candidate
    is reported as ``entropy_<class>`` with its maximum window entropy, unless earlier spans fully cover it or the
    allowlist suppresses it. Candidates contained in an allowed value are also suppressed.

    Each row is scanned independently on its full text, so duplicate rows get the same result and ids may be null. Null
    or empty text produces an empty array. An existing ``secrets`` column is replaced, and empty input returns an empty
    DataFrame.
    """
    prefilter_pattern = "|".join(
        [f"(?i:{_KEYWORDS})|AKIA|[0-9a-f]{{24}}", *map(_min_candidate_pattern, classes)]
    )
    allowed_regexes = [regex.compile(pattern.encode()) for pattern in allowed_patterns]
    allowed_bytes = sorted(
        (value.encode() for value in allowed_values if value), key=len, reverse=True
    )
    allowlist_detectors = (
        {
            "allowed": Detector(
                regex.compile(b"|".join(map(regex.escape, allowed_bytes)))
            )
        }
        if allowed_bytes
        else {}
    )

    def scan_texts(texts: pa.Array) -> pa.Array:
        block, text_indices = prefilter_texts(texts, prefilter_pattern)
        lines = prefilter_lines(block, prefilter_pattern)
        entropies: dict[DetectedSpan, float | None] = dict.fromkeys(
            detect(block, lines, SECRET_DETECTORS)
        )
        covered = coverage_mask(
            block, [*entropies, *detect(block, lines, allowlist_detectors)]
        )
        for character_class in classes:
            for span, entropy in _find_high_entropy_runs(block, character_class):
                span_slice = slice(span.start, span.end)
                if not covered[span_slice].all() and not any(
                    pattern.search(block.raw[span_slice]) for pattern in allowed_regexes
                ):
                    entropies[span], covered[span_slice] = entropy, True
        spans = sorted(entropies, key=lambda span: span.start)
        fields = span_fields(block, spans) | {
            "entropy": pa.array([entropies[span] for span in spans], pa.float64())
        }
        return group_structs_by_text(
            text_indices[block.text_at(byte_ranges(spans)[0])], len(texts), fields
        )

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, entropy: double>>"
    )
    return docs.withColumn("secrets", make_block_udf(scan_texts, return_type)("text"))


def window_entropies(symbols: np.ndarray, window: int) -> np.ndarray:
    """Return the Shannon entropy in bits of each sliding window over the byte ``symbols``, using incremental counts."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    keys = symbols[order].astype(np.int64) * (size + window) + order
    ranks = np.arange(size)
    counts_on_entry, counts_on_exit = np.empty((2, size), np.int64)
    counts_on_entry[order] = ranks - np.searchsorted(keys, keys - window, "right")
    counts_on_exit[order] = np.searchsorted(keys, keys + window) - ranks - 1

    counts = np.arange(window + 1)
    increments = np.diff(
        np.round(counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT_SCALE).astype(
            np.int64
        )
    )
    deltas = increments[counts_on_entry]
    deltas[window:] -= increments[counts_on_exit[:-window]]
    return np.log2(window) - np.cumsum(deltas)[window - 1 :] / (
        _FIXED_POINT_SCALE * window
    )


def _min_candidate_pattern(character_class: CharacterClass) -> str:
    escaped_chars = "".join(
        rf"\x{ord(character):02x}" for character in character_class.alphabet
    )
    return f"[{escaped_chars}]{{{character_class.window}}}"


def _find_high_entropy_runs(
    block: TextBlock, character_class: CharacterClass
) -> Iterator[tuple[DetectedSpan, float]]:
    """Yield ``(span, maximum window entropy)`` for each candidate that meets the class's entropy threshold."""
    name, alphabet, window, min_bits = character_class
    runs = block.runs(np.isin(np.arange(256), list(alphabet.encode())).take(block.data))
    long_enough = runs.ends - runs.starts >= window
    starts = runs.starts[long_enough]
    lengths = (runs.ends - runs.starts)[long_enough]
    entropies = window_entropies(block.data[concat_ranges(starts, lengths)], window)
    for start, length, offset in zip(
        starts.tolist(), lengths.tolist(), counts_to_offsets(lengths).tolist()
    ):
        if (
            max_entropy := entropies[offset : offset + length - window + 1].max()
        ) >= min_bits:
            yield DetectedSpan(start, start + length, f"entropy_{name}"), float(
                max_entropy
            )
