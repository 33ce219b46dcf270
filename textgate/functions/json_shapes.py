"""Vectorized extraction of JSON string values from the raw buffer of an Arrow batch, without parsing each payload.

A payload's *shape* is the payload with its string values emptied. A payload is valid JSON if and only if its shape is
valid and its strings are well formed. Quotes, escapes and control characters are located across the whole buffer at
once, and only the distinct shapes are parsed, since real traffic has few of them. The fast path never rejects a
payload: anything it cannot validate falls back to the parser, so the results always agree with the parser.
"""

import json
import re
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.json import ParseOptions, ReadOptions, read_json

_QUOTE, _BACKSLASH, _COLON, _SPACE = b'"\\: '

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

# A key with whitespace before its colon is misclassified as a value. This pattern detects that case in the shape.
_KEY_END_PATTERN = re.compile(rb'"[ \t\r\n]+:')

# Per-task size limit for the shape cache, and the bytes scanned per chunk (small enough to fit in the CPU cache).
_MAX_CACHE_BYTES = 8 << 20
_SCAN_CHUNK_SIZE = 1 << 16


class JsonStringExtractor:
    """Computes ``strings_of(parse(payload))`` for each payload, or null where that raises a ``ValueError``."""

    def __init__(
        self, parse: Callable[[bytes], Any], strings_of: Callable[[Any], list[str]]
    ):
        self._parse, self._strings_of = parse, strings_of
        self._is_sound, self._remembered = {}, 0

    def strings(self, payloads: pa.Array) -> pa.ListArray:
        """Return the list of string values for each payload."""
        # Append a space to each payload so that a trailing quote or backslash cannot affect the next one.
        join_args = payloads.cast(pa.large_binary()), _bytes(b""), _bytes(b" ")
        padded = pc.binary_join_element_wise(
            *join_args, null_handling="replace", null_replacement="null"
        )
        row_offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
        data = np.frombuffer(padded.buffers()[2], np.uint8, row_offsets[-1])
        quotes, escapes, controls = _find_special_characters(data)
        starts, ends = _find_value_spans(data, row_offsets, quotes)
        value_offsets = np.searchsorted(starts, row_offsets)

        # Split the buffer at these offsets so that every odd-indexed segment is the content of a string value.
        splits = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        segments = _build_binary_array(splits, padded.buffers()[2])
        indices = np.arange(1, 2 * len(starts), 2)
        removed_bytes = np.append(0, np.cumsum(ends - starts))[value_offsets]
        needs_parse = ~self._sound(
            _build_binary_array(
                row_offsets - removed_bytes,
                segments.take(np.append(0, indices + 1)).buffers()[2],
            )
        )
        in_value = np.searchsorted(starts, controls, "right") > np.searchsorted(
            ends, controls, "right"
        )
        error_positions = np.append(
            controls[in_value], _find_invalid_escapes(data, escapes)
        )
        needs_parse[np.searchsorted(row_offsets, error_positions, "right") - 1] = True
        needs_parse[_find_invalid_utf8_rows(padded)] = True

        is_fast_path = np.repeat(~needs_parse, np.diff(value_offsets))
        has_escapes = (
            np.diff(np.searchsorted(escapes, splits))[indices[is_fast_path]] > 0
        )
        indices, decoded = indices[is_fast_path], _unescape_strings(
            segments.take(indices[is_fast_path][has_escapes])
        )
        indices[has_escapes] = len(segments) + np.arange(len(decoded))

        counts = np.where(needs_parse, 0, np.diff(value_offsets))
        is_invalid = np.zeros(len(padded), bool)
        parsed = []
        insert_positions = np.cumsum(counts)[needs_parse]
        for row, raw in zip(
            np.flatnonzero(needs_parse),
            padded.filter(needs_parse).to_numpy(zero_copy_only=False),
        ):
            try:
                parsed += (row_strings := self._strings_of(self._parse(raw)))
                counts[row] = len(row_strings)
            except ValueError:
                is_invalid[row] = True
        parsed_indices = len(segments) + len(decoded) + np.arange(len(parsed))
        indices = np.insert(
            indices, np.repeat(insert_positions, counts[needs_parse]), parsed_indices
        )
        strings = (
            pa.concat_arrays([segments, decoded, _encode_strings(parsed)])
            .take(indices)
            .cast(pa.binary())
            .view(pa.string())
        )
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, strings, mask=pa.array(is_invalid))

    def _sound(self, shapes: pa.Array) -> np.ndarray:
        encoded = shapes.dictionary_encode()
        cache = self._is_sound
        is_valid = [
            cache.get(shape) or self._judge(shape)
            for shape in encoded.dictionary.to_numpy(False)
        ]
        return np.array(is_valid, bool)[encoded.indices.to_numpy()]

    def _judge(self, shape: bytes) -> bool:
        try:
            self._parse(shape)
        except ValueError:
            return False
        is_valid = not _KEY_END_PATTERN.search(shape)
        if self._remembered + len(shape) <= _MAX_CACHE_BYTES:
            self._is_sound[shape], self._remembered = is_valid, self._remembered + len(
                shape
            )
        return is_valid


def encodable(text: str) -> str:
    """Replace lone surrogates with U+FFFD. JSON escapes can produce them, but UTF-8 cannot encode them."""
    return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)


def _find_special_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of unescaped quotes, backslashes that start an escape, and control characters."""
    chunk_positions = [np.zeros(0, np.int64)]
    for start in range(0, len(data), _SCAN_CHUNK_SIZE):
        chunk = data[start : start + _SCAN_CHUNK_SIZE]
        chunk_positions.append(
            start
            + np.flatnonzero(
                (chunk == _QUOTE) | (chunk == _BACKSLASH) | (chunk < _SPACE)
            )
        )
    positions = np.concatenate(chunk_positions)
    chars = data[positions]
    # A backslash escapes the next character unless it is itself escaped, so in a run every other character is escaped.
    after_backslash = np.flatnonzero(data[positions - 1] == _BACKSLASH)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(after_backslash, prepend=-2) > 1, after_backslash, 0)
    )
    escaped = after_backslash[(after_backslash - run_starts) & 1 == 0]
    chars[escaped[chars[escaped] > _SPACE]] = _SPACE
    return (
        positions[chars == _QUOTE],
        positions[chars == _BACKSLASH],
        positions[chars < _SPACE],
    )


def _find_value_spans(
    data: np.ndarray, row_offsets: np.ndarray, quotes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content start and end offsets of strings not followed by a colon. Skip rows with unbalanced quotes."""
    counts = np.diff(np.searchsorted(quotes, row_offsets))
    opening, closing = quotes[np.repeat(counts & 1 == 0, counts)].reshape(-1, 2).T
    value_indices = np.flatnonzero(data[closing + 1] != _COLON)
    return opening[value_indices] + 1, closing[value_indices]


def _find_invalid_escapes(data: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    def is_one_of(characters: bytes, offset: int) -> np.ndarray:
        allowed = np.zeros(256, bool)
        allowed[list(characters)] = True
        return allowed.take(data.take(escapes + offset, mode="clip"))

    is_unicode_escape = np.logical_and.reduce(
        [
            is_one_of(b"u", 1),
            *(is_one_of(b"0123456789abcdefABCDEF", i) for i in range(2, 6)),
        ]
    )
    return escapes[~(is_unicode_escape | is_one_of(b'"\\/bfnrt', 1))]


def _find_invalid_utf8_rows(rows: pa.Array) -> list[int]:
    try:
        rows.cast(pa.large_string())
    except pa.ArrowInvalid:
        return [
            row
            for row, raw in enumerate(rows.to_pylist())
            if raw.decode(errors="ignore").encode() != raw
        ]
    return []


def _unescape_strings(contents: pa.Array) -> pa.Array:
    """Unescape well-formed strings in one call. Fall back to ``json`` for lone surrogates, which Arrow rejects."""
    if not len(contents):
        return contents
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(contents)], contents), _bytes(b'","')
    )
    document = b'{"texts":["%b"]}' % joined[0].as_buffer()
    options = ReadOptions(False, len(document) + 1), ParseOptions(
        pa.schema({"texts": pa.list_(pa.large_binary())})
    )
    try:
        return read_json(pa.BufferReader(document), *options)["texts"][0].values
    except pa.ArrowInvalid:
        return _encode_strings(json.loads(document)["texts"])


def _encode_strings(texts: list[str]) -> pa.Array:
    try:
        return pa.array(texts, pa.large_binary())
    except UnicodeEncodeError:
        return pa.array(map(encodable, texts), pa.large_binary())


def _build_binary_array(offsets: np.ndarray, buffer: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
    )


def _bytes(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())
