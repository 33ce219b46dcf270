"""Flat NumPy representations of Arrow text batches, for vectorized word- and line-level processing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text that a task expands into arrays at a time. A longer text gets its own block and is never split.
BLOCK_BYTES = 1 << 18

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Spans up to this length use a vectorized hash, eight bytes at a time; longer spans are hashed individually.
_SHORT_SPAN_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Sorted byte ranges within a block. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return offsets_to_group_ids(self.bounds)


class TextBlock:
    """A contiguous buffer of newline-terminated UTF-8 texts. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.size = len(texts)
        self.bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.raw = (
            terminated.buffers()[2][: self.bounds[-1]].to_pybytes()
            if self.size
            else b""
        )
        self.data = np.frombuffer(self.raw, np.uint8)

    def words(self) -> Spans:
        """Return word spans, delimited by ASCII whitespace (space and bytes 9 to 13)."""
        return self.runs((self.data != 32) & (self.data - np.uint8(9) > 4))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(edges[0::2], edges[1::2])

    def lines(self) -> Spans:
        """Return line spans, excluding the newlines. An empty text has one line."""
        ends = np.flatnonzero(self.data == 10)
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        lengths = spans.ends - spans.starts
        windows = eight_byte_windows(self.raw)
        hashes = scramble(
            windows[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
            ^ lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                windows[spans.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = scramble(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        ranges = zip(spans.starts[pending].tolist(), spans.ends[pending].tolist())
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(self.raw[start:end]) for start, end in ranges],
            np.uint64,
        )
        return hashes

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def code_point_offsets(self, offsets: np.ndarray) -> np.ndarray:
        """Convert block-level byte offsets to code point offsets within each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.bounds[self.text_at(offsets)]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def iter_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` of about ``BLOCK_BYTES`` each. Empty input yields one empty slice.

    In string arrays, invalid UTF-8 bytes are replaced with U+FFFD.
    """
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while True:
        end = max(
            np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right") - 1,
            start + 1,
        )
        yield _sanitize_utf8(texts[start:end])
        if (start := end) >= len(texts):
            return


def make_block_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each block. ``func`` must return one value per text."""

    @F.arrow_udf(data_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_blocks(texts)])

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return map_blocks.asNondeterministic()


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in raw], texts.type
        )
    return texts


def eight_byte_windows(raw: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``raw``, zero-padded past the end."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def window_hashes(
    hashes: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of ``width`` items within a single group."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    starts = np.flatnonzero(group_ids[:num_windows] == group_ids[width - 1 :])
    return scramble(combined[starts]), starts


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the offsets of consecutive groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def group_structs_by_text(
    text_ids: np.ndarray, num_texts: int, fields: dict[str, pa.Array | np.ndarray]
) -> pa.Array:
    """Build one list of structs per text. ``text_ids`` holds each struct's text index and must be sorted ascending."""
    offsets = np.searchsorted(text_ids, np.arange(num_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_struct_array(fields))


def to_struct_array(fields: dict[str, pa.Array | np.ndarray]) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
