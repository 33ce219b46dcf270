"""Bloom filter prefiltering: extract the few excerpts of a text that could contain a phrase from a very large table.

An *anchor* is a short byte n-gram. Texts are sampled at every n-th position and phrases at each of their first n
offsets, so every occurrence of a phrase aligns one of its anchors with one of the text's. All phrase anchors go into a
Bloom filter of bounded size, which also tracks the maximum phrase length for each of its 64-bit words.

As the phrase table grows, more ordinary text matches some anchor. A second filter therefore holds the phrases
themselves, and an excerpt is extracted only if the bytes around an anchor pass that filter too.

Texts and phrases are processed as UTF-8, where substring matching on bytes is equivalent to matching on characters.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from textgate.functions.byte_hashes import extend_hashes, hash_windows
from textgate.functions.casing import lowercaser

# The stride at which texts are sampled for each anchor width. A phrase uses the first width whose minimum phrase
# length, width + stride - 1 bytes, it meets.
STRIDE_BY_WIDTH = {17: 8, 9: 4, 5: 2, 3: 1, 1: 1}

# Maximum filter size per width, in 64-bit words. Beyond tens of millions of anchors, only the false positive rate grows.
MAX_FILTER_WORDS = 1 << 21
_MIN_FILTER_WORDS = 1 << 14

# A filter is halved as long as that leaves at most this many entries per word. It is built in pages.
_ENTRIES_PER_WORD = 3
_NUM_PAGES = 32

# Sentinel width for the full-phrase filter. It holds each phrase, truncated to _MAX_PROBE_BYTES, plus its prefixes
# at eight-byte steps from the minimum phrase length for its anchor width.
_FULL_PHRASE_WIDTH = 0
_MAX_PROBE_BYTES = 128
_MAX_PHRASE_FILTER_WORDS = 1 << 23

_TEXT_CHUNK_BYTES = 1 << 18

# This byte never occurs in UTF-8, so no phrase can match across the boundary between two strings.
STRING_SEPARATOR = b"\xff"

# Maps each width in use to its filter words and the maximum length of the phrases anchored in each word, if any.
BloomFilters = Mapping[int, tuple[np.ndarray, np.ndarray]]

ANCHOR_SCHEMA = "_anchor binary, _offset int, _length int"
FILTER_ENTRY_SCHEMA = "width int, word bigint, bits bigint, longest int"
_EXCERPTS_TYPE = "array<struct<width:int, lead:int, shortest:int, excerpt:binary>>"


def extract_phrase_anchors(patterns: DataFrame) -> DataFrame:
    """Return distinct ``(_anchor, _offset, _length)`` rows: an anchor, its offset in ``phrase``, and the phrase length."""
    length = F.octet_length("phrase")
    width_cases = [
        F.when(
            length >= width + stride - 1,
            F.struct(F.lit(width).alias("width"), F.lit(stride).alias("stride")),
        )
        for width, stride in STRIDE_BY_WIDTH.items()
    ]
    with_width_df = patterns.withColumn("gauge", F.coalesce(*width_cases))
    offsets_df = with_width_df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("gauge.stride") - 1))
    )
    anchor = F.substring(
        F.col("phrase").cast("binary"), F.col("_offset") + 1, F.col("gauge.width")
    )
    return offsets_df.select(
        anchor.alias("_anchor"), "_offset", length.alias("_length")
    ).distinct()


def extract_excerpts(strings: Column, filters: Broadcast) -> Column:
    """Return the distinct lowercased excerpts of ``strings`` around the candidate anchors that pass ``filters``.

    Each ``excerpt`` has a ``width``-byte anchor at offset ``lead`` and contains every phrase that occurs at that anchor.
    ``shortest`` is a lower bound on the byte length of those phrases. If the filters include the entries from
    ``build_phrase_filter_entries``, almost every excerpt contains a phrase and very little surrounding text.
    """
    lower = lowercaser()

    def extract_batch(rows: pa.Array) -> pa.Array:
        texts = (
            STRING_SEPARATOR.join(
                lower(text.decode(errors="replace")).encode()
                for text in row.as_py() or ()
                if text
            )
            for row in rows.cast(pa.list_(pa.large_binary()))
        )
        return pa.concat_arrays(
            [
                _build_excerpt_lists(chunk, filters.value)
                for chunk in _chunk_texts(texts)
            ]
        )

    return F.arrow_udf(extract_batch, _EXCERPTS_TYPE).asNondeterministic()(strings)


def build_anchor_filter_entries(anchors: DataFrame) -> DataFrame:
    """Return the entries for ``anchors`` in maximum-size filters. Entries from several tables can be unioned."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in STRIDE_BY_WIDTH:
                width_batch = batch.filter(batch["width"].to_numpy() == width)
                data = b"".join(width_batch["_anchor"].to_pylist())
                word_indices, masks = _get_filter_positions(
                    hash_windows(data, np.arange(len(width_batch)) * width, width),
                    MAX_FILTER_WORDS,
                )
                columns = [
                    width_batch["width"],
                    word_indices,
                    masks.view(np.int64),
                    width_batch["_length"],
                ]
                yield pa.record_batch(columns, ["width", "word", "bits", "longest"])

    return anchors.withColumn("width", F.length("_anchor")).mapInArrow(
        build_entries, FILTER_ENTRY_SCHEMA
    )


def build_phrase_filter_entries(patterns: DataFrame) -> DataFrame:
    """Return the full-phrase filter entries for each ``phrase``. Filters must include these for all phrases or none."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes in _hash_phrases(batch["opening"].to_pylist()):
                word_indices, masks = _get_filter_positions(
                    hashes, _MAX_PHRASE_FILTER_WORDS
                )
                widths, max_lengths = (
                    np.full(len(word_indices), value, np.int32)
                    for value in (_FULL_PHRASE_WIDTH, _MAX_PROBE_BYTES)
                )
                yield pa.record_batch(
                    {
                        "width": widths,
                        "word": word_indices,
                        "bits": masks.view(np.int64),
                        "longest": max_lengths,
                    }
                )

    prefixes_df = patterns.select(
        F.substring(F.col("phrase").cast("binary"), 1, _MAX_PROBE_BYTES).alias(
            "opening"
        )
    )
    return prefixes_df.mapInArrow(build_entries, FILTER_ENTRY_SCHEMA)


def merge_filter_entries(entries: DataFrame) -> DataFrame:
    """Aggregate ``entries`` to one row per filter word, which bounds the row count for each width."""
    return entries.groupBy("width", "word").agg(
        F.bit_or("bits").alias("bits"), F.max("longest").alias("longest")
    )


def broadcast_anchor_filters(entries: DataFrame) -> Broadcast:
    """Build and broadcast ``BloomFilters``. Executors fold and pack ``entries``, so the driver collects only folded words.

    Each filter is sized to its entry count, so a small one fits in the CPU cache. Hashing distributes entries
    uniformly, so each page can estimate the total count from its own rows and ``entries`` is scanned only once.
    """

    def pack_page(page: pa.Table) -> pa.Table:
        width = page["width"][0].as_py()
        masks = page["bits"].to_numpy()
        estimated_entries = (
            _NUM_PAGES * int.from_bytes(masks.tobytes()).bit_count() // 4
        )
        num_words = min(
            max(
                1 << (estimated_entries // _ENTRIES_PER_WORD).bit_length(),
                _MIN_FILTER_WORDS,
            ),
            _max_filter_words(width),
        )
        bits = np.zeros(num_words // _NUM_PAGES, np.int64)
        max_lengths = np.zeros(num_words // _NUM_PAGES, np.int32)
        word_indices = (
            page["word"].to_numpy()
            // (_max_filter_words(width) // num_words)
            % len(bits)
        )
        np.bitwise_or.at(bits, word_indices, masks)
        np.maximum.at(max_lengths, word_indices, page["longest"].to_numpy())
        packed = {
            "bits": [bits.tobytes()],
            "longest": [b"" if width == _FULL_PHRASE_WIDTH else max_lengths.tobytes()],
        }
        return pa.table(
            {"width": page["width"][:1], "page": page["page"][:1], **packed}
        )

    max_words = F.when(
        F.col("width") == _FULL_PHRASE_WIDTH, _MAX_PHRASE_FILTER_WORDS
    ).otherwise(MAX_FILTER_WORDS)
    grouped_by_page = entries.withColumn(
        "page", F.floor(F.col("word") * _NUM_PAGES / max_words)
    ).groupBy("width", "page")
    pages = grouped_by_page.applyInArrow(
        pack_page, "width int, page long, bits binary, longest binary"
    ).collect()
    widths = {page.width for page in pages}
    filters = {
        width: _assemble_filter([page for page in pages if page.width == width])
        for width in widths
    }
    return entries.sparkSession.sparkContext.broadcast(filters)


def _assemble_filter(pages: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Assemble the filter for one width from its packed ``pages``, folding larger pages down to the smallest size."""
    page_size = min(len(page.bits) for page in pages) // 8
    bits = np.zeros((_NUM_PAGES, page_size), np.uint64)
    max_lengths = np.zeros((_NUM_PAGES, page_size if pages[0].longest else 0), np.int32)
    for page in pages:
        bits[page.page] = np.bitwise_or.reduce(
            np.frombuffer(page.bits, np.uint64).reshape(page_size, -1), axis=1
        )
        if page.longest:
            max_lengths[page.page] = (
                np.frombuffer(page.longest, np.int32).reshape(page_size, -1).max(axis=1)
            )
    return bits.ravel(), max_lengths.ravel()


def find_candidate_anchors(
    data: bytes, filters: BloomFilters
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield, per chunk and width: the width, the positions in ``data`` passing its filter, and their max phrase lengths."""
    for start in range(0, len(data), _TEXT_CHUNK_BYTES):
        for width in sorted(filters.keys() - {_FULL_PHRASE_WIDTH}):
            bits, max_lengths = filters[width]
            chunk = data[start : start + _TEXT_CHUNK_BYTES + width - 1]
            positions = np.arange(0, len(chunk) - width + 1, STRIDE_BY_WIDTH[width])
            word_indices, masks = _get_filter_positions(
                hash_windows(chunk, positions, width), len(bits)
            )
            hits = np.flatnonzero(bits[word_indices] & masks == masks)
            yield width, start + positions[hits], max_lengths[word_indices[hits]]


def _max_filter_words(width: int) -> int:
    return _MAX_PHRASE_FILTER_WORDS if width == _FULL_PHRASE_WIDTH else MAX_FILTER_WORDS


def _get_filter_positions(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's filter word index and the mask of its four bits within that word."""
    masks = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 24, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(num_words) >> np.uint64(32)).view(
        np.int64
    ), masks


def _might_contain(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    word_indices, masks = _get_filter_positions(hashes.ravel(), len(bits))
    return (bits[word_indices] & masks == masks).reshape(hashes.shape)


def _hash_phrases(phrases: list[bytes]) -> Iterator[np.ndarray]:
    """Yield batches of the prefix and full-phrase hashes that ``_find_phrase_extents`` probes for each of ``phrases``."""
    data = b"".join(phrases)
    lengths = np.array([len(phrase) for phrase in phrases], np.int64)
    starts = np.cumsum(lengths) - lengths
    unassigned = np.ones(len(phrases), bool)
    for width, stride in STRIDE_BY_WIDTH.items():
        min_length = width + stride - 1
        selected = unassigned & (lengths >= min_length)
        unassigned = lengths < min_length
        hashes = hash_windows(data, starts[selected], min_length)
        positions = starts[selected] + min_length
        remaining = lengths[selected] - min_length
        while len(hashes):
            extended = extend_hashes(hashes, data, positions, np.minimum(remaining, 8))
            has_more = remaining >= 8
            yield np.append(hashes, extended[~has_more])
            hashes = extended[has_more]
            positions = positions[has_more] + 8
            remaining = remaining[has_more] - 8


def _find_phrase_extents(
    data: bytes,
    width: int,
    positions: np.ndarray,
    max_lengths: np.ndarray,
    filters: BloomFilters,
) -> tuple:
    """Return the anchor ``positions`` that may be in a phrase, with those phrases' min start, max end and min length."""
    stride = STRIDE_BY_WIDTH[width]
    if _FULL_PHRASE_WIDTH not in filters or not len(positions):
        return (
            positions,
            positions - stride + 1,
            positions + max_lengths,
            np.full(len(positions), width),
        )
    bits = filters[_FULL_PHRASE_WIDTH][0]
    chunk_start = max(positions[0] - stride + 1, 0)
    chunk = (
        data[chunk_start : positions[-1] + _MAX_PROBE_BYTES]
        + STRING_SEPARATOR * _MAX_PROBE_BYTES
    )
    min_starts = positions.copy()
    max_ends = np.zeros_like(positions)
    min_lengths = np.full(len(positions), _MAX_PROBE_BYTES)
    anchor_indices, anchor_offsets = np.nonzero(positions[:, None] >= np.arange(stride))
    starts = positions[anchor_indices] - anchor_offsets
    hashes = hash_windows(chunk, starts - chunk_start, width + stride - 1)
    for prefix_length in range(width + stride - 1, _MAX_PROBE_BYTES + 1, 8):
        if not (is_prefix := _might_contain(hashes, bits)).any():
            break
        anchor_indices = anchor_indices[is_prefix]
        starts = starts[is_prefix]
        extended = extend_hashes(
            hashes[is_prefix, None],
            chunk,
            starts[:, None] - chunk_start + prefix_length,
            np.arange(9),
        )
        hashes, (hits, suffix_lengths) = extended[:, 8], np.nonzero(
            _might_contain(extended[:, :8], bits)
        )
        hit_anchors = anchor_indices[hits]
        np.minimum.at(min_starts, hit_anchors, starts[hits])
        np.maximum.at(
            max_ends,
            hit_anchors,
            starts[hits]
            + (
                prefix_length + suffix_lengths
                if prefix_length < _MAX_PROBE_BYTES
                else max_lengths[hit_anchors]
            ),
        )
        np.minimum.at(min_lengths, hit_anchors, prefix_length + suffix_lengths)
    return tuple(
        column[max_ends > 0]
        for column in (positions, min_starts, max_ends, min_lengths)
    )


def _chunk_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield one or more chunks of ``texts``, to avoid materializing a whole batch or its excerpts as Python objects."""
    chunk, size = [], 0
    for text in texts:
        if (size := size + len(text)) > _TEXT_CHUNK_BYTES:
            yield chunk
            chunk, size = [], len(text)
        chunk.append(text)
    yield chunk


def _build_excerpt_lists(texts: list[bytes], filters: BloomFilters) -> pa.Array:
    excerpts_by_text = [set() for _ in texts]
    for text_index, excerpt in _cut(texts, filters):
        excerpts_by_text[text_index].add(excerpt)
    fields = {
        "width": pa.int32(),
        "lead": pa.int32(),
        "shortest": pa.int32(),
        "excerpt": pa.binary(),
    }
    return pa.array(list(map(sorted, excerpts_by_text)), pa.list_(pa.struct(fields)))


def _cut(texts: list[bytes], filters: BloomFilters) -> Iterator[tuple[int, tuple]]:
    data = STRING_SEPARATOR.join(texts)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    for width, positions, max_lengths in find_candidate_anchors(data, filters):
        positions, starts, ends, min_lengths = _find_phrase_extents(
            data, width, positions, max_lengths, filters
        )
        text_indices = np.searchsorted(text_offsets, positions, "right") - 1
        starts = np.maximum(starts, text_offsets[text_indices])
        ends = np.minimum(ends, text_offsets[text_indices + 1] - 1)
        columns = text_indices, positions - starts, min_lengths, starts, ends
        for text_index, anchor_offset, min_length, start, end in zip(
            *(column.tolist() for column in columns)
        ):
            yield text_index, (width, anchor_offset, min_length, data[start:end])
