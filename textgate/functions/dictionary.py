"""A sharded phrase dictionary of any size, written to shared storage and queried by the executors.

There are two tables, each hash-partitioned into shards and sorted by that hash. The first maps an anchor (see
``functions.anchors``) to the surrounding spans that could contain a pattern. The second maps the bytes of such a span
to the pattern and its labels. A task memory-maps one shard at a time and reads only the pages needed for its own text,
so no process handles the whole list and the cost scales with the text size rather than the list size.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.anchors import (
    STRING_SEPARATOR,
    broadcast_anchor_filters,
    build_anchor_filter_entries,
    extract_phrase_anchors,
    find_candidate_anchors,
)
from textgate.storage.mapped import MappedShards, store_shards
from textgate.storage.scratch import stored

# Approximate maximum shard size in bytes.
SHARD_BYTES = 32 << 20

# Row size excluding text, and the approximate maximum number of rows per lookup batch.
_ROW_BYTES = 24
_ROWS_AT_ONCE = 1 << 18

# For a batch of matching shard rows: the index of the lookup key that each row matched, and the rows themselves.
LookupResult = tuple[np.ndarray, pa.RecordBatch]


class PhraseDictionary:
    """A lightweight handle to the data written by ``store_dictionary``. It can be sent to executors."""

    def __init__(self, filters: Broadcast, spans: MappedShards, entries: MappedShards):
        self._filters = filters
        self._spans = spans
        self._entries = entries

    def entries_in(self, texts: list[str]) -> Iterator[tuple[str, list]]:
        """Yield each pattern that occurs in ``texts`` once, with its labels. Rare false positives are possible."""
        data = STRING_SEPARATOR.join(text.encode() for text in texts)
        candidate_keys = set()
        for width, positions, _ in find_candidate_anchors(data, self._filters.value):
            for key_indices, spans in _lookup_keys(
                self._spans,
                _keys(data[pos : pos + width] for pos in positions.tolist()),
            ):
                starts = positions[key_indices] - spans["_offset"].to_numpy()
                bounds = zip(
                    starts.tolist(), (starts + spans["_length"].to_numpy()).tolist()
                )
                candidate_keys.update(
                    _keys(
                        data[start:end] for start, end in bounds if start >= 0
                    ).tolist()
                )
        for _, matches in _lookup_keys(
            self._entries, np.fromiter(candidate_keys, np.int64)
        ):
            yield from zip(matches["phrase"].to_pylist(), matches["labels"].to_pylist())


def store_dictionary(entries: DataFrame) -> PhraseDictionary:
    """Store ``(phrase, labels)`` rows as a sharded dictionary. Phrases must be distinct and non-empty."""
    entries = stored(entries.select("phrase", "labels"), "dictionary-entries")
    anchors = stored(extract_phrase_anchors(entries), "dictionary-anchors")
    spans = anchors.select(_key("_anchor"), "_offset", "_length")
    entry_bytes = entries.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    return PhraseDictionary(
        broadcast_anchor_filters(build_anchor_filter_entries(anchors)),
        _store_shards(spans, anchors.count() * _ROW_BYTES),
        _store_shards(entries.select(_key("phrase"), "*"), entry_bytes),
    )


def _store_shards(df: DataFrame, size: int) -> MappedShards:
    return store_shards(
        df,
        F.col("key"),
        size // SHARD_BYTES + 1,
        lambda shard_rows: shard_rows.sort_by("key"),
    )


def _lookup_keys(shards: MappedShards, keys: np.ndarray) -> Iterator[LookupResult]:
    """Yield batches of the rows whose key is in ``keys``."""
    order = np.argsort(keys % shards.count)
    shard_ids, group_starts = np.unique(keys[order] % shards.count, return_index=True)
    for shard_id, key_indices in zip(shard_ids, np.split(order, group_starts[1:])):
        if shard := shards.open(shard_id):
            yield from _lookup_in_shard(shard, keys, key_indices)


def _lookup_in_shard(
    shard: pa.RecordBatch, keys: np.ndarray, key_indices: np.ndarray
) -> Iterator[LookupResult]:
    starts, ends = (
        np.searchsorted(shard["key"].to_numpy(), keys[key_indices], side)
        for side in ("left", "right")
    )
    cumulative_counts = np.cumsum(ends - starts)
    for batch_start, batch_end in pairwise(
        [*range(0, cumulative_counts[-1], _ROWS_AT_ONCE), cumulative_counts[-1]]
    ):
        result_indices = np.arange(batch_start, batch_end)
        range_indices = np.searchsorted(cumulative_counts, result_indices, "right")
        yield key_indices[range_indices], shard.take(
            ends[range_indices] - (cumulative_counts[range_indices] - result_indices)
        )


def _key(column: str) -> Column:
    def hash_batch(values: pa.Array) -> pa.Array:
        return pa.array(_keys(values.to_pylist()))

    return F.arrow_udf(hash_batch, "bigint")(F.col(column).cast("binary")).alias("key")


def _keys(values: Iterable[bytes]) -> np.ndarray:
    """Return 63-bit hash keys. A collision only adds an unnecessary pattern to an automaton."""
    return np.fromiter(
        (zlib.adler32(value) >> 1 << 32 | zlib.crc32(value) for value in values),
        np.int64,
    )
