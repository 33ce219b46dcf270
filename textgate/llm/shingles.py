"""Build word shingle sets from texts and count the shingles that are exclusive to each set."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from textgate.llm.blocks import (
    TextBlock,
    counts_to_offsets,
    iter_blocks,
    run_start_mask,
    window_hashes,
)

# The target number of postings a task processes at once, and the minimum bucket count to balance load across tasks.
POSTINGS_PER_BUCKET = 1 << 20
_MIN_BUCKETS = 1024

_PACKED_SCHEMA = "bucket bigint, packed binary"
_POSTING_DTYPE = np.dtype([("tag", "<u4"), ("set_id", "<i8")])

# Sentinel set id for a shingle that appears in more than one set.
_MULTIPLE_SETS = 0


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, concatenated, with per-text offsets in ``bounds``."""

    shingles: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the size of each set."""
        return np.diff(self.bounds)

    def ids(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each set: the sum of its hashes, wrapping on overflow."""
        return np.diff(counts_to_offsets(self.shingles)[self.bounds])


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the set of ``width``-word shingles for each text, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces an empty set.
    """
    block = TextBlock(pc.ascii_lower(texts))
    words = block.words()
    hashes = block.hashes(words)
    text_ids = words.owners()
    word_counts = words.counts()
    shingles, shingle_starts = window_hashes(hashes, text_ids, width)
    for word_count in np.unique(
        word_counts[(word_counts > 0) & (word_counts < width)]
    ).tolist():
        word_indices = np.flatnonzero(np.repeat(word_counts == word_count, word_counts))
        short_shingles, starts = window_hashes(
            hashes[word_indices], text_ids[word_indices], word_count
        )
        insert_at = np.searchsorted(shingle_starts, word_indices[starts])
        shingles = np.insert(shingles, insert_at, short_shingles)
        shingle_starts = np.insert(shingle_starts, insert_at, word_indices[starts])
    shingles = shingles.view(np.int64)
    text_ids = text_ids[shingle_starts]
    for start, end in pairwise(np.searchsorted(shingle_starts, words.bounds).tolist()):
        shingles[start:end].sort()
    distinct = run_start_mask(shingles, text_ids)
    return ShingleSets(
        shingles[distinct],
        np.searchsorted(text_ids[distinct], np.arange(block.size + 1)),
    )


def count_exclusive_shingles(
    texts: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``(set_id, private)``, where ``private`` is a lower bound on the number of shingles exclusive to the set.

    Sets with a count of 0 are omitted. Only shingles in the first ``sample_fraction`` of the hash range are checked,
    and a hash collision can only make a shingle appear shared. ``total_shingles`` is the number of shingles across all
    sets. Postings are packed into 12 bytes each for the shuffle and deduplicated by shingle within each batch, so
    common phrases and heavily duplicated texts do not cause bucket skew.
    """
    n_buckets = max(
        int(total_shingles * sample_fraction) // POSTINGS_PER_BUCKET, _MIN_BUCKETS
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, set_ids = [], []
            for block in iter_blocks(batch["text"]):
                sets = shingle_sets(block, width)
                high_bits = sets.shingles >> 32 & 0xFFFFFFFF
                sampled = np.flatnonzero(high_bits < int(sample_fraction * (1 << 32)))
                keys.append(
                    high_bits[sampled] % n_buckets << 32
                    | sets.shingles[sampled] & 0xFFFFFFFF
                )
                set_ids.append(np.repeat(sets.ids(), sets.sizes())[sampled])
            keys, set_ids = _find_exclusive_owners(
                np.concatenate(keys), np.concatenate(set_ids)
            )
            yield _pack(
                keys >> 32,
                np.rec.fromarrays(
                    [keys.astype(np.uint32), set_ids], dtype=_POSTING_DTYPE
                ),
            )

    def emit_exclusive_set_ids(bucket: pa.Table) -> pa.Table:
        postings = _unpack(bucket, _POSTING_DTYPE)
        _, set_ids = _find_exclusive_owners(postings["tag"], postings["set_id"])
        set_ids = set_ids[set_ids != _MULTIPLE_SETS]
        target_buckets = set_ids % (n_buckets // 4)
        order = np.argsort(target_buckets)
        return pa.table(_pack(target_buckets[order], set_ids[order]))

    def count_by_set_id(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(np.unique(_unpack(bucket, np.int64), return_counts=True)),
            ["set_id", "private"],
        )

    postings_df = texts.select("text").mapInArrow(partition_postings, _PACKED_SCHEMA)
    exclusive_df = postings_df.groupBy("bucket").applyInArrow(
        emit_exclusive_set_ids, _PACKED_SCHEMA
    )
    return exclusive_df.groupBy("bucket").applyInArrow(
        count_by_set_id, "set_id bigint, private bigint"
    )


def _find_exclusive_owners(
    keys: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the id of the set containing each, or ``_MULTIPLE_SETS`` if shared."""
    order = np.argsort(keys)
    keys, set_ids = keys[order], set_ids[order]
    is_new_key = run_start_mask(keys)
    owner_ids = set_ids[is_new_key]
    owner_ids[(np.cumsum(is_new_key) - 1)[run_start_mask(set_ids) & ~is_new_key]] = (
        _MULTIPLE_SETS
    )
    return keys[is_new_key], owner_ids


def _pack(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Serialize ``records`` into one binary row per bucket. ``buckets`` must be sorted."""
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = (np.append(bucket_starts, len(records)) * records.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return pa.record_batch({"bucket": buckets[bucket_starts], "packed": packed})


def _unpack(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["packed"].to_pylist()), dtype)
