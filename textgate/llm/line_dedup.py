"""Corpus-wide line deduplication that compares line hashes and returns one compact bitmap per document.

Line hashes are range-partitioned and sorted by (hash, document, position). The partition key includes the document, so
even the most frequent line does not cause skew. A single pass over each sorted batch resolves the lines whose run of
equal hashes is fully contained in it. For a run that touches a batch boundary, only the rows of its first few
documents remain unresolved, and a small aggregation handles those.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.functions.arrays import array_sum
from textgate.llm.blocks import iter_blocks, run_start_mask
from textgate.llm.frames import document_key, stage, unique_column_name

_HASH_COLUMNS = ("high", "low")
_LINES_SCHEMA = "high bigint, low bigint, doc_id bigint, content bigint, position int"


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return ``(document, keep_runs)`` for each document with lines to drop; ``document`` is its ``document_key``.

    Texts are split on line feeds. A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. A
    line is dropped if its key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. With ``keep_first``, the first occurrence by ``doc_id`` and position is kept. Keys are compared by
    128-bit hashes.

    ``keep_runs`` is the run-length encoded bitmap: alternating counts of kept and dropped lines, starting with kept.
    Lines after the last run are kept.

    A null or empty text counts as one empty line. Rows with the same id and text are one document. Different texts
    with the same id are separate documents, and null ids sort first. Other columns are not read. Empty input returns
    no rows.
    """
    texts = docs.select(document_key().alias("document"), "text")
    lines = stage(
        texts.mapInArrow(
            lambda batches: _hash_lines(batches, min_length), _LINES_SCHEMA
        ),
        "line-hashes",
    )
    sorted_lines = lines.repartitionByRange(*lines.columns).sortWithinPartitions(
        *lines.columns
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scan_sorted_batch(batch, min_documents, keep_first)
            for batch in batches
            if batch.num_rows
        )

    scanned = stage(
        sorted_lines.mapInArrow(scan_partition, f"{_LINES_SCHEMA}, settled boolean"),
        "line-verdicts",
    )
    scanned = scanned.withColumn("document", F.struct("doc_id", "content"))
    dropped = scanned.filter("settled").select("document", "position")
    dropped = dropped.unionByName(
        _resolve_boundary_lines(
            scanned.filter("NOT settled"), min_documents, keep_first
        )
    )
    positions = dropped.groupBy("document").agg(
        F.collect_set("position").alias("dropped")
    )
    boundaries = positions.select(
        "document", _run_boundaries(F.col("dropped")).alias("flips")
    )
    return boundaries.select(
        "document", _delta_encode(F.col("flips")).alias("keep_runs")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    All rows are returned, including duplicates. A text with no dropped lines is unchanged, even if null, and a text
    with all lines dropped becomes empty. Existing columns with the two new names are overwritten; all others pass
    through.
    """
    key_col = unique_column_name(docs, "document")
    runs_col = unique_column_name(docs, "keep_runs")
    joined = docs.join(
        bitmaps.toDF(key_col, runs_col), document_key() == F.col(key_col), "left"
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    keep_mask = F.flatten(
        F.transform(runs_col, lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    kept_lines = F.zip_with(
        lines, keep_mask, lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line)
    )
    output_cols = {
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce(
            array_sum(F.filter(runs_col, lambda _, i: i % 2 == 1)), F.lit(0)
        ),
        "text": F.when(F.col(runs_col).isNull(), F.col("text")).otherwise(
            F.array_join(kept_lines, "\n")
        ),
    }
    return joined.withColumns(output_cols).drop(key_col, runs_col)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_blocks(batch["text"]):
            lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
            keys = pc.ascii_trim(lines.flatten(), string.whitespace)
            eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    keys.take(eligible).cast(pa.large_binary()).to_pylist(),
                )
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            doc_indices = pc.list_parent_indices(lines).to_numpy()[eligible]
            positions = (eligible - lines.offsets.to_numpy()[doc_indices]).astype(
                np.int32
            )
            doc_id, content = batch["document"].take(doc_indices + row_offset).flatten()
            yield pa.record_batch(
                [high, low, doc_id, content, positions],
                [*_HASH_COLUMNS, "doc_id", "content", "position"],
            )
            row_offset += len(texts)


def _scan_sorted_batch(
    batch: pa.RecordBatch, min_documents: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the rows of a sorted batch that are definitely dropped (``settled``) or that depend on adjacent batches."""
    doc_ids = batch["doc_id"]
    is_new_key = run_start_mask(*(batch[name].to_numpy() for name in _HASH_COLUMNS))
    is_new_id = run_start_mask(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    is_new_doc = is_new_key | is_new_id | run_start_mask(batch["content"].to_numpy())
    run_ids = np.cumsum(is_new_key) - 1
    run_starts = np.flatnonzero(is_new_key)
    doc_numbers = np.cumsum(is_new_doc)
    doc_rank = doc_numbers - doc_numbers[run_starts][run_ids]
    positions = batch["position"].to_numpy()

    is_frequent = np.bincount(run_ids[is_new_doc])[run_ids] >= min_documents
    is_kept_first = (
        keep_first & (doc_rank == 0) & (positions == positions[run_starts][run_ids])
    )
    is_unresolved = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
        doc_rank < max(min_documents, 1)
    )
    return batch.append_column("settled", pa.array(~is_unresolved)).filter(
        is_unresolved | is_frequent & ~is_kept_first
    )


def _resolve_boundary_lines(
    unresolved: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the unresolved lines to drop.

    The input includes each key's first occurrence and enough of its documents to check ``min_documents``.
    """
    location = F.struct("document", "position")
    key_stats = unresolved.groupBy(*_HASH_COLUMNS).agg(
        F.count_distinct("document").alias("documents"), F.min(location).alias("first")
    )
    frequent = unresolved.join(
        key_stats.filter(F.col("documents") >= min_documents), list(_HASH_COLUMNS)
    )
    return frequent.filter((location != F.col("first")) | F.lit(not keep_first)).select(
        "document", "position"
    )


def _run_boundaries(dropped: Column) -> Column:
    """Return the sorted start (inclusive) and end (exclusive) positions of each run of dropped lines."""
    shifted = F.transform(dropped, lambda position: position + 1)
    return F.sort_array(
        F.concat(F.array_except(dropped, shifted), F.array_except(shifted, dropped))
    )


def _delta_encode(sorted_values: Column) -> Column:
    return F.transform(
        sorted_values,
        lambda value, i: value - F.coalesce(F.get(sorted_values, i - 1), F.lit(0)),
    )
