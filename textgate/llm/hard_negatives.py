"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Rows are hash-partitioned by ID into shards of bounded size, so frequent labels and duplicate vectors cause no skew.
Each task searches one shard's multi-index for one bounded block of anchors and emits only its local top-k results.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgate.llm.frames import stage
from textgate.llm.multi_index import HIGHEST, LOWEST, Codebooks, MultiIndex, Rows

# Approximate maximum number of vector components per shard. An anchor block holds half as many.
SHARD_VALUES = 1 << 22

_VECTORS_SCHEMA = "id bigint, label string, vector array<bigint>"
_HITS_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


class VectorIndex:
    """An index of ``(vec_id, embedding, label)`` rows, quantized, assigned to cells and staged on shared storage.

    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are exact integers. The ``codewords`` for each
    half of the vector are trained on at most ``sample_rows`` rows, sampled by ID hash. All rows are indexed, and
    ``scale`` is the only setting that affects results.

    Rows with a null ID, label or vector, or with a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by ID, keeping the first when ordered by label (as a
    string) and then vector. Raises ``ValueError`` if scores could overflow 63 bits. Other columns are ignored.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        *,
        scale: float = 256,
        codewords: int = 16,
        sample_rows: int = 4096,
        shard_values: int = SHARD_VALUES,
    ):
        vectors = stage(_quantize_vectors(embeddings, scale), "vectors")
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        num_rows, dim, max_squared_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        if num_rows and max_squared_norm >= 2**62:
            raise ValueError("some scores would not fit in 63 bits: lower the scale")
        self._width = dim = max(dim or 0, 2)
        self._shard_rows = max(shard_values // dim, 2)
        self._shards = max(
            math.ceil(num_rows / self._shard_rows),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )

        id_hash = F.xxhash64("id")
        sampled_df = vectors.filter(
            F.pmod(id_hash, F.lit(max(num_rows // sample_rows, 1))) == 0
        ).orderBy(id_hash)
        sample = _to_matrix(
            sampled_df.limit(sample_rows).select("vector").toArrow()["vector"], dim
        )
        self._codebooks = codebooks = Codebooks(
            sample if len(sample) else np.zeros((1, dim)), codewords
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(codebooks.cells(_to_matrix(batch["vector"], dim)))
                )

        self.rows = stage(
            vectors.mapInArrow(assign_cells, f"{_VECTORS_SCHEMA}, cell bigint"),
            "vector-index",
        )

    def search(self, anchors: DataFrame, top_k: int, *, same_label: bool) -> DataFrame:
        """Return the ``top_k`` rows in each score window of each anchor, with their ``id``, ``score`` and ``rank``.

        ``anchors`` are index rows plus ``windows``, an array of ``(positive_id, positive_score, low, high)``.
        """
        num_blocks = max(math.ceil(anchors.count() / (self._shard_rows // 2)), 1)
        codebooks, dim = self._codebooks, self._width

        def search_shard(candidates: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_shard(candidates, queries, codebooks, dim, top_k, same_label)

        candidates = self.rows.withColumn(
            "shard", _hash_partition_id(self._shards)
        ).withColumn("block", _explode_partition_ids(num_blocks))
        # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup may share a source table.
        queries = anchors.select(
            *(F.col(name).alias(name) for name in ("id", "label", "vector", "windows"))
        )
        queries = queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self._shards))
        task_id = F.col("block") * self._shards + F.col("shard")
        candidates, queries = (
            df.withColumn("task", task_id)
            .repartitionById(self._shards * num_blocks, "task")
            .groupBy("task")
            for df in (candidates, queries)
        )
        hits = candidates.cogroup(queries).applyInArrow(search_shard, _HITS_SCHEMA)
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= top_k
        )


def mine_hard_negatives(
    index: VectorIndex,
    anchor_ids: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
) -> DataFrame:
    """Mine hard negatives for each ``vec_id`` in ``anchor_ids``.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with ties broken by
    ascending ID. For each anchor, the top ``positives`` other rows with the same label are selected. For each positive,
    the top ``negatives`` rows with a different label are selected from those scoring between ``window[0]`` and
    ``window[1]`` times the positive's score, inclusive. The upper bound excludes rows so similar that they are probably
    mislabeled. The search is exact.

    If fewer rows qualify, all of them are returned. A positive with a score below zero has no negatives. Anchors are
    deduplicated, and those missing from the index produce no rows. Empty input produces an empty result.
    """
    min_ratio, max_ratio = (
        Fraction(bound).limit_denominator(10_000) for bound in window
    )
    if not 0 <= min_ratio < max_ratio <= 2 or min(positives, negatives) < 1:
        raise ValueError(
            "need 0 <= window[0] < window[1] <= 2, and at least one positive and one negative"
        )
    distinct_ids = anchor_ids.select(
        F.col("vec_id").cast("bigint").alias("id")
    ).distinct()
    anchors = stage(index.rows.join(distinct_ids, "id", "left_semi"), "anchors")

    unbounded_window = F.array(
        _window_struct(F.lit(0), F.lit(0), F.lit(int(LOWEST)), F.lit(int(HIGHEST)))
    )
    positives_df = index.search(
        anchors.withColumn("windows", unbounded_window), positives, same_label=True
    )
    low = _scale_score(min_ratio, round_up=True)
    high = _scale_score(max_ratio, round_up=False)
    windows = positives_df.filter((F.col("score") >= 0) & (low <= high)).groupBy(
        F.col("anchor_id").alias("id")
    )
    windows = windows.agg(
        F.collect_list(
            _window_struct(positives_df["id"], F.col("score"), low, high)
        ).alias("windows")
    )

    negatives_df = index.search(
        stage(anchors.join(windows, "id"), "anchor-windows"),
        negatives,
        same_label=False,
    )
    negatives_df = negatives_df.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    return negatives_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantize_vectors(embeddings: DataFrame, scale: float) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    valid_df = embeddings.dropna(subset=["vec_id", "label"]).filter(
        F.forall(values, lambda x: F.abs(x) < math.inf)
    )
    row = F.struct(
        F.col("label").cast("string").alias("label"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
    )
    return (
        valid_df.groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.min(row).alias("row"))
        .select("id", "row.*")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _window_struct(*fields: Column) -> Column:
    names = "positive_id", "positive_score", "low", "high"
    return F.struct(
        *(field.cast("bigint").alias(name) for field, name in zip(fields, names))
    )


def _scale_score(ratio: Fraction, round_up: bool) -> Column:
    rounding_offset = ratio.denominator - 1 if round_up else 0
    return F.expr(
        f"(CAST(score AS DECIMAL(19)) * {ratio.numerator} + {rounding_offset}) div {ratio.denominator}"
    )


def _search_shard(
    candidates: pa.Table,
    anchors: pa.Table,
    codebooks: Codebooks,
    dim: int,
    top_k: int,
    same_label: bool,
) -> pa.Table:
    labels = pc.unique(candidates["label"])
    rows, queries = (
        Rows(
            table["id"].to_numpy(),
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
            _to_matrix(table["vector"], dim),
        )
        for table in (candidates, anchors)
    )
    window_counts = pc.list_value_length(anchors["windows"]).to_numpy()
    windows = pc.list_flatten(anchors["windows"])
    max_windows = window_counts.max(initial=1)
    # Pad anchors that have fewer than max_windows with windows that match nothing.
    positive_ids, positive_scores, lows, highs = (
        _to_padded_matrix(field.to_numpy(), window_counts, max_windows, HIGHEST)
        for field in windows.flatten()
    )
    index = MultiIndex(codebooks, rows, candidates["cell"].to_numpy())
    window_ids, ids, scores = index.search(queries, lows, highs, top_k, same_label)
    columns = [
        queries.ids[window_ids // max_windows],
        positive_ids.flat[window_ids],
        positive_scores.flat[window_ids],
        ids,
        scores,
    ]
    return pa.table(
        columns, ["anchor_id", "positive_id", "positive_score", "id", "score"]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return _to_padded_matrix(
        pc.list_flatten(vectors).to_numpy(),
        pc.list_value_length(vectors).to_numpy(),
        dim,
        0,
    )


def _to_padded_matrix(
    values: np.ndarray, counts: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    """Arrange consecutive groups of ``values`` as matrix rows, right-padded to ``width`` with ``fill_value``."""
    matrix = np.full((len(counts), width), fill_value, np.int64)
    matrix[np.arange(width) < counts[:, None]] = values
    return matrix
