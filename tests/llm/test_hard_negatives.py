import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from textgate.llm import multi_index
from textgate.llm.hard_negatives import VectorIndex, mine_hard_negatives
from textgate.llm.multi_index import (
    HIGHEST,
    LOWEST,
    Codebooks,
    MultiIndex,
    Rows,
    multi_sequence,
)
from textgate.sources.tables import create_local_df


def embeddings(spark, records):
    return create_local_df(
        spark, records, "vec_id bigint, embedding array<double>, label int"
    )


def reference_negatives(records, anchor_ids):
    """Mine hard negatives by brute force with the default settings, scoring each anchor against every vector."""
    valid_by_id = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id in valid_by_id.keys() & anchor_ids:
        anchor_vector, anchor_label = valid_by_id[anchor_id]
        scored = [
            (
                -math.sumprod(anchor_vector[: len(v)], v[: len(anchor_vector)]),
                vec_id,
                label,
            )
            for vec_id, (v, label) in valid_by_id.items()
        ]
        ranked = [
            (vec_id, -negated_score, label == anchor_label)
            for negated_score, vec_id, label in sorted(scored)
            if vec_id != anchor_id
        ]
        for positive_id, positive_score, _ in [row for row in ranked if row[2]][:5]:
            negatives = [
                row
                for row in ranked
                if not row[2]
                and 50 * positive_score <= 100 * row[1] <= 95 * positive_score
            ][:3]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score, _) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def make_clustered_rows(rng, count):
    centroids = rng.integers(-200, 200, (12, 8))
    vectors = centroids[rng.integers(0, 12, count)] + rng.integers(-4, 5, (count, 8))
    return Rows(rng.permutation(count), rng.integers(0, 3, count), vectors)


def test_multi_sequence_yields_each_pair_once_in_descending_sum_order():
    first = np.array([3.0, -1, 7, 3])
    second = np.array([0.0, 5, 2])
    sums, pairs = zip(*multi_sequence(first, second))
    assert list(sums) == sorted(sums, reverse=True) and sorted(pairs) == list(range(12))
    assert list(sums) == np.add.outer(first, second).flat[list(pairs)].tolist()


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize("magnitude", [1, 3_000_001])
def test_score_window_search_terminates_early_with_exact_results(
    monkeypatch, same_label, magnitude
):
    for name, value in {
        "_QUERIES_AT_ONCE": 16,
        "_ROWS_AT_ONCE": 50,
        "_HITS_AT_ONCE": 100,
    }.items():
        monkeypatch.setattr(multi_index, name, value)
    data = make_clustered_rows(np.random.default_rng(2), 3000)
    data = data._replace(vectors=data.vectors * magnitude)
    codebooks = Codebooks(data.vectors[:500], 16)
    queries = data.take(slice(40))
    index = MultiIndex(codebooks, data, codebooks.cells(data.vectors))
    scores = queries.vectors @ data.vectors.T
    max_scores = scores.max(axis=1)
    lower_bounds = np.column_stack([np.full(40, LOWEST), max_scores // 10 * 9])
    upper_bounds = np.column_stack([np.full(40, HIGHEST), max_scores // 100 * 99])
    expected = []
    for window, (low, high) in enumerate(zip(lower_bounds.flat, upper_bounds.flat)):
        query_index, query_scores = window // 2, scores[window // 2]
        mask = ((data.labels == queries.labels[query_index]) == same_label) & (
            data.ids != queries.ids[query_index]
        )
        mask &= (query_scores >= low) & (query_scores <= high)
        expected += [
            [window, vec_id, -negated_score]
            for negated_score, vec_id in sorted(
                zip(-query_scores[mask], data.ids[mask])
            )[:4]
        ]
    assert (
        index.search(queries, lower_bounds, upper_bounds, 4, same_label).T.tolist()
        == expected
    )
    assert index.rows_scored < scores.size / 3


@pytest.mark.parametrize(
    "settings", [{}, {"codewords": 3, "sample_rows": 20, "shard_values": 300}]
)
def test_mining_matches_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, settings
):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-6, 7, (600, 5)) / 64).tolist()
    vectors[::3] = [vectors[0]] * 200
    records = [
        (vec_id - 50, vector, int(rng.integers(0, 4)))
        for vec_id, vector in enumerate(vectors)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.1],
        [0.0] * 5,
        [None] * 5,
        [math.nan] * 5,
        [math.inf] * 5,
        [-math.inf] * 5,
        [-0.001] * 5,
    ]
    records += [
        (1000 + 10 * i, vector, 1) for i, vector in enumerate(edge_case_vectors)
    ]
    records += [
        (None, vectors[1], 1),
        (2000, vectors[1], None),
        (2010, vectors[1], 9),
        *records[:30],
    ]
    records += [(2020, [0.1] * 5, 8), (2030, [-0.1] * 5, 8)]
    df = embeddings(spark, records).withColumns(
        {name: F.lit("x") for name in ("id", "vector", "row", "cell", "score")}
    )
    negatives_df = mine_hard_negatives(
        VectorIndex(df, **settings), df.filter("vec_id % 10 = 0 OR vec_id IS NULL")
    )
    expected = reference_negatives(records, set(range(-50, 3000, 10)))
    assert rows(negatives_df) == expected and len(expected) > 500
    assert [data_type for _, data_type in negatives_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_score_window_bounds_are_inclusive(spark):
    scores = {0: (1, 0), 1: (100, 0), 2: (96, 1), 3: (95, 1), 4: (50, 1), 5: (49, 1)}
    df = embeddings(
        spark,
        [(vec_id, [float(score)], label) for vec_id, (score, label) in scores.items()],
    )
    negatives_df = mine_hard_negatives(
        VectorIndex(df, scale=1), df.filter("vec_id = 0")
    )
    assert rows(negatives_df) == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]


def test_handles_empty_input_and_rejects_score_overflow(spark):
    empty_df = embeddings(spark, [])
    assert mine_hard_negatives(VectorIndex(empty_df), empty_df).count() == 0
    with pytest.raises(ValueError, match="63 bits"):
        VectorIndex(embeddings(spark, [(1, [1e30], 0)]))
