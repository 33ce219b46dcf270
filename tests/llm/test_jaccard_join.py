import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    split_words,
)
from tests.support import get_final_plan, mount_folder, rows
from tests.support import settings as session_settings
from textgate.llm import jaccard_join
from textgate.llm.divide_skip import InvertedIndex
from textgate.llm.jaccard_join import deduplicate_by_group, similarity_groups
from textgate.llm.shingles import shingle_sets
from textgate.operators import deletion_vectors

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def reference_shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def reference_components(texts, width, similarity):
    sets = [reference_shingles(text, width) for text in texts]
    component_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for left, right in combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and Fraction(
            overlap, len(sets[left]) + len(sets[right]) - overlap
        ) >= Fraction(str(similarity)):
            link_counts[left] += 1
            link_counts[right] += 1
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(zip(range(len(sets)), map(len, sets), component_ids, link_counts))


def make_near_duplicate_texts():
    """Generate exact duplicates, variants, chains of cumulative edits and similar short texts from a tiny vocabulary."""
    rng = random.Random(11)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed in range(14):
        original = words = split_words(prose(seed, rng.choice([4, 12, 40, 150])))
        for _ in range(70 if seed == 0 else rng.randint(1, 14)):
            words = list(words if seed % 2 else original)
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 1)] = [
                    f"new{rng.randrange(5)}"
                ] * rng.randint(0, 1)
            texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(60)]
    return rng.sample(texts, len(texts))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.none() | st.text("aAbÉé \n", max_size=14), max_size=8),
    st.integers(1, 5),
)
def test_shingle_sets_preserve_size_and_equality(texts, width):
    actual = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [reference_shingles(text, width) for text in texts]
    assert actual.sizes().tolist() == list(map(len, expected))
    for (left_id, left_set), (right_id, right_set) in combinations(
        zip(actual.ids(), expected), 2
    ):
        assert (left_id == right_id) == (left_set == right_set)


@pytest.mark.parametrize("seed", range(4))
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(seed):
    rng = np.random.default_rng(seed)
    sets = [np.unique(rng.zipf(1.3, rng.integers(1, 90)) % 200) for _ in range(500)]
    index = InvertedIndex(sets)
    for query in sets[:40]:
        min_overlaps = rng.integers(1, 4, len(sets)) + rng.integers(0, len(query))
        expected = [
            i
            for i, candidate in enumerate(sets)
            if len(np.intersect1d(candidate, query)) >= min_overlaps[i]
        ]
        assert index.reaching(np.append(query, 999), min_overlaps).tolist() == expected


@pytest.mark.parametrize(
    "width, similarity, cell_work",
    [(3, 0.9, 1 << 24), (5, 0.8, 2000), (1, 0.5, 300), (2, 1, 50)],
)
def test_groups_and_link_counts_match_brute_force(spark, width, similarity, cell_work):
    texts = make_near_duplicate_texts()
    docs = documents(spark, texts)
    expected = reference_components(texts, width, similarity)
    options = {"width": width, "similarity": similarity, "cell_work": cell_work}
    assert (
        rows(similarity_groups(docs, count_links=True, **options), *RESULT_COLUMNS)
        == expected
    )
    rows_without_counts = rows(
        similarity_groups(docs, **options), *RESULT_COLUMNS[:3], "linked"
    )
    assert rows_without_counts == [(*row[:3], row[3] > 0) for row in expected]


def test_search_input_scales_linearly_with_near_duplicate_group_size(
    spark, monkeypatch
):
    original_search = jaccard_join._searched
    probe_counts = Counter()

    def search_spy(candidates_df, members_df, probes_df, *args):
        probe_counts[size] += probes_df.count()
        return original_search(candidates_df, members_df, probes_df, *args)

    monkeypatch.setattr(jaccard_join, "_searched", search_spy)
    rng = random.Random(4)
    original_words = split_words(prose(1, 400))
    for size in (1000, 4000):
        edit_positions = [rng.sample(range(400), 2) for _ in range(size)]
        texts = [
            " ".join(
                f"v{positions}" if i in positions else word
                for i, word in enumerate(original_words)
            )
            for positions in edit_positions
        ]
        groups = similarity_groups(documents(spark, texts), width=3, similarity=0.9)
        assert rows(groups.groupBy("component_id").count()) == [(0, size)]
    assert all(
        0.5 * size < probe_count < 1.5 * size
        for size, probe_count in probe_counts.items()
    ), probe_counts


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    numbered_words = [f"w{i}" for i in range(102)]
    long_text = prose(1, 60_000)
    texts = [" ".join(numbered_words[:size]) for size in (102, 92, 82)]
    texts += [
        long_text,
        f"{long_text} {prose(2, 3000)}",
        f"{long_text} {prose(3, 20_000)}",
    ]
    groups = similarity_groups(documents(spark, texts), width=3, similarity=0.9)
    assert rows(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]


def test_keeps_one_row_per_group_with_duplicate_ids_null_ids_and_column_collisions(
    spark,
):
    text_a, text_b, text_c = (prose(seed, 80) for seed in range(3))
    records = [
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} more"),
        (5, text_b),
        (None, text_b),
        (7, text_c),
        (8, None),
        (8, None),
        (9, ""),
    ]
    ids, texts = map(list, zip(*records))
    docs = documents(spark, texts, ids=ids).withColumns(
        {"document": F.lit("mine"), "set_id": F.lit(1)}
    )
    deduplicated_df = deduplicate_by_group(docs, similarity_groups(docs))
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, text_b),
        (5, text_a),
        (7, text_c),
        (8, None),
        (8, None),
        (9, ""),
    ]


def test_handles_empty_input_and_rejects_invalid_similarity(spark):
    assert similarity_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="similarity"):
        similarity_groups(documents(spark, []), similarity=0)


def test_removes_any_number_of_duplicates_without_shuffling_text(
    spark, tmp_path, monkeypatch
):
    texts = [prose(i % 30, 60) + " end" * (i % 4 == 0) for i in range(120)]
    documents(spark, texts * 2, ids=[*range(120)] * 2).withColumn(
        "address", F.lit(1)
    ).write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    expected = rows(docs.filter("doc_id < 30").distinct())
    with monkeypatch.context() as patch:
        patch.setattr(deletion_vectors, "BROADCAST_BYTES", 300)
        groups = similarity_groups(docs)
        assert rows(deduplicate_by_group(docs, groups)) == expected
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = deduplicate_by_group(docs, groups)
        assert rows(
            deduplicated_df
        ) == expected and "Exchange hashpartitioning" not in get_final_plan(
            deduplicated_df
        )


def test_deduplicates_on_hadoop_only_file_system(spark, tmp_path):
    documents(spark, [prose(1, 60), prose(2, 60), prose(1, 60) + " end"]).write.parquet(
        f"{tmp_path}/a b"
    )
    docs = spark.read.parquet(f"{mount_folder(spark, tmp_path)}/a b")
    assert rows(deduplicate_by_group(docs, similarity_groups(docs)), "doc_id") == [
        (0,),
        (1,),
    ]
