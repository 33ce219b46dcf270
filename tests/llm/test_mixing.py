import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import get_final_plan, rows
from textgate.llm.mixing import (
    cyclic_weights,
    build_mixed_texts,
    plan_mix,
    count_sampled_words,
)

BLOCK_SIZE = 16
SOURCES = ["B", "a", "b", "tiny", "é", "😀", None]
WEIGHTS = cyclic_weights((3, 1, 2))


def reference_targets(sizes, budget):
    """Allocate the budget by weight, capping each source at two epochs and redistributing the excess."""
    weights = dict(zip(SOURCES, (3, 1, 2) * 3))
    capped_targets = {}
    while weights:
        words_per_weight = (
            Fraction(budget) * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        if not (
            sources_over_cap := [
                source
                for source, weight in weights.items()
                if weight * words_per_weight > 2 * sizes[source]
            ]
        ):
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]
    return capped_targets


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, rng.randint(1, 70)) for seed in range(200)),
    ]
    return texts, [*SOURCES, *rng.choices(SOURCES, [10, 8, 3, 0, 3, 3, 5], k=200)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return documents(spark, corpus[0], sources=corpus[1])


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, budget=1.5, block_words=BLOCK_SIZE)


@pytest.fixture(scope="module")
def pieces(docs, mix):
    return build_mixed_texts(docs, mix).orderBy("slot", "position").collect()


@pytest.mark.parametrize("budget", [0.25, 1.5, 3])
def test_sampled_word_counts_match_source_targets(docs, corpus, budget):
    sizes, sampled_counts = Counter(), Counter()
    for text, source in zip(*corpus):
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes, budget)
    result = count_sampled_words(
        plan_mix(docs, WEIGHTS, budget=budget, block_words=BLOCK_SIZE)
    ).collect()
    assert sorted((row.doc_id, row.size) for row in result) == list(
        enumerate(len(split_words(t)) for t in corpus[0])
    )
    for row in result:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            float(targets[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - targets[source]) <= 0.5 for source in SOURCES
    )


def test_blocks_have_equal_size_and_every_prefix_is_balanced(pieces):
    words_by_slot, source_by_slot = Counter(), {}
    for piece in pieces:
        assert (
            piece.position == words_by_slot[piece.slot]
            and source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        )
        words_by_slot[piece.slot] += piece.n_words
    last_slots = {source: slot for slot, source in source_by_slot.items()}.values()
    assert all(
        count == BLOCK_SIZE or slot in last_slots
        for slot, count in words_by_slot.items()
    )
    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for prefix_length, source in enumerate(source_by_slot.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - prefix_length * total / len(source_by_slot)) < 4
            for name, total in total_counts.items()
        )


def test_segments_reconstruct_documents_and_each_epoch_is_reshuffled(pieces, corpus):
    reconstructed_texts = defaultdict(str)
    doc_orders = defaultdict(list)
    for piece in pieces:
        assert len(split_words(piece.text)) == piece.n_words
        reconstructed_texts[piece.doc_id, piece.epoch] += piece.text
        doc_orders[piece.source, piece.epoch].append(piece.doc_id)
    truncated_ids = [
        doc_id
        for (doc_id, _), text in reconstructed_texts.items()
        if text != corpus[0][doc_id]
    ]
    assert all(
        corpus[0][doc_id].startswith(text)
        for (doc_id, _), text in reconstructed_texts.items()
    ) and len(truncated_ids) <= len(SOURCES)
    assert (
        sorted(doc_orders["B", 0]) != doc_orders["B", 0]
        and doc_orders["B", 0][:20] != doc_orders["B", 1][:20]
    )


def test_mix_is_deterministic_across_row_order_and_partitioning(docs, mix):
    repartitioned_mix = plan_mix(
        docs.orderBy(F.desc("text")).repartition(5),
        WEIGHTS,
        budget=1.5,
        block_words=BLOCK_SIZE,
    )
    columns = "slot", "position", "document.doc_id", "first_word"
    assert rows(repartitioned_mix.pieces, *columns) == rows(mix.pieces, *columns)


def test_plan_uses_only_built_in_operators_and_equi_joins(docs, mix):
    plan = get_final_plan(build_mixed_texts(docs, mix))
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_handles_duplicate_rows_null_ids_long_texts_unweighted_sources_and_column_collisions(
    spark,
):
    texts = ["a b", "a b", "c", prose(1, 60_000), "d"]
    sources = ["x", "x", "x", "x", "unweighted"]
    docs = documents(spark, texts, ids=[1, 1, 1, None, 2], sources=sources)
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("size", "row", "document", "pieces", "slot")}
    )
    mix = plan_mix(docs, lambda source: F.when(source == "x", 1), budget=5)
    expected = [(None, 60_000, 120_000), (1, 1, 2), (1, 2, 4), (1, 2, 4), (2, 1, 0)]
    assert rows(count_sampled_words(mix), "doc_id", "size", "taken") == expected
    mixed_df = build_mixed_texts(docs, mix).where("doc_id = 1")
    assert Counter(rows(mixed_df, "text", "document", "pieces")) == {
        ("a b", "mine", "mine"): 4,
        ("c", "mine", "mine"): 2,
    }


def test_empty_input_produces_empty_mix(spark):
    empty_df = documents(spark, [])
    mix = plan_mix(empty_df, WEIGHTS)
    assert (
        count_sampled_words(mix).count()
        == build_mixed_texts(empty_df, mix).count()
        == 0
    )


def test_schedule_and_sampled_counts_match_word_level_simulation(mix):
    sort_keys = [
        F.xxhash64("document", F.lit(epoch), F.lit(0)).alias(f"draw{epoch}")
        for epoch in range(2)
    ]
    doc_rows = rows(
        mix.documents.select("document.doc_id", "source", "size", *sort_keys)
    )
    blocks = {}
    for source, quota in rows(mix.sources, "source", "quota"):
        source_rows = [row for row in doc_rows if row[1] == source]
        shuffled_rows = (
            row
            for epoch in range(2)
            for row in sorted(source_rows, key=lambda row: row[3 + epoch])
        )
        blocks[source] = list(
            batched(
                [(row[0], word) for row in shuffled_rows for word in range(row[2])][
                    :quota
                ],
                BLOCK_SIZE,
            )
        )

    block_sources, expected = [source for source in SOURCES for _ in blocks[source]], []
    num_bits = (len(block_sources) - 1).bit_length()
    for slot in range(2**num_bits):
        radical_inverse = sum(
            Fraction(slot >> bit & 1, 2 << bit) for bit in range(num_bits)
        )
        if radical_inverse * 2**num_bits < len(block_sources):
            expected += blocks[block_sources[int(radical_inverse * 2**num_bits)]].pop(0)

    pieces = rows(
        mix.pieces, "slot", "position", "document.doc_id", "first_word", "n_words"
    )
    assert [
        (doc_id, word)
        for *_, doc_id, first_word, n_words in pieces
        for word in range(first_word, first_word + n_words)
    ] == expected
    assert Counter(dict(rows(count_sampled_words(mix), "doc_id", "taken"))) == Counter(
        doc_id for doc_id, _ in expected
    )
