import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_final_plan
from textgate.llm import decontamination
from textgate.llm.decontamination import (
    NormalizedTexts,
    PassageIndex,
    MatchTolerance,
    build_case_folding_table,
    build_index_shard,
    group_matches_by_text,
    with_benchmark_matches,
)
from textgate.sources.tables import create_local_df

BENCHMARK_ITEMS = [prose(seed, 30) for seed in range(500, 506)]


def normalized(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def fewest_edits(passages, text):
    """Return each passage's minimum edit distance to any substring of ``text``, using the full DP matrix."""
    characters = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(text) + 1), int)
    for passage_chars in zip(*passages):
        substitution_costs = costs[:, :-1] + (
            characters != np.array(passage_chars)[:, None]
        )
        costs = np.minimum(
            costs + 1, np.column_stack([costs[:, 0] + 1, substitution_costs])
        )
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return costs.min(axis=1)


def reference_matches(text, items, tolerance):
    for item_id, item in enumerate(map(normalized, items)):
        starts = range(max(len(item) - tolerance.passage_chars, 0) + 1)
        passages = [item[start : start + tolerance.passage_chars] for start in starts]
        if len(item) < tolerance.exact_below:
            match_distances = (
                [0] if item and f" {item} " in f" {normalized(text)} " else []
            )
        else:
            distances = fewest_edits(passages, normalized(text))
            match_distances = distances[
                distances <= tolerance.edits(len(passages[0]))
            ].tolist()
        if match_distances:
            yield {
                "item_id": item_id,
                "passages": len(match_distances),
                "item_passages": len(passages),
                "edits": min(match_distances),
            }


def search_passages(texts, items, tolerance=MatchTolerance()):
    items, texts = (
        NormalizedTexts(pa.array(strings), tolerance, build_case_folding_table())
        for strings in (items, texts)
    )
    shard = build_index_shard(
        pa.chunked_array([range(len(items.starts))]), items, tolerance
    )
    return group_matches_by_text(
        [PassageIndex(shard, tolerance).search(texts)], len(texts.starts)
    ).to_pylist()


def corrupt_text(rng, text, rate):
    """Apply random character deletions, substitutions and insertions to ``text``."""
    return "".join(
        rng.choice(["", "z", f"{char}q"]) if rng.random() < rate else char
        for char in text
    )


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def collect_matched_items(result_df):
    return sorted(
        (row.text or "", [match.item_id for match in row.matches])
        for row in result_df.collect()
    )


@pytest.mark.parametrize("hits_at_once", [50, 1 << 19])
@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(40, 20, 12, 3), MatchTolerance(100, 18, 30, 4)],
)
def test_qgram_filter_and_banded_edit_distance_match_brute_force(
    monkeypatch, tolerance, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(3)
    items = [
        *BENCHMARK_ITEMS[:2],
        BENCHMARK_ITEMS[2][:45],
        "too short",
        "",
        "ab" * 40,
        "Ωμέγα 漢字 " * 5,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 300,
        BENCHMARK_ITEMS[0][:35],
        BENCHMARK_ITEMS[0][35:70],
    ]
    for seed in range(40):
        injected_text = corrupt_text(
            rng,
            rng.choice(items)[rng.choice([0, 0, 50]) :],
            rng.choice([0, 0.05, 0.12, 0.2, 0.25]),
        )
        texts.append(
            prose(seed, rng.choice([0, 8]))
            + injected_text
            + prose(seed + 50, rng.choice([0, 8]))
        )
    expected = [list(reference_matches(text, items, tolerance)) for text in texts]
    assert search_passages(texts, items, tolerance) == expected
    assert sum(match["edits"] > 1 for matches in expected for match in matches) >= 5


@pytest.mark.parametrize("shard_bytes", [400, 1 << 20])
def test_handles_edge_case_rows_at_any_shard_size(spark, shard_bytes):
    item_ids_by_text = {
        f"{prose(1, 100_000)} {BENCHMARK_ITEMS[4]}": [4],
        BENCHMARK_ITEMS[1].upper().replace(" ", " \n* "): [1],
        f"{BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[0][20:110]}": [0, 3],
    }
    texts = [*EDGE_CASE_TEXTS, prose(2, 500), *item_ids_by_text, *item_ids_by_text]
    docs = documents(spark, texts, ids=[None] * len(texts))
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("matches", "document", "found")}
    )
    benchmark_df = benchmark(
        spark,
        [*enumerate(BENCHMARK_ITEMS), (4, BENCHMARK_ITEMS[4]), (8, None), (9, "")],
    )
    result_df = with_benchmark_matches(docs, benchmark_df, shard_bytes=shard_bytes)
    assert collect_matched_items(result_df) == sorted(
        (text or "", item_ids_by_text.get(text, [])) for text in texts
    )
    assert result_df.columns == docs.columns


def test_empty_tables_and_null_item_ids(spark):
    docs = documents(spark, [BENCHMARK_ITEMS[0]])
    assert collect_matched_items(
        with_benchmark_matches(docs, benchmark(spark, []))
    ) == [(BENCHMARK_ITEMS[0], [])]
    assert collect_matched_items(
        with_benchmark_matches(docs, benchmark(spark, [(None, BENCHMARK_ITEMS[0])]))
    ) == [(BENCHMARK_ITEMS[0], [None])]
    assert (
        with_benchmark_matches(
            documents(spark, []), benchmark(spark, [(0, BENCHMARK_ITEMS[0])])
        ).count()
        == 0
    )


@pytest.mark.parametrize("edits", [0, 3, 6])
def test_finds_passage_at_any_offset_up_to_max_edit_distance(edits):
    rng = random.Random(edits)
    item = normalized(prose(7, 60).replace(" ", "")).replace(" ", "")
    texts = []
    for start in range(len(item) - 63):
        passage = list(item[start : start + 64])
        for position in rng.sample(range(64), edits):
            passage[position] = rng.choice(["", "0", f"{passage[position]}0"])
        texts.append("".join(passage))
    assert all(search_passages(texts, [item])) and len(texts) > 150


def test_short_items_match_as_whole_words():
    items = [
        "What is the capital of Burundi?",
        "布隆迪的首都是哪里？",
        "Yes",
        "yes!",
        "?!",
    ]
    texts = [
        "what is the CAPITAL of burundi",
        "问：布隆迪的首都是哪里？",
        "Oh, yes.",
        "eyes yesterday",
        "?!",
    ]
    assert [
        [match["item_id"] for match in matches]
        for matches in search_passages(texts, items)
    ] == [[0], [1], [2, 3], [], []]


@pytest.mark.parametrize("shard_bytes", [400, 1 << 20])
def test_plan_has_single_scan_and_no_shuffle_at_any_shard_size(spark, shard_bytes):
    docs = spark.range(3).withColumn("text", F.lit("a"))
    benchmark_df = benchmark(spark, list(enumerate(BENCHMARK_ITEMS)))
    plan = get_final_plan(
        with_benchmark_matches(docs, benchmark_df, shard_bytes=shard_bytes).filter(
            F.size("matches") == 0
        )
    )
    assert (
        plan.count("ArrowEvalPython") == plan.count("Range") == 1
        and "Exchange" not in plan
    )


def test_rejects_tolerance_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="every q-gram"):
        MatchTolerance(edit_percent=20)
