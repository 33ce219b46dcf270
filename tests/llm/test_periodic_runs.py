import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import get_final_plan, rows
from textgate.llm import periodic_runs
from textgate.llm.blocks import scramble, window_hashes
from textgate.llm.periodic_runs import find_runs, synchronizing_set, with_periodic_runs
from textgate.llm.queries import summarize_periodic_runs


def reference_runs(words, min_exponent=4, min_length=6):
    """Return ``(start, length, period)`` for every run, using a brute-force search over all periods."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods_by_span = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        breaks = np.flatnonzero(
            np.r_[True, symbols[:-period] != symbols[period:], True]
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, min_exponent * period)):
            periods_by_span.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(words):
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        len(runs),
        *longest_stats,
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(collapsed_text.encode()).hexdigest(),
    )


def make_nested_repeats(rng, depth=3):
    """Generate a symbol sequence with nested runs, overlapping runs and runs that end mid-period."""
    if depth == 0:
        return rng.choices(
            range(rng.choice([2, 3, 50])), k=rng.choice([1, 1, 2, 3, 7, 20])
        )
    root = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in make_nested_repeats(rng, rng.randrange(depth))
    ]
    return (root * 9)[
        : int(len(root) * rng.choice([1, 2.9, 3, 3, 3.5, 4, 4.2, 8]))
    ] + make_nested_repeats(rng, 0)[:2]


def pad_with_sentinels(symbols):
    return np.array([-1, *symbols, -2])


@pytest.mark.parametrize("hash_bits", [64, 5])
def test_runs_match_brute_force_despite_hash_collisions(monkeypatch, hash_bits):
    shift = np.uint64(64 - hash_bits)
    monkeypatch.setattr(
        periodic_runs, "scramble", lambda values: scramble(values) >> shift << shift
    )
    rng, fibonacci = random.Random(5), [0]
    while len(fibonacci) < 2000:
        fibonacci = [new for old in fibonacci for new in ([0, 1], [0])[old]]
    cases = [
        [],
        fibonacci,
        *(make_nested_repeats(rng) + make_nested_repeats(rng) for _ in range(600)),
    ]
    cases += [([0] * length + [1]) * 3 for length in range(200)] + [
        list(range(period)) * 3 for period in range(200)
    ]
    for symbols in cases:
        starts, ends, periods = find_runs(pad_with_sentinels(symbols)).tolist()
        actual = [
            (start - 1, end - start, period)
            for start, end, period in zip(starts, ends, periods)
        ]
        assert actual == reference_runs(symbols, 3, 0)


def test_synchronizing_set_is_sparse_consistent_and_skips_only_periodic_regions():
    segment = np.random.default_rng(1).integers(0, 50, 2000).tolist()
    scale = 16
    symbols = pad_with_sentinels(segment + [7, 8] * 500 + segment)
    hashes, _ = window_hashes(
        scramble(symbols.astype(np.uint64)), np.zeros(len(symbols)), scale
    )
    positions = synchronizing_set(hashes, scale, find_runs(symbols)) - 1
    first, second = (
        positions[(positions >= offset) & (positions <= offset + 2000 - 2 * scale)]
        - offset
        for offset in (0, 3000)
    )
    assert first.tolist() == second.tolist()
    assert np.diff(first).max() <= scale and len(first) < 3 * 2000 / scale
    assert not ((positions >= 2000) & (positions <= 3000 - 2 * scale)).any()


def test_summaries_match_brute_force_and_runs_do_not_cross_documents(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a a a"] * 9,
        "a A a A a A a A",
        prose(1, 300),
        "x " * 6,
        "x " * 5,
    ]
    for _ in range(300):
        texts.append(
            "".join(
                f"é{symbol}{rng.choice([' ', ' ', '\n\t'])}"
                for symbol in make_nested_repeats(rng)
            )
        )
    expected = [
        (doc_id, *reference_summary(split_words(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(summarize_periodic_runs(documents(spark, texts))) == expected


def test_collapsing_preserves_whitespace_and_input_columns(spark):
    texts = [
        " buy\tnow buy now\nbuy now buy\n\nthanks ",
        " buy\tnow buy now\nbuy now buy\n\nthanks ",
        None,
        "",
    ]
    docs = documents(spark, texts, ids=[None, None, 1, 2]).withColumns(
        {"found": F.lit(1), "runs": F.lit(2)}
    )
    result_df = with_periodic_runs(docs, min_exponent=3.5)
    assert result_df.columns == [*docs.columns, "collapsed"]
    assert rows(result_df, "doc_id", "found", "collapsed", "runs.length") == [
        *[(None, 1, " buy\tnow\n\nthanks ", [7])] * 2,
        (1, 1, None, []),
        (2, 1, "", []),
    ]


def test_finds_run_spanning_tens_of_megabytes(spark):
    root = " ".join(f"w{number}" for number in range(700_000)) + " "
    docs = spark.range(1, numPartitions=1).select(
        F.concat(F.lit("start "), F.repeat(F.lit(root), 4)).alias("text")
    )
    result_df = with_periodic_runs(docs).select("runs", F.length("collapsed"))
    assert rows(result_df) == [
        ([{"start": 1, "length": 2_800_000, "period": 700_000}], len(root) + 6)
    ]


def test_empty_input_query_plan_and_invalid_min_exponent(spark):
    assert summarize_periodic_runs(documents(spark, [])).count() == 0
    plan = get_final_plan(
        with_periodic_runs(spark.range(3).withColumn("text", F.lit("a"))).filter(
            F.size("runs") == 0
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    with pytest.raises(ValueError, match="min_exponent"):
        with_periodic_runs(documents(spark, []), min_exponent=2)
