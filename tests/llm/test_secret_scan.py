"""Tests for secret scanning. All keys and passwords are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from textgate.llm.secret_scan import (
    ALLOWED_PATTERNS,
    CHARACTER_CLASSES,
    SECRET_DETECTORS,
    window_entropies,
    with_secrets,
)

FAKE_SECRET = "q7Zr2XkP9vLm4TnB8wYc1HdF5sJg"
TEXT_FRAGMENTS = [
    *"Token PASSWORD api_key apikey ſecret = : ' \" abc abcdef x/y.z é AKIA ABCD2345 0123456789ab".split(),
    *[" ", "\n", "secret = ", "AKIAABCD2345"],
]
NON_SECRETS = [
    "123e4567-e89b-42d3-a456-556642440f0c",
    "AbstractSingletonProxyFactoryBeanWithQuickJump",
    "org/apache/spark/v4/quickly_fixed-2025/HTTPWindowJob",
    "Zwölfboxkampfjagdquervertilgungsmaschine",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    f"sha256-{FAKE_SECRET}",
    f"{FAKE_SECRET}EXAMPLE",
]


def plain_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def plain_secrets(text):
    """Return regex matches and high-entropy spans, computing each window's entropy from scratch."""
    spans = plain_spans(text)
    for name, alphabet, window, min_bits in CHARACTER_CLASSES:
        for match in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text):
            window_counts = (
                Counter(match[0][i : i + window]).values()
                for i in range(len(match[0]) - window + 1)
            )
            max_entropy = max(
                sum(count / window * math.log2(window / count) for count in counts)
                for counts in window_counts
            )
            uncovered_positions = set(range(*match.span())).difference(
                *(range(start, end) for _, start, end in spans)
            )
            if (
                max_entropy >= min_bits
                and uncovered_positions
                and not any(
                    re.search(pattern, match[0]) for pattern in ALLOWED_PATTERNS
                )
            ):
                spans.append((f"entropy_{name}", *match.span()))
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(spark, texts, **options):
    result_rows = sorted(with_secrets(documents(spark, texts), **options).collect())
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in result_rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]) | st.integers(0, 255), max_size=60),
    st.integers(1, 12),
)
def test_incremental_entropy_matches_brute_force(symbols, window):
    window_counts = [
        Counter(symbols[i : i + window]).values()
        for i in range(len(symbols) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in window_counts
    ]
    assert window_entropies(
        np.array(symbols, np.uint8), window
    ).tolist() == pytest.approx(expected, abs=1e-6)


def test_builtin_detectors_match_reference_regexes(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 16))) for _ in range(4000)
    ]
    result_rows = with_secrets(documents(spark, texts)).collect()
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.secrets if span.kind in SECRET_DETECTORS]
        for row in result_rows
    }
    assert spans_by_doc == dict(enumerate(map(plain_spans, texts)))
    assert {span[0] for spans in spans_by_doc.values() for span in spans} == set(
        SECRET_DETECTORS
    )


def test_all_spans_match_reference_scan(spark):
    rng = random.Random(7)
    fragments = [
        *TEXT_FRAGMENTS,
        *NON_SECRETS,
        FAKE_SECRET,
        FAKE_SECRET[:13],
        "9F3A7C1E5B0D",
        "Q7ZR2XKP9VL",
        *"   .",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(2000)]
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.secrets]
        for row in with_secrets(documents(spark, texts)).collect()
    }
    assert spans_by_doc == dict(enumerate(map(plain_secrets, texts)))
    assert len({span[0] for spans in spans_by_doc.values() for span in spans}) == len(
        SECRET_DETECTORS
    ) + len(CHARACTER_CLASSES)


@pytest.mark.parametrize(
    "character_class",
    CHARACTER_CLASSES,
    ids=lambda character_class: character_class.name,
)
def test_detects_random_keys_with_high_recall(spark, character_class):
    rng = random.Random(8)
    keys = ["".join(rng.choices(character_class.alphabet, k=32)) for _ in range(300)]
    detected = collect_secrets(spark, [f"é {key}." for key in keys])
    assert (
        sum(key in [value for _, value in spans] for key, spans in zip(keys, detected))
        >= 297
    )


def test_sliding_window_detects_key_inside_low_entropy_string(spark):
    padded = "z" * 500 + FAKE_SECRET + "z" * 500
    assert collect_secrets(spark, [padded]) == [[("entropy_base64", padded)]]


def test_allowlist_suppresses_entropy_matches_but_not_regex_matches(spark):
    assert not any(collect_secrets(spark, [*NON_SECRETS, prose(1, 5000)]))
    assert all(collect_secrets(spark, NON_SECRETS[-3:], allowed_patterns=()))
    assert collect_secrets(
        spark, [FAKE_SECRET, f"token={FAKE_SECRET}"], allowed_values=[FAKE_SECRET, ""]
    ) == [[], [("assign", f"token={FAKE_SECRET}")]]


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    blob = "".join(random.Random(1).choices("ghijkLMNOP56789+/qrstuvWXYZ", k=400_000))
    texts = [*EDGE_CASE_TEXTS, *[f"{prose(1, 100_000)} {'z' * 400_000} {blob}"] * 2]
    docs = documents(spark, texts, ids=[None] * len(texts)).withColumn(
        "secrets", F.lit(1)
    )
    detected = [
        [row.text[span.start : span.end] for span in row.secrets]
        for row in with_secrets(docs).collect()
    ]
    assert sorted(detected) == [[]] * len(EDGE_CASE_TEXTS) + [[blob]] * 2
    assert collect_secrets(spark, []) == []
