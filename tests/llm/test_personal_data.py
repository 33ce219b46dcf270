"""Tests for PII detection. All addresses, numbers and names are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import rows
from textgate.llm.personal_data import PII_DETECTORS, find_personal_data
from textgate.llm.spans import span_summary
from textgate.sources.tables import create_local_df

TEXT_FRAGMENTS = [
    *"a Z é😀 _ @ . . - + ( ) 0 1 25 256 007".split(),
    *[
        " ",
        " ",
        "\n",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (234) 555-0100",
        "+12345678",
    ],
]


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_discovered_spans(spark, texts, **options):
    result_rows = find_personal_data(documents(spark, texts), **options).collect()
    spans = [(span, texts[row.doc_id]) for row in result_rows for span in row.spans]
    return {
        (span.kind, text[span.start : span.end])
        for span, text in spans
        if span.kind not in PII_DETECTORS
    }


def embed_in_prose(phrases):
    return [
        f"{prose(seed, 9)} {phrase} {prose(seed + 999, 9)}"
        for seed, phrase in enumerate(phrases)
    ]


def test_builtin_detectors_match_reference_regexes(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14)))
            for _ in range(3000)
        ),
    ]
    result_rows = find_personal_data(documents(spark, texts), passes=1).collect()
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.spans if span.kind in PII_DETECTORS]
        for row in result_rows
    }
    assert spans_by_doc == dict(enumerate(map(plain_spans, texts)))
    assert {span[0] for spans in spans_by_doc.values() for span in spans} == set(
        PII_DETECTORS
    )


def test_confidence_propagates_from_seeds_one_hop_per_pass(spark):
    local_numbers = [f"555-01{number:02}" for number in range(7)]
    phrases = [f"Call me: +1 234 555 01{number:02}" for number in range(40)]
    phrases += [
        f"{context} {number}"
        for number in local_numbers
        for context in ("call me:", "tél.")
    ]
    texts = embed_in_prose([*phrases, "tél. 555-0199", "order 555-0777"])
    first_pass = {("likely_phone", number) for number in local_numbers}
    assert collect_discovered_spans(spark, texts, passes=1) == first_pass
    assert collect_discovered_spans(spark, texts) == first_pass | {
        ("likely_phone", "555-0199")
    }


def test_common_words_and_duplicate_seeds_discover_no_spans(spark):
    phrases = [f"the user{number}@example.org" for number in range(20)] + [
        "the cat and the dog"
    ] * 30
    phrases += ["mailbox one@example.org"] * 20 + ["the model2000x", "mailbox unit4711"]
    assert collect_discovered_spans(spark, embed_in_prose(phrases)) == set()


def test_custom_seeds_bootstrap_new_pii_kinds(spark):
    seed_rows = [("badge", f"EMP-00{number}") for number in range(5)]
    seeds = create_local_df(
        spark, [*seed_rows, (None, None)], "kind string, value string"
    )
    texts = embed_in_prose([f"badge EMP-00{number}" for number in range(6)])
    assert collect_discovered_spans(spark, texts, seeds=seeds) == {
        ("likely_badge", f"EMP-00{number}") for number in range(6)
    }


def test_name_seeds_without_digits_discover_unseen_names(spark):
    names = [
        "Okafor",
        "Lindqvist",
        "Müller",
        "Van Dorn",
        "De Luca",
        "Haddad",
        "Novak",
        "Tanaka",
        "Ibáñez",
        "Le Goff",
    ]
    seeds = create_local_df(
        spark, [("name", name) for name in names[:8]], "kind string, value string"
    )
    texts = embed_in_prose(
        [*(f"patient name: {name}" for name in names), "in Spring", "Dear Novak,"]
    )
    discovered = collect_discovered_spans(spark, texts, seeds=seeds)
    assert {("likely_name", name) for name in names} <= discovered
    assert all(any(name.startswith(value) for name in names) for _, value in discovered)


def reference_confidence(texts, seeds, passes=3, min_support=3, min_confidence=0.5):
    """Return confidence scores for the instances of a single PII kind, taking words that end in a digit as instances."""
    mentions_by_pattern = defaultdict(list)
    ngram_counts = Counter()
    for words in map(str.split, texts):
        for i, width in product(range(len(words)), (1, 2)):
            if len(ngram := tuple(words[i : i + width])) == width:
                ngram_counts[ngram] += 1
                for side, neighbors in enumerate(
                    [words[i - 1 : i], words[i + width : i + width + 1]]
                ):
                    mentions_by_pattern[ngram, side] += [
                        word for word in neighbors if word[-1].isdigit()
                    ]
    confidence = dict.fromkeys(seeds, 1.0)
    for _ in range(passes):
        candidate_scores = defaultdict(float)
        for (ngram, _), mentions in mentions_by_pattern.items():
            support_scores = [
                confidence[instance]
                for instance in set(mentions)
                if instance in confidence
            ]
            score = (
                len(mentions)
                / ngram_counts[ngram]
                * sum(support_scores)
                / (len(set(mentions)) + 1)
            )
            for instance in (
                mentions
                if len(support_scores) >= min_support
                and round(score, 9) >= min_confidence
                else ()
            ):
                candidate_scores[instance] = max(candidate_scores[instance], score)
        confidence = candidate_scores | confidence
    return dict(confidence)


def test_pattern_and_instance_scores_match_reference(spark):
    rng = random.Random(9)
    codes = [f"code{number:03}" for number in range(40)]
    cue_code_pairs = [
        (cue, code)
        for cue in range(30)
        for code in codes[cue : cue + 9]
        if rng.random() < 0.9
    ]
    texts = [
        f"{rng.choice('xyz')} {'c' * (cue + 1)} {code} {rng.choice('xyz')}"
        for cue, code in cue_code_pairs
    ]
    texts += [f"x {'c' * rng.randint(1, 30)} y" for _ in range(15)]
    seeds = create_local_df(
        spark, [("code", code) for code in codes[:10]], "kind string, value string"
    )
    result_rows = find_personal_data(documents(spark, texts), seeds=seeds).collect()
    confidence = {
        texts[row.doc_id][span.start : span.end]: span.confidence
        for row in result_rows
        for span in row.spans
    }
    assert (
        confidence == pytest.approx(reference_confidence(texts, codes[:10]))
        and 13 < len(confidence) < 40
    )


def test_handles_long_runs_null_ids_duplicate_rows_and_column_collisions(spark):
    long_text = f"{'a' * 400_000} {'7' * 400_000} {'1 ' * 200_000}é {'0' * 5000}1.2.3.4"
    docs = documents(
        spark, ["😀 x@y.z", "😀 x@y.z", long_text, None], ids=[1, 1, None, 2]
    )
    docs = docs.withColumns({name: F.lit(1) for name in ("row", "spans", "mentions")})
    summary_df = find_personal_data(docs).select(
        "doc_id", *span_summary(F.col("spans"), list(PII_DETECTORS))
    )
    ip_span = f"ip:{len(long_text) - 5007}:{len(long_text)}"
    assert rows(summary_df) == [
        (None, 0, 1, 0, 0, sha256(ip_span.encode()).hexdigest(), ip_span),
        *[(1, 1, 0, 0, 0, sha256(b"email:2:7").hexdigest(), "email:2:7")] * 2,
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
