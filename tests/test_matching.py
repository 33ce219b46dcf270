import random
import sys

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate_expression, rows
from textgate import ListMatcher, Matcher, WordListError, phrase_hits
from textgate.functions import automata
from textgate.functions.automata import BROADCAST_LIMIT
from textgate.functions.casing import CASED_PLANE_CODE_POINTS, lower
from textgate.functions.sieve import build_regex_prefilter
from textgate.sources.tables import create_local_df

parametrize_strategy = pytest.mark.parametrize("strategy", ["native", "automaton"])

# Letters with unusual case mappings, regex metacharacters, and a few ordinary characters.
ALPHABET = "aAbiIİı̇ΣσςßẞkKK.\\[ \n\x00🧿𐐀𐐨"

# Each case is (word list, texts that should match, texts that should not match).
CASES = [
    (
        ["danger", "SECRET"],
        ["ok DANGER", "DaNgErOuS", "a secret key"],
        ["safe content", "", None],
    ),
    (["red flag"], ["RED FLAGS"], ["red\nflag", "red  flag"]),
    (["été", "straße"], ["ÉTÉ", "STRAẞE"], ["ete", "STRASSE", "été"]),
    (["οδος", "İz"], ["ΟΔΟΣ", "ΟΔΟΣ.", "İZ", "i̇z"], ["ΟΔΟΣΑ", "οδοσ", "iz"]),
    (
        ["a.c", "50%", "\\E", "it's", "(x|y)"],
        ["a.c", "50%", "\\E", "it's", "(x|y)"],
        ["abc", "500", "x"],
    ),
    ([" pad "], ["a pad b"], ["pad", " pad"]),
    ([], [], ["anything", ""]),
]


@parametrize_strategy
@pytest.mark.parametrize(("words", "blocked", "clean"), CASES)
def test_words_match_as_case_insensitive_literal_substrings(
    spark, strategy, words, blocked, clean
):
    matcher = Matcher(words, strategy=strategy)
    verdicts = evaluate_expression(
        spark, blocked + clean, "string", lambda text: matcher.any_hit(F.array(text))
    )
    assert verdicts == [True] * len(blocked) + [False] * len(clean)


@parametrize_strategy
def test_elements_match_independently_and_only_null_array_returns_null(spark, strategy):
    arrays = [["sp", "am"], [None, "spam"], ["ok", None], [], None]
    verdicts = evaluate_expression(
        spark, arrays, "array<string>", Matcher(["spam"], strategy=strategy).any_hit
    )
    assert verdicts == [False, True, False, False, None]


@pytest.mark.parametrize("case_sensitive", [False, True])
@pytest.mark.parametrize(
    ("strategy", "padding", "sieves"),
    [
        ("native", 0, 1),
        ("automaton", 0, 1),
        ("automaton", 1500, 3),
        ("automaton", 8000, 0),
        ("auto", 0, 1),
    ],
    ids=["native", "one sieve", "several sieves", "no sieve", "shards"],
)
def test_expressions_match_python_reference(
    spark, monkeypatch, strategy, padding, sieves, case_sensitive
):
    if strategy == "auto":
        monkeypatch.setattr(automata, "BROADCAST_LIMIT", 20)
    rng = random.Random(7)
    words = ["".join(rng.choices(ALPHABET, k=rng.randint(2, 3))) for _ in range(40)]
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.randint(0, 12))) for _ in range(600)
    ] + words
    arrays = [rng.choices(texts, k=rng.randint(0, 3)) for _ in range(600)]
    padding_words = [f"{i} unused" for i in range(padding)]
    matcher = Matcher(
        words + padding_words, case_sensitive=case_sensitive, strategy=strategy
    )
    assert len(build_regex_prefilter(matcher.patterns, case_sensitive) or []) == sieves

    normalize = str if case_sensitive else str.lower
    patterns = set(map(normalize, words))
    expected_words = [
        sorted({word for word in patterns for text in array if word in normalize(text)})
        for array in arrays
    ]
    expected_strings = [
        [text for text in array if any(word in normalize(text) for word in patterns)]
        for array in arrays
    ]
    expected_exact_matches = [
        [normalize(text) in patterns for text in array] for array in arrays
    ]

    def flag_exact_matches(strings):
        return matcher.each_hit(
            F.transform(strings, lambda text: F.array(text)), whole=True
        )

    assert (
        evaluate_expression(spark, arrays, "array<string>", matcher.words_in)
        == expected_words
    )
    assert evaluate_expression(spark, arrays, "array<string>", matcher.any_hit) == list(
        map(bool, expected_words)
    )
    assert (
        evaluate_expression(spark, arrays, "array<string>", matcher.strings_hit)
        == expected_strings
    )
    assert (
        evaluate_expression(spark, arrays, "array<string>", flag_exact_matches)
        == expected_exact_matches
    )


def test_long_word_requires_full_match(spark):
    matcher = Matcher(["a phrase much longer than the sieve looks at", "other"])
    texts = [
        "a phrase much longer than the sieve",
        "x" * 2_000_000 + "A PHRASE much longer than the sieve looks at",
    ]
    assert evaluate_expression(
        spark, texts, "string", lambda text: matcher.any_hit(F.array(text))
    ) == [False, True]


def test_invalid_utf8_does_not_mask_matches(spark):
    # Synthetic test data with deliberately invalid UTF-8.
    values = [b"\xff\xfeSPAM\xc3", b"sp\xffam"]
    matcher = Matcher(["spam", "scam"])
    assert evaluate_expression(
        spark,
        values,
        "binary",
        lambda raw: matcher.any_hit(F.array(raw.cast("string"))),
    ) == [True, False]


def test_first_match_is_chosen_by_position_then_list_order(spark):
    matcher = Matcher(["bc", "AbCd", "ab", "ABCD"])
    first_matches = evaluate_expression(
        spark, ["abcd", "İ🧿abc", "none", None], "string", matcher.first_in
    )
    assert first_matches == [
        {"position": 1, "rank": 2, "word": "AbCd"},
        {"position": 4, "rank": 3, "word": "ab"},
        None,
        None,
    ]


def test_occurrences_can_overlap_and_snippets_are_clipped_to_text_bounds(spark):
    (occurrences,) = evaluate_expression(
        spark,
        ["AAAxy"],
        "string",
        lambda text: Matcher(["aa"]).occurrences_in(text, context=1),
    )
    assert [(match["position"], match["snippet"]) for match in occurrences] == [
        (1, "aaa"),
        (2, "aaax"),
    ]


def test_list_matcher_returns_all_matching_lists(spark):
    matcher = ListMatcher({"b": ["spam", "scam"], "a": ["SPAM"], "empty": []})
    arrays = [["spam"], ["a scam"], ["ok"], None]
    assert evaluate_expression(spark, arrays, "array<string>", matcher.lists_in) == [
        ["a", "b"],
        ["b"],
        [],
        None,
    ]
    exact_matches = evaluate_expression(
        spark,
        arrays,
        "array<string>",
        lambda strings: matcher.lists_in(strings, whole=True),
    )
    assert exact_matches == [["a", "b"], [], [], None]


def test_sql_predicate_is_never_null(spark):
    Matcher(["spam"]).register(spark, "is_spam")
    assert rows(
        spark.sql("SELECT is_spam('SPAM!') a, is_spam('ok') b, is_spam(NULL) c")
    ) == [(True, False, False)]


@pytest.mark.parametrize("words", [["ok", ""], ["ok", None], [404], "spam", None])
def test_invalid_word_list_raises_on_construction(words):
    with pytest.raises(WordListError, match="Invalid patterns"):
        Matcher(words)


def test_word_list_over_broadcast_limit_is_sharded(spark):
    matcher = Matcher(
        [*(f"{i:0100d}" for i in range(BROADCAST_LIMIT // 100 + 1)), "b", "Spam"]
    )
    texts = ["SPAM b", f"<{7:0100d}>", "0" * 99, None]
    matched_words = evaluate_expression(
        spark, texts, "string", lambda text: matcher.words_in(F.array(text))
    )
    assert matched_words == [["b", "spam"], [f"{7:0100d}"], [], []]


def test_lower_matches_spark_for_every_character(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    contexts = [f"İ {char}Σ A{char}Σ AΣ{char} " for char in characters]
    texts = [
        "".join(contexts[start : start + 4096])
        for start in range(0, len(contexts), 4096)
    ]
    assert list(map(lower, texts)) == evaluate_expression(
        spark, texts, "string", F.lower
    )


def test_all_strategies_match_cased_letters_consistently(spark):
    letters = [
        char
        for char in map(chr, CASED_PLANE_CODE_POINTS)
        if lower(char) != char or char.lower() != char
    ]
    words = [f"<{letter}>" for letter in letters]
    texts_df = create_local_df(
        spark, list(enumerate([*words, *map(lower, words)])), "id int, text string"
    )
    expected = [(i, lower(word)) for i, word in enumerate(words * 2)]
    for strategy in ("native", "automaton"):
        matches_df = texts_df.withColumn(
            "words", Matcher(words, strategy=strategy).words_in(F.array("text"))
        )
        assert rows(matches_df.select("id", F.explode("words"))) == expected
    phrases_df = create_local_df(spark, [(word,) for word in words], "phrase string")
    for limit in (BROADCAST_LIMIT, 0):
        assert (
            rows(
                phrase_hits(
                    texts_df, ["id"], F.array("text"), phrases_df, broadcast_limit=limit
                )
            )
            == expected
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text(ALPHABET, min_size=1, max_size=8), st.data())
def test_prefilter_has_no_false_negatives(text, data):
    lowered = text.lower()
    start = data.draw(st.integers(0, len(lowered) - 1))
    pattern = lowered[start : data.draw(st.integers(start + 1, len(lowered)))]
    (prefilter,) = build_regex_prefilter([pattern], case_sensitive=False)
    assert pc.match_substring_regex(pa.array([text]), prefilter)[0].as_py()


def test_large_alphabet_exceeds_prefilter_capacity_sooner():
    rng = random.Random(1)
    latin, chinese = (
        [chr(code_point) for code_point in code_points]
        for code_points in (range(0x61, 0x7B), range(0x4E00, 0x5A00))
    )
    assert (
        len(
            build_regex_prefilter(
                {"".join(rng.choices(latin, k=3)) for _ in range(4000)},
                case_sensitive=False,
            )
        )
        == 1
    )
    assert (
        build_regex_prefilter(
            {"".join(rng.choices(chinese, k=3)) for _ in range(4000)},
            case_sensitive=False,
        )
        is None
    )


def test_prefilter_matches_every_uppercase_letter():
    uppercase_letters = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char.lower() != char
    ]
    for letter in uppercase_letters:
        (prefilter,) = build_regex_prefilter([letter.lower()], case_sensitive=False)
        assert pc.match_substring_regex(pa.array([letter]), prefilter)[0].as_py()
