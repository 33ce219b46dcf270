import pickle
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, evaluate_expression, rows
from textgate import phrase_hits, screen_join
from textgate.analysis.feeds import find_request_phrase_hits, add_covering_phrase
from textgate.functions import automata
from textgate.functions.anchors import (
    broadcast_anchor_filters,
    extract_excerpts,
    build_anchor_filter_entries,
    extract_phrase_anchors,
    build_phrase_filter_entries,
)
from textgate.functions.automata import BROADCAST_LIMIT
from textgate.operators import phrase_join
from textgate.operators.bloom import BloomFilter
from textgate.sources.tables import create_local_df, read_table

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [BROADCAST_LIMIT, 0], ids=["broadcast", "shuffled"]
)


def find_phrase_hits(spark, records, phrases, limit):
    df = create_local_df(
        spark, list(enumerate(records)), "id int, strings array<string>"
    )
    phrases_df = create_local_df(
        spark, [(phrase,) for phrase in phrases], "phrase string"
    )
    return phrase_hits(df, ["id"], F.col("strings"), phrases_df, broadcast_limit=limit)


def reference_hits(records, phrases):
    patterns = {phrase.lower() for phrase in phrases if phrase}
    texts = [
        (record_id, text.lower())
        for record_id, record in enumerate(records)
        for text in record or []
        if text
    ]
    return sorted(
        {
            (record_id, pattern)
            for record_id, text in texts
            for pattern in patterns
            if pattern in text
        }
    )


@parametrize_join_strategy
def test_finds_phrases_of_any_length_at_any_offset(spark, limit):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("aaabB İΣé🧿", k=rng.choice([0, 3, 40, 200, 6000])))
        for _ in range(90)
    ]
    phrases = ["", None]
    for text in filter(None, rng.choices(texts, k=400)):
        start = rng.randrange(len(text))
        phrases.append(
            text[start : start + rng.choice([*range(1, 30), 300, 3000])]
            + rng.choice(["", "", "x"])
        )
    records = [rng.choices([*texts, None], k=rng.randint(0, 3)) for _ in range(60)] + [
        None
    ]
    assert rows(find_phrase_hits(spark, records, phrases, limit)) == reference_hits(
        records, phrases
    )


@parametrize_join_strategy
def test_finds_phrases_between_probe_offsets(spark, limit):
    phrases = [
        "q",
        "zip",
        "stride",
        "twelve bytes",
        "a phrase of over twenty-four bytes",
    ]
    records = [
        ["." * offset + phrase]
        for phrase in phrases
        for offset in [*range(20), *range(2008, 2058)]
    ]
    assert rows(find_phrase_hits(spark, records, phrases, limit)) == reference_hits(
        records, phrases
    )


@parametrize_join_strategy
def test_phrase_does_not_match_across_strings(spark, limit):
    records = [["red", "flag"], ["red ", "flag"], ["a\x00b"], ["a", "b"]]
    assert rows(
        find_phrase_hits(
            spark, records, ["redflag", "red flag", "a\x00b", "a�b", "aÿb"], limit
        )
    ) == [(2, "a\x00b")]


@parametrize_join_strategy
def test_semi_and_anti_joins_split_input_and_preserve_duplicates(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(automata, "BROADCAST_LIMIT", limit)
    duplicate_rows = [("Red flag, red flag",)] * 2
    df = create_local_df(
        spark, [*duplicate_rows, ("red",), ("red",), (None,)], "text string"
    )
    phrases_df = create_local_df(
        spark, [("RED FLAG",), ("red flag",), ("flag",), ("",)], "phrase string"
    )
    assert rows(screen_join(df, "text", phrases_df, keep="blocked")) == duplicate_rows
    assert rows(screen_join(df, "text", phrases_df, keep="clean")) == [
        (None,),
        ("red",),
        ("red",),
    ]
    assert (
        screen_join(df, "text", phrases_df.filter("phrase = ''"), keep="clean").count()
        == 5
    )


def test_broadcast_and_shuffle_joins_agree_on_supplied_data(spark, supplied_data):
    requests_df, phrases_df = (
        read_table(spark, supplied_data, name)
        for name in ("prompt_requests", "feed_phrases")
    )
    shuffled_df = find_request_phrase_hits(
        requests_df, phrases_df, "request_id", broadcast_limit=0
    )
    assert_tables_equal(
        shuffled_df.toArrow(),
        find_request_phrase_hits(requests_df, phrases_df, "request_id").toArrow(),
    )
    assert_tables_equal(
        add_covering_phrase(phrases_df, broadcast_limit=0).toArrow(),
        add_covering_phrase(phrases_df).toArrow(),
    )


@pytest.mark.parametrize("size", [{"count": 1000}, {}])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    filtered_df = BloomFilter(spark.range(1000), F.xxhash64("id"), **size).sift(
        spark.range(100_000)
    )
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() < 2000


def test_excerpts_are_limited_to_text_around_anchor_regardless_of_longest_phrase(spark):
    phrases_df = create_local_df(
        spark, [("twelve bytes",), ("z" * 100_000,)], "phrase string"
    )
    texts = [["harmless " * 10_000], ["." * 4000 + "Twelve Bytes" + "." * 4000], None]
    filters = broadcast_anchor_filters(
        build_anchor_filter_entries(extract_phrase_anchors(phrases_df))
    )
    clean_excerpts, hit_excerpts, null_excerpts = evaluate_expression(
        spark, texts, "array<string>", lambda text: extract_excerpts(text, filters)
    )
    assert (
        clean_excerpts == null_excerpts == []
        and len(hit_excerpts) == 1
        and hit_excerpts[0]["excerpt"].strip(b".") == b"twelve bytes"
    )
    assert len(hit_excerpts[0]["excerpt"]) == 15


def test_anchor_dense_text_yields_excerpts_only_for_phrase_matches(spark, monkeypatch):
    original_cut_spans = phrase_join.cut_spans
    probed_excerpts = []

    def spy_cut_spans(probes, anchors):
        probed_excerpts.extend(rows(probes, "_excerpt"))
        return original_cut_spans(probes, anchors)

    monkeypatch.setattr(phrase_join, "cut_spans", spy_cut_spans)
    phrases = [f"order number {i} now" for i in range(100)]
    records = [[f"order number {i} later" for i in range(100)]] * 20 + [
        ["Do order number 7 NOW, please"]
    ]
    assert rows(find_phrase_hits(spark, records, phrases, 0)) == [
        (20, "order number 7 now")
    ]
    assert probed_excerpts == [(b"order number 7 now",)]


def test_driver_collects_only_packed_filter_bits(spark, monkeypatch):
    phrases_df = spark.range(25_000).select(
        F.md5(F.col("id").cast("string")).alias("phrase")
    )
    collected = []

    def spy_on(action):
        return lambda df: collected.append(action(df)) or collected[-1]

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow"):
            patch.setattr(
                type(phrases_df), name, spy_on(getattr(type(phrases_df), name))
            )
        filters = broadcast_anchor_filters(
            build_anchor_filter_entries(extract_phrase_anchors(phrases_df))
        )
    assert len(pickle.dumps(collected)) < 9 * extract_phrase_anchors(phrases_df).count()
    assert (
        phrases_df.select(extract_excerpts(F.array("phrase"), filters).alias("found"))
        .filter("size(found) = 0")
        .count()
        == 0
    )


def test_filters_are_built_in_one_pass_over_entries(spark):
    phrases_df = spark.range(500).select(
        F.md5(F.col("id").cast("string")).alias("phrase")
    )
    entries_df = build_anchor_filter_entries(extract_phrase_anchors(phrases_df))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    broadcast_anchor_filters(entries_df.mapInArrow(count_rows, entries_df.schema))
    assert rows_read.value == entries_df.count()


def test_filters_are_unaffected_by_skewed_page_sizes(spark):
    phrases_df = spark.range(500).select(
        F.md5(F.col("id").cast("string")).alias("phrase")
    )
    entries_df = build_anchor_filter_entries(
        extract_phrase_anchors(phrases_df)
    ).unionByName(build_phrase_filter_entries(phrases_df))
    duplicates_df = (
        entries_df.filter("word < 500000").crossJoin(spark.range(100)).drop("id")
    )
    uniform_filters = broadcast_anchor_filters(entries_df).value
    skewed_filters = broadcast_anchor_filters(
        entries_df.unionByName(duplicates_df)
    ).value
    assert uniform_filters.keys() == skewed_filters.keys()
    for width in uniform_filters:
        assert [part.tolist() for part in skewed_filters[width]] == [
            part.tolist() for part in uniform_filters[width]
        ]


@parametrize_join_strategy
@pytest.mark.parametrize("phrases", [[], [None, ""], ["Red", "red", "red", None]])
def test_ignores_null_empty_and_duplicate_phrases(spark, limit, phrases):
    records = [["red flag", None], None, [], [""], ["red flag"]]
    assert rows(find_phrase_hits(spark, records, phrases, limit)) == reference_hits(
        records, phrases
    )
