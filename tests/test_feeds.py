"""Tests for the incremental phrase index, the streaming feed gate and phrase delivery validation."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    at_minute,
    request,
    review,
    rows,
    settings,
    table,
)
from tests.test_streaming import Inbox, crash_after
from textgate.analysis.feeds import find_request_phrase_hits
from textgate.functions.anchors import (
    build_anchor_filter_entries,
    extract_phrase_anchors,
    merge_filter_entries,
)
from textgate.functions.automata import BROADCAST_LIMIT
from textgate.jobs.list_upkeep import validate_phrase_deliveries
from textgate.operators import phrase_index
from textgate.operators.phrase_index import PhraseIndex
from textgate.operators.request_log import request_strings
from textgate.sources.tables import create_local_df, read_table
from textgate.storage import outputs
from textgate.storage.scratch import stored
from textgate.streaming import feeds as feed_gate
from textgate.streaming.feeds import (
    get_feed_index,
    read_feed_gate,
    read_revisions,
    reinstate_phrases,
    retire_phrases,
    start_feed_gate,
)
from textgate.streaming.runtime import await_all


def phrase(text, at=0, phrase_id=0):
    return phrase_id, "made-up", text, at_minute(at)


def test_incremental_index_matches_batch_join_with_and_without_broadcast(
    spark, supplied_data, tmp_path
):
    requests_df, phrases_df = (
        read_table(spark, supplied_data, name)
        for name in ("prompt_requests", "feed_phrases")
    )
    index = PhraseIndex(spark, str(tmp_path), compact_after=1)
    for batch_id in (0, 1, 1, 2):
        index.add(
            phrases_df.filter(f"phrase_id % 3 = {batch_id} OR phrase_id % 10 = 0"),
            f"delivery-{batch_id}",
        )
    assert len(list(tmp_path.glob("*/*merged*"))) == 3
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = (
            index.hits(requests_df, ["request_id"], request_strings())
            .drop("added_at")
            .toArrow()
        )
    for limit in (BROADCAST_LIMIT, 0):
        assert_tables_equal(
            actual,
            find_request_phrase_hits(
                requests_df, phrases_df, "request_id", broadcast_limit=limit
            ).toArrow(),
        )


@pytest.mark.parametrize(
    "writes_before_crash", [2, 4], ids=["inside the index", "after the verdicts"]
)
def test_feed_gate_applies_phrases_from_added_at_and_recovers_from_crash(
    spark, tmp_path, monkeypatch, writes_before_crash
):
    requests, deliveries = (
        Inbox(spark, tmp_path, name) for name in ("prompt_requests", "feed_updates")
    )
    job_dir = str(tmp_path / "job")
    get_feed_index(spark, job_dir).add(
        table(spark, "feed_phrases", [phrase("Scam", 5), phrase("later", 99)]), "start"
    )

    def start_query(**options):
        return start_feed_gate(requests.stream, deliveries.stream, job_dir, **options)

    deliveries.add(phrase("SPAM", 5), phrase(""), phrase(None))
    requests.add(
        request(1, "spam", at=4),
        request(2, "spam scam", at=5),
        request(3, "later", at=9),
    )
    crash_after(monkeypatch, outputs, "publish", start_query, calls=writes_before_crash)
    query = start_query(every=timedelta(seconds=0.1))
    try:
        query.processAllAvailable()
        deliveries.add(phrase("spam", 1), phrase("tea", 7))
        requests.add(
            request(1, "spam", at=4),
            request(4, "scam spam tea", at=9),
            request(5, args='"spam', at=9),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    await_all(start_query())
    assert rows(
        read_feed_gate(spark, job_dir), "request_id", "verdict", "phrase", "args"
    ) == [
        (1, "accepted", None, '{"text": "spam"}'),
        (2, "rejected", "scam", '{"text": "spam scam"}'),
        (3, "accepted", None, '{"text": "later"}'),
        (4, "rejected", "spam", '{"text": "scam spam tea"}'),
        (5, "rejected", None, '"spam'),
    ]
    assert dict(rows(get_feed_index(spark, job_dir).phrases()))["spam"] == at_minute(1)


def test_delivery_validation_adds_only_admitted_phrases_and_is_idempotent(
    spark, tmp_path
):
    requests = [
        request(1, "tea, red flag"),
        request(1, "tea, red flag"),
        request(2, "Red Flag scams"),
        request(3, "tea"),
    ]
    reviews = [review(1, 1, True), review(2, 1, None), review(3, 2, True)]
    candidates = [
        phrase(text, 0, i)
        for i, text in enumerate([None, "", "SCAMS", "tea", "RED flag", "unseen"])
    ]
    feeds = {"feed_updates": candidates, "feed_phrases": [phrase("Scam")]}
    tables = feeds | {"prompt_requests": requests, "review_labels": reviews}
    for _ in range(2):
        validated_df = validate_phrase_deliveries(
            *(table(spark, *item) for item in tables.items()), str(tmp_path)
        )
    assert rows(
        validated_df, "phrase_id", "status", "requests", "abusive", "harmless"
    ) == [
        (0, "unusable", 0, 0, 0),
        (1, "unusable", 0, 0, 0),
        (2, "covered", 1, 1, 0),
        (3, "held", 2, 0, 1),
        (4, "admitted", 2, 1, 1),
        (5, "admitted", 0, 0, 0),
    ]
    assert rows(outputs.read_output(spark, f"{tmp_path}/phrases")) == [
        phrase("Scam"),
        *candidates[4:],
    ]
    assert rows(outputs.read_output(spark, f"{tmp_path}/set_aside")) == rows(
        validated_df.filter("phrase_id < 4")
    )


def test_retiring_phrases_on_running_gate_accepts_requests_with_no_other_match(
    spark, tmp_path
):
    requests, deliveries = (
        Inbox(spark, tmp_path, name) for name in ("prompt_requests", "feed_updates")
    )
    job_dir = str(tmp_path / "job")
    columns = ("request_id", "verdict", "phrase")

    def make_phrases(*texts):
        return table(
            spark,
            "feed_phrases",
            [phrase(text, minute) for minute, text in enumerate(texts, -9)],
        )

    requests.add(
        request(1, "tea"),
        request(2, "tea and cake"),
        request(3, "spam cake tea"),
        request(4, args='"tea'),
    )
    options = {
        "phrases": make_phrases("tea", "cake", "spam"),
        "every": timedelta(seconds=0.1),
    }
    query = start_feed_gate(requests.stream, deliveries.stream, job_dir, **options)
    try:
        query.processAllAvailable()
        for retired_df in (make_phrases("TEA", "tea", "", None), make_phrases("spam")):
            revised_df = retire_phrases(retired_df, job_dir, "first")
            assert rows(revised_df, *columns) == [
                (1, "accepted", None),
                (2, "rejected", "cake"),
                (3, "rejected", "cake"),
            ]
        deliveries.add(phrase("Tea", -20))
        requests.add(request(5, "more tea"))
        query.processAllAvailable()
    finally:
        query.stop()

    # If a retirement is interrupted before it revises any verdicts, the next one completes it.
    get_feed_index(spark, job_dir).retire(make_phrases("cake"), "interrupted")
    retire_phrases(make_phrases(), job_dir, "sweep")
    assert rows(read_feed_gate(spark, job_dir), *columns, "args") == [
        (1, "accepted", None, '{"text": "tea"}'),
        (2, "accepted", None, '{"text": "tea and cake"}'),
        (3, "rejected", "spam", '{"text": "spam cake tea"}'),
        (4, "rejected", None, '"tea'),
        (5, "accepted", None, '{"text": "more tea"}'),
    ]
    unblocked_df = read_revisions(spark, job_dir).filter(
        "continue_processing AND violation IS NULL"
    )
    assert rows(unblocked_df, "request_id", "previous_phrase") == [
        (1, "tea"),
        (2, "cake"),
    ]
    assert rows(get_feed_index(spark, job_dir).phrases(), "phrase") == [("spam",)]


def test_reinstated_phrase_rejects_unblocked_requests_until_retired_again(
    spark, tmp_path
):
    requests, deliveries = (
        Inbox(spark, tmp_path, name) for name in ("prompt_requests", "feed_updates")
    )
    job_dir = str(tmp_path / "job")
    columns = ("request_id", "verdict", "phrase")

    def make_phrases(*texts):
        return table(
            spark,
            "feed_phrases",
            [phrase(text, minute) for minute, text in enumerate(texts, -9)],
        )

    requests.add(
        request(1, "tea"),
        request(2, "tea and cake"),
        request(3, "spam cake"),
        request(4, "spam"),
    )
    await_all(
        start_feed_gate(
            requests.stream,
            deliveries.stream,
            job_dir,
            phrases=make_phrases("tea", "cake", "spam"),
        )
    )
    retire_phrases(make_phrases("tea", "cake"), job_dir, "first")

    # Request 2's rejection was never attributed to "cake", and "and" was never delivered.
    for reinstated_df in (
        make_phrases("CAKE", "cake", "and", "", None),
        make_phrases("tea"),
    ):
        revised_df = reinstate_phrases(reinstated_df, job_dir, "first")
        assert rows(revised_df, "request_id", "previous_phrase", "phrase") == [
            (2, None, "cake"),
            (3, "spam", "cake"),
        ]
    assert rows(get_feed_index(spark, job_dir).phrases(), "phrase") == [
        ("cake",),
        ("spam",),
    ]
    assert rows(read_feed_gate(spark, job_dir), *columns, "args") == [
        (1, "accepted", None, '{"text": "tea"}'),
        (2, "rejected", "cake", '{"text": "tea and cake"}'),
        (3, "rejected", "cake", '{"text": "spam cake"}'),
        (4, "rejected", "spam", '{"text": "spam"}'),
    ]

    retire_phrases(make_phrases("cake"), job_dir, "second")
    assert rows(read_feed_gate(spark, job_dir), *columns) == [
        (1, "accepted", None),
        (2, "accepted", None),
        (3, "rejected", "spam"),
        (4, "rejected", "spam"),
    ]


def test_index_lookup_materializes_rows_for_hits_but_not_shared_prefixes(
    spark, tmp_path, monkeypatch
):
    index = PhraseIndex(spark, str(tmp_path))
    materialized = {}
    monkeypatch.setattr(
        phrase_index,
        "stored",
        lambda df, purpose: materialized.setdefault(purpose, stored(df, purpose)),
    )
    phrases = [f"please tell me all about {'x' * length}!" for length in range(1, 200)]
    index.add(table(spark, "feed_phrases", list(map(phrase, phrases))), "start")
    texts = [
        f"so {phrases[70]} thanks",
        *(f"please tell me all about {i} " + "." * 200 for i in range(300)),
    ]
    hits_df = index.hits(
        create_local_df(spark, list(enumerate(texts)), "id int, text string"),
        ["id"],
        F.array("text"),
    )
    assert rows(hits_df, "id", "phrase") == [(0, phrases[70])]
    assert {purpose: df.count() for purpose, df in materialized.items()} == {
        "probes": 1,
        "spans": 1,
    }

    monkeypatch.undo()
    texts = create_local_df(
        spark,
        [(i, "." * (i % 11) + text) for i, text in enumerate(phrases)],
        "id int, text string",
    )
    assert rows(index.hits(texts, ["id"], F.array("text")), "id", "phrase") == list(
        enumerate(phrases)
    )


def test_index_with_anchor_only_filter_entries_finds_all_phrases(spark, tmp_path):
    existing_df = table(spark, "feed_phrases", [phrase("red flag")]).select(
        "phrase", "added_at"
    )
    anchors_df = extract_phrase_anchors(existing_df)
    for name, df in {
        "phrases": existing_df,
        "anchors": anchors_df,
        "marks": merge_filter_entries(build_anchor_filter_entries(anchors_df)),
    }.items():
        outputs.publish(df, f"{tmp_path}/{name}", label="upsert-start")
    index = PhraseIndex(spark, str(tmp_path))
    index.add(table(spark, "feed_phrases", [phrase("spam")]), "next")
    hits_df = index.hits(
        create_local_df(spark, [(1, "spam, a red flag")], "id int, text string"),
        ["id"],
        F.array("text"),
    )
    assert rows(hits_df, "phrase") == [("red flag",), ("spam",)]


def test_verdict_join_receives_only_requests_with_phrase_hits(
    spark, tmp_path, monkeypatch
):
    requests, deliveries = (
        Inbox(spark, tmp_path, name) for name in ("prompt_requests", "feed_updates")
    )
    job_dir = str(tmp_path / "job")
    original_judged = feed_gate._judged
    joined_ids = []

    def record_join_input(requests_df, first_hits_df):
        joined_ids.extend(rows(requests_df, "request_id"))
        return original_judged(requests_df, first_hits_df)

    monkeypatch.setattr(feed_gate, "_judged", record_join_input)
    requests.add(
        request(0, "spam"), request(1, args='"spam'), *map(request, range(2, 50))
    )
    phrases_df = table(spark, "feed_phrases", [phrase("spam")])
    await_all(
        start_feed_gate(requests.stream, deliveries.stream, job_dir, phrases=phrases_df)
    )
    assert joined_ids == [(0,)]
    expected = [
        (0, "rejected", "spam"),
        (1, "rejected", None),
        *((i, "accepted", None) for i in range(2, 50)),
    ]
    assert (
        rows(read_feed_gate(spark, job_dir), "request_id", "verdict", "phrase")
        == expected
    )
