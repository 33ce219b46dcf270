"""Test queries on small synthetic datasets against hand-computed results, focusing on edge cases."""

import json
import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.awkward_data import write_tables
from tests.support import START_TIME, at_minute, request, review, rows
from textgate.plans.catalog import discover_queries

QUERIES = discover_queries()
MINUTES_PER_DAY = 24 * 60
MICROSECOND = timedelta(microseconds=1)
FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)

SUITES = [
    {
        "deny_word_lists": [
            {"name": "a", "words": ["Spam", " x", "SPAM"]},
            {"name": "a", "words": []},
        ],
        "sample_texts": [
            {"name": "s", "text": "İ😀 ", "should_block": True},
            {"name": "s", "text": "", "should_block": 1},
        ],
    },
    {"deny_word_lists": [], "sample_texts": []},
    {
        "deny_word_lists": [{"name": "bad", "words": [404]}],
        "sample_texts": [{"name": "s", "text": "t"}],
    },
]
SUITE_FILES = [
    (suite_id, "made-up.json", json.dumps(suite))
    for suite_id, suite in enumerate(SUITES, start=1)
]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, *requests, main=("Spam", "scam", None, ""), **tables):
        inputs = {
            "prompt_requests": [*requests, *requests[:1]],
            "word_lists": [("main", list(main))],
        } | tables
        return rows(
            QUERIES[name](spark, write_tables(tmp_path, defaultdict(list, inputs)))
        )

    return run_query


def sent(request_id, payload, **columns):
    return request(request_id, args=json.dumps(payload), **columns)


def policy(policy_id, name, words, *, mode="enforce", priority=1, tenants=None):
    return policy_id, name, mode, priority, tenants and [(None, [], tenants)], (words,)


def timing(impl, elapsed, *, cpu="c", suite_id=1, list_pos=0, sample_pos=0):
    return 0, suite_id, cpu, impl, list_pos, sample_pos, START_TIME, elapsed


def test_load_word_lists(answer):
    expected = [
        (1, 0, "a", 0, "Spam", "spam"),
        (1, 0, "a", 1, " x", " x"),
        (1, 1, "a", None, None, None),
    ]
    assert answer("load_word_lists", suite_files=SUITE_FILES) == expected


def test_load_samples(answer):
    expected = [
        (1, 0, "s", True, "benchmark_test", *["İ😀 "] * 3),
        (1, 1, "s", False, "benchmark_test", "", "", ""),
    ]
    assert answer("load_samples", suite_files=SUITE_FILES) == expected


def test_workload_profile(answer):
    assert answer("workload_profile", suite_files=SUITE_FILES) == [
        (1, 2, 2, 3, 0, 3, 1),
        (2, 0, 0, 0, *[None] * 3),
    ]


def test_evaluate_labels(answer):
    log = [
        request(1, "SPAM"),
        sent(2, {"a": ["spam"]}),
        request(3, args=None),
        request(4, args="{"),
        request(5),
    ]
    reviews = [
        review(1, 1, False),
        review(2, 1, True),
        review(3, 2, True),
        review(0, 2, None, at=1),
    ]
    reviews += [review(4, 3, True), review(5, 4, True)]
    assert answer(
        "evaluate_labels",
        *log,
        review_labels=reviews,
        word_lists=[("a", ["spam"]), ("none", None)],
    ) == [
        ("a", "exact_flat", 0, 1, 2, 0),
        ("a", "lower_deep", 1, 1, 1, 0),
        ("a", "lower_flat", 1, 0, 1, 1),
        *(
            ("none", behaviour, 0, 0, 2, 1)
            for behaviour in ("exact_flat", "lower_deep", "lower_flat")
        ),
    ]


def test_behaviour_migration(answer):
    log = [
        request(1, "spam"),
        sent(2, {"a": {"scam": 1}}),
        sent(3, ["scam"]),
        request(4, "scam"),
        request(5, args="{"),
    ]
    expected = [
        (1, "p1", False, True, True),
        (2, "p1", True, False, False),
        (3, "p1", False, False, True),
    ]
    assert answer("behaviour_migration", *log) == expected


def test_suggest_words_includes_ratio_of_exactly_five(answer):
    texts = [
        "Sly7 the wily",
        "sly the wily",
        "sly sly wily",
        "sly",
        "the",
        "a",
        "b",
        "",
        "sly spam",
    ]
    reviews = [review(i, i, i < 4) for i in range(9)]
    log = [request(i, text) for i, text in enumerate(texts)]
    assert answer("suggest_words", *log, review_labels=reviews) == [
        ("sly", 4, 0, pytest.approx(math.log(5)))
    ]


def test_screen_conversations(answer):
    turns = [
        (1, 5, "u", "THORRE"),
        (1, 5, "u", "THORRE"),
        (1, None, "u", "éEAU"),
        (1, 0, "Thorre", None),
    ]
    turns += [(2, 0, "u", "keit"), (2, 1, "u", "ver eeau"), (3, None, "u", "mentelles")]
    expected = [(1, 4, 3, True, 5), (2, 2, 0, False, None), (3, 1, 1, True, None)]
    assert answer("screen_conversations", conversations=turns) == expected


def test_hit_paths(answer):
    log = [
        sent(1, {"A/~": [0, "spam scam spam"], "spam": "ok", "": "SPAM"}),
        sent(2, "scam"),
    ]
    expected = [
        (1, "/", "spam", 1),
        (1, "/A~1~0/1", "scam", 2),
        (1, "/A~1~0/1", "spam", 2),
        (2, "", "scam", 0),
    ]
    assert answer("hit_paths", *log) == expected


def test_embedded_word_hits(answer):
    log = [
        request(1, "Scampi scampi spam spam7"),
        request(2, "scampi spamscam", tenant_id=None),
    ]
    expected = [
        ("scam", "scampi", 2, 1),
        ("scam", "spamscam", 1, 0),
        ("spam", "spamscam", 1, 0),
    ]
    assert answer("embedded_word_hits", *log) == expected


def test_blind_spot_audit(answer):
    payloads = [
        {"a": {"xSPAM": 1}},
        ["s-c am", "sp", 7, {"k": "am"}],
        ["s", "pa", "m"],
        {"spam": "scam"},
    ]
    log = [sent(i, payload) for i, payload in enumerate(payloads, start=1)]
    assert answer("blind_spot_audit", *log) == [(1, "key"), (2, "spaced"), (2, "split")]


def test_respelt_words(answer):
    log = [
        request(1, "FR4UD frauld frad farud sp4m"),
        request(2, "fr4ud fráud", user_id=None),
    ]
    log.append(request(3, "frad spam"))
    assert answer("respelt_words", *log, main=["Fraud", "spam"]) == [
        ("fraud", "fr4ud", 0, 2, 1),
        ("fraud", "frad", 1, 1, 1),
        ("fraud", "frauld", 1, 1, 1),
        ("fraud", "fráud", 1, 1, 0),
    ]


def test_check_word_lists(answer):
    lists = [("a", ["x", "X", " ", "", None]), ("b", []), ("c", None)]
    expected = [
        ("a", 5, 1, 1, 1, 2, False),
        ("b", 0, 0, 0, 0, 0, True),
        ("c", 0, 0, 0, 0, 0, False),
    ]
    assert answer("check_word_lists", word_lists=lists) == expected


EDITS = [
    (2, "main", "SPAM", "remove", at_minute(10)),
    (1, "main", "spam", "add", at_minute(10)),
    (3, "main", "spam", "remove", at_minute(15)),
    (4, "main", "spam", "add", at_minute(20)),
    (5, "main", "spam", "add", at_minute(25)),
    (6, "main", "scam", "Remove", at_minute(0)),
    (7, "new", "tea", "add", at_minute(0)),
]


def test_list_history_breaks_timestamp_ties_by_highest_edit_id(answer):
    assert answer("list_history", list_edits=EDITS * 2) == [
        ("main", "scam", 1, None, None),
        ("main", "spam", 1, None, at_minute(10)),
        ("main", "spam", 2, at_minute(20), None),
        ("new", "tea", 1, at_minute(0), None),
    ]


def test_screen_as_of_applies_edit_from_its_timestamp_inclusive(answer):
    timestamps = [
        at_minute(10) - MICROSECOND,
        at_minute(10),
        at_minute(20) - MICROSECOND,
        at_minute(20),
    ]
    log = [request(i, "spam tea", received_at=ts) for i, ts in enumerate(timestamps)]
    verdicts = answer(
        "screen_as_of",
        *log,
        request(4, args="{"),
        request(5, args=None),
        list_edits=EDITS,
    )
    assert verdicts == list(
        enumerate(
            ["rejected", "accepted", "accepted", "rejected", "rejected", "accepted"]
        )
    )


def test_list_change_impact(answer):
    lists = [("main", ["old", "both"]), ("candidate", ["BOTH", "new", "unused"])]
    log = [
        request(1, "old"),
        request(2, "old new"),
        request(3, "new both"),
        request(4, "new", tenant_id=None),
    ]
    expected = [
        ("new", "added", 3, 1, 0),
        ("old", "dropped", 2, 1, 1),
        ("unused", "added", 0, 0, 0),
    ]
    assert answer("list_change_impact", *log, word_lists=lists) == expected


def test_list_overlap(answer):
    lists = [("a", ["x", "y"]), ("B", ["X", "x", "z"]), ("c", None)]
    log = [request(1, "y z"), request(2, "x"), request(3, "y")]
    expected = [("B", "a", 1, 2, 3, 2), ("B", "c", 0, 2, 0, 0), ("a", "c", 0, 3, 0, 0)]
    assert answer("list_overlap", *log, word_lists=lists) == expected


def test_word_scorecard(answer):
    log = [request(1, "x x"), request(2, "x y", at=1), request(3, "x", at=2)]
    scores = answer(
        "word_scorecard",
        *log,
        main="xyz",
        review_labels=[review(1, 1, True), review(2, 2, None)],
    )
    assert scores == [
        ("x", 3, 2, at_minute(2), 2, 0.5),
        ("y", 1, 0, at_minute(1), 1, 0.0),
        ("z", 0, 0, None, 0, None),
    ]


def test_word_cooccurrence(answer):
    log = [request(1, "ab"), request(2, "a"), sent(3, ["a", "c"]), request(4, "c")]
    assert answer("word_cooccurrence", *log, main=["ab", "A", "c"]) == [
        ("a", "ab", 1, 1 / 3),
        ("a", "c", 1, 0.25),
    ]


def test_check_policies(answer):
    policies = [
        policy(1, "sound", ["x"], tenants=["t1", None]),
        policy(2, "twin", [], mode="Enforce", priority=None),
        policy(3, "twin", ["", None], mode="disabled", tenants=["T1", "t9"]),
        policy(4, "routed", None),
    ]
    routes = [("/seen", ["sound"]), ("/gone", ["routed"])]
    assert answer(
        "check_policies",
        request(1, route_path="/seen"),
        gate_policies=policies,
        gate_routes=routes,
    ) == [
        *(
            (2, problem)
            for problem in ("no_priority", "no_words", "repeated_name", "unknown_mode")
        ),
        *((3, problem) for problem in ("bad_words", "repeated_name", "unseen_scope")),
        *((4, problem) for problem in ("bad_words", "unseen_route")),
    ]


POLICIES = [
    policy(1, "last", ["x", "y"], priority=None, tenants=["t1"]),
    policy(2, "first", ["x"], tenants=["t1"]),
    policy(3, "watch", ["y", "z"], mode="permissive"),
    policy(4, "off", ["x"], mode="disabled"),
    policy(5, "wordless", [""], priority=9),
]
POLICY_REQUESTS = [
    request(1, "x"),
    request(2, "y"),
    request(3, "z"),
    request(4, args="{", tenant_id=None),
]


def test_policy_effects(answer):
    expected = [
        (1, 3, 2, 1, 1),
        (2, 3, 1, 1, 0),
        (3, 4, 3, 0, 1),
        (4, 0, 0, 0, 0),
        (5, 4, 1, 1, 1),
    ]
    assert (
        answer("policy_effects", *POLICY_REQUESTS, gate_policies=POLICIES) == expected
    )


def test_unprotected_traffic(answer):
    assert answer("unprotected_traffic", *POLICY_REQUESTS, gate_policies=POLICIES) == [
        (None, None, 1, 1)
    ]


def test_policy_change_impact(answer):
    proposed = [
        policy(8, "renamed", ["x", "y", "z"], tenants=["t1"]),
        policy(7, "first", ["x"], tenants=["t1"]),
    ]
    assert answer(
        "policy_change_impact",
        *POLICY_REQUESTS,
        gate_policies=POLICIES,
        candidate_policies=proposed,
    ) == [
        (2, "t1", None, "last", "renamed", "reassigned"),
        (3, "t1", None, None, "renamed", "quarantined"),
        (4, None, None, "wordless", None, "released"),
    ]


def test_gate_mixed_policies(answer):
    names = ["incident", "worst_words", "house_rules", "any_other"]
    policies = [policy(i, name, ["Spam"]) for i, name in enumerate(names)]
    policies.append(policy(4, "brand_watch", ["Spam"], mode="permissive"))
    log = [
        request(1, "Spam"),
        request(2, "spam"),
        sent(3, {"a": ["spam"]}),
        sent(4, {"a": {"Spam": 0}}),
        request(5),
    ]
    expected = [
        (1, 1, [4]),
        (2, 2, []),
        (3, 3, []),
        (4, 1, [4]),
        (5, None, []),
        (6, 1, [4]),
    ]
    assert (
        answer(
            "gate_mixed_policies", *log, request(6, args="{"), gate_policies=policies
        )
        == expected
    )


def test_feed_contribution(answer):
    phrases = [
        ("a", "X"),
        ("a", "x"),
        ("a", "y"),
        (None, "x"),
        ("idle", "q"),
        ("empty", ""),
    ]
    feed = [(i, *entry, START_TIME) for i, entry in enumerate(phrases)]
    expected = [(None, 1, 1, 1, 0), ("a", 2, 2, 2, 1), ("idle", 1, 0, 0, 0)]
    assert (
        answer(
            "feed_contribution", request(1, "x y"), request(2, "y"), feed_phrases=feed
        )
        == expected
    )


def test_heavy_feed_phrases_includes_share_of_exactly_one_in_200(answer):
    log = [request(i, "z" if i == 0 else "y" if i < 3 else "x") for i in range(400)]
    feed = [(i, "a", phrase, START_TIME) for i, phrase in enumerate("XYZ")]
    assert answer("heavy_feed_phrases", *log, feed_phrases=feed) == [
        ("x", 397),
        ("y", 2),
    ]


def test_phrase_sharing_rings(answer):
    user_texts = [(9, "x"), (5, "x y"), (7, "y"), (None, "y z"), (3, "z"), (1, "none")]
    log = [request(i, text, user_id=user) for i, (user, text) in enumerate(user_texts)]
    feed = [(i, "a", phrase, START_TIME) for i, phrase in enumerate("xyz")]
    assert answer("phrase_sharing_rings", *log, feed_phrases=feed) == [
        (3, 3, 1),
        (5, 5, 3),
        (7, 5, 3),
        (9, 5, 3),
    ]


def test_feed_hindsight_treats_phrase_added_at_request_time_as_known(answer):
    updates = [
        (2, "a", "X", at_minute(9)),
        (3, "a", "z", at_minute(5)),
        (4, None, "Y", at_minute(5)),
    ]
    log = [request(1, "z y"), request(2, "y", at=5), request(3, "x y")]
    actual = answer(
        "feed_hindsight",
        *log,
        feed_phrases=[(1, "a", "x", START_TIME)],
        feed_updates=updates,
    )
    assert actual == [(1, "t1", START_TIME, 2, "y", at_minute(5))]


def test_payload_shape_profile(answer):
    log = [
        sent(1, {"a": "é😀", "b": [{"c": ""}], "d": [[[[1]]]]}),
        sent(2, "bare"),
        request(3, args="{"),
    ]
    log.append(request(4, args=None, prompt_id="p2"))
    assert answer("payload_shape_profile", *log) == [
        ("p1", 3, 1, 3, 6, 2, 3),
        ("p2", 1, 0, 0, 0, 0, None),
    ]


def test_unreadable_payload_causes(answer):
    payloads = [
        '{"a":1,"a":2',
        '{"a":1,"\\u0061":2}',
        '{"a":1,"A":2}',
        None,
        " ",
        "{} x",
    ]
    log = [request(i, args=args, tenant_id=None) for i, args in enumerate(payloads)]
    assert answer("unreadable_payload_causes", *log, request(9)) == [
        (None, None, 6, 4, 1, 1, 2)
    ]


def test_daily_block_rates_distinguishes_null_tenant_from_subtotal(answer):
    log = [
        request(1, "spam"),
        request(2, "spam", at=MINUTES_PER_DAY),
        request(3, received_at=at_minute(MINUTES_PER_DAY) - MICROSECOND),
    ]
    assert answer(
        "daily_block_rates", *log, request(4, args="{", tenant_id=None, user_id=None)
    ) == [
        ("all", None, None, 4, 3, 1, 0.75),
        ("day", None, FIRST, 3, 2, 1, 2 / 3),
        ("day", None, SECOND, 1, 1, 1, 1.0),
        ("tenant", None, None, 1, 1, 0, 1.0),
        ("tenant", "t1", None, 3, 2, 1, 2 / 3),
        ("tenant_day", None, FIRST, 1, 1, 0, 1.0),
        ("tenant_day", "t1", FIRST, 2, 1, 1, 0.5),
        ("tenant_day", "t1", SECOND, 1, 1, 1, 1.0),
    ]


def test_top_words_per_tenant(answer):
    log = [
        request(1, "a a a b c d e f"),
        request(2, "f"),
        request(3, "b", tenant_id=None),
    ]
    ranked = [("t1", rank, word, 1) for rank, word in enumerate("abcd", start=2)]
    assert answer("top_words_per_tenant", *log, main="gfedcba") == [
        (None, 1, "b", 1),
        ("t1", 1, "f", 2),
        *ranked,
    ]


def test_block_spikes_requires_full_day_of_history_and_over_three_times_baseline(
    answer,
):
    rejections_by_hour = {0: 39, 23: 9, 24: 7, 48: 48, 49: 6, 99: 4}
    hours = [hour for hour, count in rejections_by_hour.items() for _ in range(count)]
    log = [request(i, "spam", at=60 * hour + 59) for i, hour in enumerate(hours)]
    expected = [
        (at_minute(MINUTES_PER_DAY), 8, 7, 2.0),
        (at_minute(2 * MINUTES_PER_DAY), 48, 48, 7 / 24),
    ]
    assert answer("block_spikes", *log, request(-1, at=MINUTES_PER_DAY)) == expected


def test_repeat_offenders_excludes_rejection_exactly_24_hours_earlier(answer):
    timestamps_by_user = {
        1: [START_TIME, at_minute(1), at_minute(MINUTES_PER_DAY)],
        2: [
            START_TIME + MICROSECOND,
            at_minute(MINUTES_PER_DAY),
            at_minute(MINUTES_PER_DAY),
        ],
        None: [START_TIME] * 3,
    }
    attempts = [
        (user, ts)
        for user, timestamps in timestamps_by_user.items()
        for ts in timestamps
    ]
    log = [
        request(i, "spam", user_id=user, received_at=ts)
        for i, (user, ts) in enumerate(attempts)
    ]
    assert answer("repeat_offenders", *log, request(99, user_id=2)) == [
        (2, 4, 3, 3, at_minute(MINUTES_PER_DAY))
    ]


def test_retries_are_strictly_later_and_within_ten_minutes(answer):
    log = [
        request(1, "spam"),
        request(2),
        request(3, "spam", at=1),
        request(5, at=10),
        request(4, at=10),
    ]
    log += [
        request(6, "spam", at=20),
        request(7, received_at=at_minute(30) + MICROSECOND),
        request(8, at=21, prompt_id="p2"),
    ]
    log += [
        request(9, "spam", at=50),
        request(10, received_at=at_minute(50) + MICROSECOND),
    ]
    assert answer("retries_after_block", *log) == [
        (1, 1, 4, 600_000_000),
        (3, 1, 4, 540_000_000),
        (9, 1, 10, 1),
    ]


def test_matcher_family_comparison(answer):
    timings = [
        timing("python_a", 10.0),
        timing("python_a", 30.0),
        timing("Python_Rust", 4.0),
        timing("rust", 2.0),
    ]
    timings += [
        timing("rust", math.nan),
        timing("other", 1.0),
        timing("rust", 5.0, cpu="d"),
    ]
    timings += [timing("python", 1.0, cpu="e"), timing("rust", 0.0, cpu="e")]
    assert answer("matcher_family_comparison", hook_timings=timings) == [
        ("c", "python", 2, 12.0, 4.0, 20.0, 1.0),
        ("c", "rust", 2, 3.0, 2.0, 4.0, 4.0),
        ("d", "rust", 1, 5.0, 5.0, 5.0, None),
        ("e", "python", 1, 1.0, 1.0, 1.0, 1.0),
        ("e", "rust", 1, 0.0, 0.0, 0.0, 0.0),
    ]


def test_fastest_matcher_by_list_size(answer):
    timings = [
        timing("b", 1.0),
        timing("b", 3.0),
        timing("a", 2.0),
        timing("b", 1.0, list_pos=1),
    ]
    timings += [
        timing(impl, elapsed, sample_pos=7)
        for impl, elapsed in [("b", 9.0), ("c", 1.0), ("a", None)]
    ]
    timings += [
        timing(impl, 1.0, **overrides)
        for impl in "ab"
        for overrides in ({"suite_id": 3}, {"list_pos": 2})
    ]
    expected = [(3, "a", 1, 1), (3, "b", 2, 0), (3, "c", 1, 1)]
    assert (
        answer(
            "fastest_matcher_by_list_size",
            hook_timings=timings,
            suite_files=SUITE_FILES,
        )
        == expected
    )


def test_export_review_suites(answer):
    log = [
        sent(2, {"b": "x", "a": ["", "y"]}),
        request(10),
        request(1, at=1),
        request(3, tenant_id=None, at=MINUTES_PER_DAY),
    ]
    reviews = [review(i, i, i == 2 or None) for i in (1, 2, 3, 4, 10)]
    assert answer(
        "export_review_suites",
        *log,
        sent(4, {"a": 1}),
        request(5),
        review_labels=reviews,
    ) == [
        (None, SECOND, 0, "3", "fine", False, 2),
        ("t1", FIRST, 0, "2", "x\n\ny", True, 2),
        ("t1", FIRST, 1, "10", "fine", False, 2),
        ("t1", FIRST, 2, "1", "fine", False, 2),
    ]
