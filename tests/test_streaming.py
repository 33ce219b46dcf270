import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import START_TIME, at_minute, request, review, rows, settings, table
from textgate.functions.timeslots import DAY
from textgate.storage.keyed_table import KeyedTable
from textgate.streaming import gates, list_edits, monitors, reviews, users
from textgate.streaming.runtime import await_all, read_arrivals

WORDS = ["spam", "scam"]


class Inbox:
    def __init__(self, spark, folder, name):
        self._spark = spark
        self._path = folder / name
        self._name = name
        self._path.mkdir()
        self.stream = read_arrivals(spark, str(self._path), name)

    def add(self, *records):
        table(self._spark, self._name, list(records)).coalesce(1).write.mode(
            "append"
        ).parquet(str(self._path))


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path, "prompt_requests")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def crash_after(monkeypatch, target, name, start_job, *, calls=1):
    """Run a job and fail it after ``calls`` calls to the patched write function, before the checkpoint is committed."""
    original_write = getattr(target, name)
    results = []

    def write_then_fail(*args, **kwargs):
        results.append(original_write(*args, **kwargs))
        if len(results) == calls:
            raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(target, name, write_then_fail)
        await_all(start_job())


def test_restart_with_new_list_screens_only_new_requests(spark, inbox, folder):
    inbox.add(request(1, "spam"), request(2, "tea"), request(2, "tea"))
    await_all(gates.start_gate(inbox.stream, "old", WORDS, folder))
    inbox.add(request(1, "spam"), request(2, "tea"), request(3, "tea", at=-1_000_000))
    await_all(gates.start_gate(inbox.stream, "new", ["tea"], folder))
    assert rows(
        gates.read_gate(spark, folder), "request_id", "list_name", "verdict", "args"
    ) == [
        (1, "old", "rejected", '{"text": "spam"}'),
        (2, "old", "accepted", '{"text": "tea"}'),
        (3, "new", "rejected", '{"text": "tea"}'),
    ]
    assert {path.name for path in Path(folder).glob("output/verdict=*")} == {
        "verdict=accepted",
        "verdict=rejected",
    }


def test_reads_new_file_with_old_modification_time(spark, tmp_path, inbox, folder):
    inbox.add(request(1))
    await_all(gates.start_gate(inbox.stream, "main", WORDS, folder))
    processed_files = set(tmp_path.glob("prompt_requests/*.parquet"))
    inbox.add(request(2))
    for path in set(tmp_path.glob("prompt_requests/*.parquet")) - processed_files:
        old_mtime = path.stat().st_mtime - (90 * DAY).total_seconds()
        os.utime(path, (old_mtime, old_mtime))
    await_all(gates.start_gate(inbox.stream, "main", WORDS, folder))
    assert rows(gates.read_gate(spark, folder), "request_id") == [(1,), (2,)]


def test_long_running_job_deduplicates_and_preserves_session_config(
    spark, inbox, folder
):
    original_conf = spark.conf.getAll
    query = gates.start_gate(
        inbox.stream, "main", WORDS, folder, horizon=DAY, every=timedelta(seconds=0.1)
    )
    try:
        for request_id in (1, 1, 2):
            inbox.add(request(request_id))
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(gates.read_gate(spark, folder), "request_id") == [(1,), (2,)]
    assert any(
        name.startswith("rocksdb")
        for name in query.recentProgress[-1].stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_late_requests_are_stored_separately_and_excluded_from_counts(
    spark, inbox, folder
):
    on_time = request(1, "spam", delay=60)
    late = request(2, "spam", delay=61)
    for batch in ([on_time, late], [late, request(3, at=59, delay=2)]):
        inbox.add(*batch)
        await_all(monitors.start_hourly_counts(inbox.stream, WORDS, folder))
    assert rows(monitors.read_hourly_counts(spark, folder)) == [
        ("t1", at_minute(0), 2, 1)
    ]
    assert rows(monitors.read_late_requests(spark, folder), "request_id", "args") == [
        (2, late["args"])
    ]


def test_late_strike_updates_third_strike_and_crash_recovery_is_idempotent(
    spark, inbox, folder, monkeypatch
):
    def start_job():
        return users.start_strikes(inbox.stream, WORDS, folder)

    inbox.add(
        *(request(request_id, "spam", at=10 * request_id) for request_id in (1, 2, 3))
    )
    crash_after(monkeypatch, KeyedTable, "upsert", start_job)
    await_all(start_job())
    assert rows(users.read_repeat_offenders(spark, folder)) == [
        (1, 3, 3, at_minute(30))
    ]
    inbox.add(request(4, "spam", at=5), request(3, "spam", at=30))
    await_all(start_job())
    assert rows(users.read_repeat_offenders(spark, folder)) == [
        (1, 4, 2, at_minute(20))
    ]


def test_late_rejection_merges_two_bursts(spark, inbox, folder):
    inbox.add(*(request(minute, "spam", at=minute) for minute in (0, 10, 30, 40)))
    await_all(users.start_bursts(inbox.stream, WORDS, folder))
    assert rows(users.read_bursts(spark, folder)) == [
        (1, at_minute(0), at_minute(10), 2),
        (1, at_minute(30), at_minute(40), 2),
    ]
    inbox.add(request(20, "spam", at=20))
    await_all(users.start_bursts(inbox.stream, WORDS, folder))
    assert rows(users.read_bursts(spark, folder)) == [
        (1, at_minute(0), at_minute(40), 5)
    ]


@pytest.mark.parametrize("writes_before_crash", [1, 2])
def test_reviews_join_exactly_once_in_any_arrival_order(
    spark, tmp_path, inbox, folder, monkeypatch, writes_before_crash
):
    labels = Inbox(spark, tmp_path, "review_labels")

    def start_job():
        return reviews.start_review_outcomes(inbox.stream, labels.stream, WORDS, folder)

    inbox.add(request(1, "spam"))
    labels.add(review(20, 2, True))
    await_all(start_job())
    assert reviews.read_review_outcomes(spark, folder).isEmpty()

    inbox.add(request(2))
    labels.add(
        review(10, 1, None, at=48 * 60),
        review(11, 1, True, at=48 * 60 + 1),
        review(12, 1, True, at=-1),
    )
    crash_after(monkeypatch, KeyedTable, "upsert", start_job, calls=writes_before_crash)
    inbox.add(request(1, "spam"))
    labels.add(review(21, 2, False))
    await_all(start_job())
    outcomes = rows(reviews.read_review_outcomes(spark, folder))
    assert outcomes == [(10, 1, "false_block"), (20, 2, "miss"), (21, 2, "true_pass")]


def test_latency_monitor_counts_very_late_timings(spark, tmp_path, folder):
    timings = Inbox(spark, tmp_path, "hook_timings")
    for i, day in enumerate([0, 9, 9, 0]):
        timings.add((i, 1, "cpu", "impl", 0, 0, START_TIME + day * DAY, 5.0))
        await_all(monitors.start_latency_monitor(timings.stream, folder))
    assert (
        dict(
            rows(monitors.read_latency_windows(spark, folder), "window_start", "calls")
        )[START_TIME]
        == 2
    )


def test_out_of_order_add_does_not_restore_removed_word(spark, tmp_path, folder):
    word_lists = table(spark, "word_lists", [("main", ["Spam", "Kept"])])
    edits = Inbox(spark, tmp_path, "list_edits")
    for edit in [
        (1, "main", "SPAM", "remove", at_minute(9)),
        (2, "main", "spam", "add", at_minute(1)),
    ]:
        edits.add(edit, (3, "new", "Tea", "add", at_minute(0)))
        await_all(list_edits.start_list_edits(word_lists, edits.stream, folder))
    assert rows(list_edits.read_current_words(spark, folder)) == [
        ("main", "kept", None),
        ("new", "tea", 3),
    ]


@pytest.mark.parametrize("options", [{}, {"horizon": DAY}])
def test_hourly_counts_include_file_arriving_days_out_of_order(
    spark, inbox, folder, options
):
    five_days = 5 * 24 * 60
    for batch in (
        [request(1, at=five_days)],
        [request(1, at=five_days)],
        [request(2), request(3, delay=61)],
    ):
        inbox.add(*batch)
        await_all(monitors.start_hourly_counts(inbox.stream, WORDS, folder, **options))
    assert rows(monitors.read_hourly_counts(spark, folder)) == [
        ("t1", START_TIME, 1, 0),
        ("t1", at_minute(five_days), 1, 0),
    ]
    assert rows(monitors.read_late_requests(spark, folder), "request_id") == [(3,)]


def test_streaming_gate_supports_flat_behaviour(spark, inbox, folder):
    inbox.add(request(1, "spam"), request(2, "SPAM"))
    await_all(
        gates.start_gate(inbox.stream, "main", WORDS, folder, behaviour="exact_flat")
    )
    verdicts = rows(
        gates.read_gate(spark, folder), "request_id", "verdict", "blocked_key"
    )
    assert verdicts == [(1, "rejected", "text"), (2, "accepted", None)]


def test_micro_batch_merges_state_only_for_affected_users(
    spark, inbox, folder, monkeypatch
):
    original_merge = users._changed_users
    state_row_counts = []

    def count_then_merge(stored, batch):
        state_row_counts.append(stored.count())
        return original_merge(stored, batch)

    monkeypatch.setattr(users, "_changed_users", count_then_merge)
    for request_ids in (range(1000), [1007]):
        inbox.add(
            *(
                request(request_id, "spam", user_id=request_id % 1000)
                for request_id in request_ids
            )
        )
        await_all(users.start_strikes(inbox.stream, WORDS, folder))
    assert state_row_counts[0] == 0 and 1 <= state_row_counts[1] < 5


def test_pending_review_is_written_only_when_buffered_or_matched(
    spark, tmp_path, inbox, folder
):
    labels = Inbox(spark, tmp_path, "review_labels")
    labels.add(*(review(request_id, request_id, True) for request_id in range(100)))
    for request_id in (0, 1):
        inbox.add(request(request_id))
        await_all(
            reviews.start_review_outcomes(inbox.stream, labels.stream, WORDS, folder)
        )
    rows_per_version = [
        spark.read.parquet(str(path)).count()
        for path in sorted(Path(folder).glob("waiting/v*"))
    ]
    assert (
        rows_per_version == [99, 1]
        and reviews.read_review_outcomes(spark, folder).count() == 2
    )


def test_rejects_rows_from_later_file_missing_payload_column(
    spark, tmp_path, inbox, folder
):
    inbox.add(request(1, args=None))
    renamed_df = table(
        spark, "prompt_requests", [request(2, "spam")]
    ).withColumnRenamed("args", "payload")
    renamed_df.write.mode("append").parquet(str(tmp_path / "prompt_requests"))
    await_all(gates.start_gate(inbox.stream, "main", WORDS, folder))
    verdicts = rows(gates.read_gate(spark, folder), "request_id", "readable", "verdict")
    assert verdicts == [(1, True, "accepted"), (2, False, "rejected")]
