from datetime import date

import pytest

from tests.support import request, rows, table
from textgate.jobs.verdict_store import VerdictStore

MINUTES_PER_DAY = 24 * 60
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))
OLD, NEW = ["spam", "tea"], ["spam", "scam"]


@pytest.fixture
def log(spark):
    requests = [
        request(1, "tea"),
        request(1, "tea"),
        request(2, "scam", at=MINUTES_PER_DAY - 1, delay=1),
        request(3, "tea and spam", delay=2 * MINUTES_PER_DAY),
        request(4, at=MINUTES_PER_DAY, args="{"),
        request(5, "scam", at=MINUTES_PER_DAY),
    ]
    return table(spark, "prompt_requests", requests)


@pytest.fixture
def store(spark, tmp_path):
    return VerdictStore(spark, str(tmp_path))


def interrupt(*_):
    raise InterruptedError


def test_late_requests_update_totals_for_received_date(log, store):
    store.load_days(log, OLD, FIRST, FIRST)
    assert rows(store.daily_totals.read()) == [(FIRST, 1, 1, 0)]
    store.load_days(log, OLD, SECOND, THIRD)
    assert rows(store.daily_totals.read()) == [(FIRST, 3, 2, 2), (SECOND, 2, 1, 0)]


def test_repeated_overlapping_and_interrupted_loads_are_idempotent(
    log, store, monkeypatch
):
    store.load_days(log, OLD, SECOND, THIRD)
    store.load_days(log, OLD, SECOND, THIRD)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.daily_totals, "upsert", interrupt)
        store.load_days(log, OLD, FIRST, SECOND)
    store.load_days(log, OLD, FIRST, SECOND)
    assert rows(store.daily_totals.read()) == [(FIRST, 3, 2, 2), (SECOND, 2, 1, 0)]
    assert store.verdicts.read().count() == 5


def test_revision_matches_full_reload_after_interruption(
    spark, log, store, tmp_path, monkeypatch
):
    store.load(log, OLD, "all")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.verdicts, "upsert", interrupt)
        store.revise(log, NEW, "new")
    for _ in range(2):
        assert rows(
            store.revise(log, NEW, "new"),
            "request_id",
            "old_verdict",
            "new_verdict",
            "change",
        ) == [
            (1, "rejected", "accepted", "released"),
            (2, "accepted", "rejected", "quarantined"),
            (5, "accepted", "rejected", "quarantined"),
        ]
    assert store.revise(log, NEW, "under-another-name").isEmpty()

    fresh_store = VerdictStore(spark, str(tmp_path / "fresh"))
    fresh_store.load(log, NEW, "all")
    assert rows(store.verdicts.read()) == rows(fresh_store.verdicts.read())
    assert rows(store.daily_totals.read()) == rows(fresh_store.daily_totals.read())
    assert store.changes.read().count() == 3


def test_reusing_revision_name_with_different_words_raises(log, store):
    store.revise(log, NEW, "new")
    store.revise(log, ["SCAM", "spam"], "new")
    with pytest.raises(ValueError, match="other words"):
        store.revise(log, OLD, "new")
