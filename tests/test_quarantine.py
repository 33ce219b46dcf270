from datetime import date

import pytest

from tests.support import request, review, rows, table
from textgate.jobs import quarantine as jobs
from textgate.jobs.quarantine import Quarantine
from textgate.storage import folders
from textgate.storage.scratch import stored

MINUTES_PER_DAY = 24 * 60
REQUEST_LOG = [
    request(1, "spam"),
    request(1, "spam"),
    request(2),
    request(3, args="{"),
    request(4),
]
REVIEWS = [
    review(11, 1, True),
    review(10, 1, False),
    review(12, 2, True, at=MINUTES_PER_DAY - 1),
    review(13, 2, True, at=MINUTES_PER_DAY),
    review(14, 3, None, at=MINUTES_PER_DAY),
    review(15, 2, False, at=MINUTES_PER_DAY + 1),
    review(16, 99, True),
]


def test_reviews_move_full_records_exactly_once_despite_crash(
    spark, tmp_path, monkeypatch
):
    quarantine = Quarantine(spark, str(tmp_path))
    reviews_df = table(spark, "review_labels", REVIEWS)
    for words in (["spam"], ["fine"]):
        quarantine.admit(table(spark, "prompt_requests", REQUEST_LOG), words, "first")

    def get_quarantined_ids():
        stored_rows = rows(quarantine.requests(), "request_id", "args", "part")
        assert [row[:2] for row in stored_rows] == [
            (row["request_id"], row["args"]) for row in REQUEST_LOG[1:]
        ]
        return [
            request_id
            for request_id, _, partition in stored_rows
            if partition == "quarantined"
        ]

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(folders, "write_note")
        quarantine.settle(reviews_df, date(2025, 3, 1))
    assert get_quarantined_ids() == [1, 3] and quarantine.moves().isEmpty()

    quarantine.settle(reviews_df, date(2025, 3, 1))
    assert get_quarantined_ids() == [1, 2, 3]
    for day in (2, 2, 1):
        quarantine.settle(reviews_df, date(2025, 3, day))
    assert get_quarantined_ids() == [1]
    expected_changes = {
        10: "released",
        11: "quarantined",
        12: "quarantined",
        14: "released",
        15: "released",
    }
    assert rows(quarantine.moves(), "review_id", "change") == list(
        expected_changes.items()
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/*-03-02/part=accepted"), "request_id"
    ) == [(2,), (3,)]


def test_settle_reads_store_once_and_materializes_only_contested_requests(
    spark, tmp_path, monkeypatch
):
    quarantine = Quarantine(spark, str(tmp_path))
    materialized_dfs = {}
    store_reads = []
    requests = [request(0, "spam"), *map(request, range(1, 50))]
    quarantine.admit(table(spark, "prompt_requests", requests), ["spam"], "all")
    original_stays = quarantine._stays
    monkeypatch.setattr(
        quarantine, "_stays", lambda: store_reads.append(1) or original_stays()
    )
    monkeypatch.setattr(
        jobs,
        "stored",
        lambda df, purpose: materialized_dfs.setdefault(purpose, stored(df, purpose)),
    )
    reviews = [review(i, i, i == 1) for i in range(50)]
    quarantine.settle(table(spark, "review_labels", reviews), date(2025, 3, 1))
    assert len(store_reads) == 1
    assert rows(materialized_dfs["contested"], "request_id") == [(0,), (1,)]
    assert rows(quarantine.moves(), "review_id", "change") == [
        (0, "released"),
        (1, "quarantined"),
    ]


def test_null_ids_duplicate_reviews_and_empty_days_cause_no_extra_moves(
    spark, tmp_path
):
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.admit(
        table(
            spark, "prompt_requests", [request(1), {**request(2), "request_id": None}]
        ),
        ["spam"],
        "all",
    )
    null_id_review = {**review(11, 2, True), "request_id": None}
    reviews_df = table(
        spark,
        "review_labels",
        [review(10, 1, True), review(10, 1, True), null_id_review],
    )
    for day in (1, 2):
        quarantine.settle(reviews_df, date(2025, 3, day))
    assert quarantine.settled_day() == date(2025, 3, 2)
    assert rows(quarantine.moves(), "review_id", "change") == [(10, "quarantined")]
    assert dict(quarantine.requests().select("request_id", "part").collect()) == {
        1: "quarantined",
        None: "accepted",
    }
