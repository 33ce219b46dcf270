"""Tests for data skew: when a hot key holds half of the rows, no single task may process all of them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START_TIME,
    get_final_plan,
    request,
    review,
    rows,
    settings,
    table,
)
from textgate import phrase_hits
from textgate.analysis.feeds import add_covering_phrase
from textgate.analysis.users import find_retries
from textgate.operators.hot_groups import with_group_total, with_running_sum
from textgate.sources.tables import create_local_df
from textgate.storage.keyed_table import KeyedTable
from textgate.streaming import reviews
from textgate.streaming.runtime import (
    await_all,
    deduplicate_stream,
    read_arrivals,
    start_append_stream,
)

HOT_PHRASE = "the one phrase that everybody sends"
NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def scaled_down(spark):
    """Lower Spark's size thresholds so that small test tables are planned like large ones."""
    thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, thresholds):
        yield


def count_skew_joins(df):
    return get_final_plan(df).count("(skew=true)")


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


def make_input_stream(spark, base_dir, name, records):
    table(spark, name, records).write.parquet(str(base_dir / name))
    return read_arrivals(spark, str(base_dir / name), name)


def test_hot_phrase_triggers_skew_handling_in_both_joins(spark):
    texts = [(i, HOT_PHRASE if i % 2 else f"rare {i:030d}") for i in range(NUM_ROWS)]
    phrases = [
        (HOT_PHRASE,),
        *((f"the one phrase that everybody {i:05d}",) for i in range(500)),
    ]
    df = create_local_df(spark, texts, "id int, text string")
    phrases_df = create_local_df(spark, phrases, "phrase string")
    hits_df = phrase_hits(df, ["id"], F.array("text"), phrases_df, broadcast_limit=0)
    assert count_skew_joins(hits_df) == 2
    assert hits_df.count() == NUM_ROWS // 2


def test_heavily_duplicated_phrase_triggers_skew_join(spark):
    phrases = [
        (i, "feed", HOT_PHRASE if i % 2 else f"<{i}>", START_TIME)
        for i in range(NUM_ROWS)
    ]
    covered_df = add_covering_phrase(table(spark, "feed_phrases", phrases))
    assert count_skew_joins(covered_df) == 1
    assert covered_df.filter("covered_by = 1").count() == NUM_ROWS // 2


def test_request_with_many_reviews_triggers_skew_join(spark, tmp_path, monkeypatch):
    requests_df = make_input_stream(
        spark, tmp_path, "prompt_requests", [request(i) for i in range(100)]
    )
    labels_df = make_input_stream(
        spark, tmp_path, "review_labels", [review(i, 0, True) for i in range(NUM_ROWS)]
    )
    original_upsert = KeyedTable.upsert
    skew_join_counts = []

    def inspect_then_upsert(keyed_table, df, label):
        skew_join_counts.append(count_skew_joins(df))
        original_upsert(keyed_table, df, label)

    monkeypatch.setattr(KeyedTable, "upsert", inspect_then_upsert)
    await_all(
        reviews.start_review_outcomes(
            requests_df, labels_df, ["spam", "scam"], str(tmp_path / "job")
        )
    )
    assert skew_join_counts == [1, 1]
    assert (
        reviews.read_review_outcomes(spark, str(tmp_path / "job")).count() == NUM_ROWS
    )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    duplicates_df = make_input_stream(
        spark, tmp_path, "prompt_requests", [request(1)] * NUM_ROWS
    )
    query = start_append_stream(
        deduplicate_stream(duplicates_df), str(tmp_path / "job")
    )
    await_all(query)
    (progress,) = query.recentProgress
    assert progress.numInputRows == NUM_ROWS
    assert (
        progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < NUM_ROWS // 100
    )


def test_group_totals_are_shuffled_by_key_and_salt(spark):
    df = spark.range(NUM_ROWS).withColumn(
        "key", F.when(F.col("id") % 2 == 1, -1).otherwise(F.col("id"))
    )
    totals_df = with_group_total(df, "key", F.sum, F.lit(1), split_by="id", name="size")
    assert rows(totals_df.groupBy("size").count()) == [
        (1, NUM_ROWS // 2),
        (NUM_ROWS // 2, NUM_ROWS // 2),
    ]
    assert max_partition_size(totals_df) < NUM_ROWS // 8


def test_running_sums_are_shuffled_by_key_and_slot(spark):
    df = spark.range(NUM_ROWS).withColumns(
        {"key": F.sign("id"), "at": F.floor(F.col("id") / 2), "one": F.lit(1)}
    )
    sums_df = with_running_sum(
        df.filter("id > 1"),
        "key",
        "at",
        "one",
        slot=F.floor(F.col("at") / 7),
        name="so_far",
    )
    assert sums_df.filter("so_far != 2 * at").isEmpty()
    assert max_partition_size(sums_df) < NUM_ROWS // 8


def test_burst_from_one_user_and_prompt_is_spread_across_partitions(spark):
    burst = [request(i, "spam", at=i / NUM_ROWS) for i in range(NUM_ROWS)]
    retries_df = find_retries(
        table(spark, "prompt_requests", [*burst, request(-1, at=1)]), ["spam", "scam"]
    )
    assert retries_df.filter("retry_id = -1").count() == NUM_ROWS
    assert max_partition_size(retries_df) < NUM_ROWS // 4
