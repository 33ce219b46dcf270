import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, request, rows, settings, table
from textgate.jobs.gates import run_gate
from textgate.operators import deletion_vectors, request_log
from textgate.operators.request_log import deduplicate_requests
from textgate.storage.outputs import publish, read_output

NUM_IDS = 20_000


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """A log spanning several files and row groups, with every ID duplicated and one hot key in a third of the rows."""
    path = str(tmp_path_factory.mktemp("log") / "requests")
    ids = (
        F.when(F.col("id") % 3 == 0, 7)
        .otherwise(F.col("id") * 7919 % NUM_IDS)
        .alias("request_id")
    )
    requests = (
        spark.range(3 * NUM_IDS, numPartitions=6)
        .select(ids)
        .withColumn("args", F.sha2(F.hex("request_id"), 256))
    )
    requests.write.option("parquet.block.size", 100_000).parquet(path)
    return spark.read.parquet(path)


def test_deduplicates_heavily_duplicated_log_in_one_scan_without_shuffling_payloads(
    spark, log
):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        (deduplicated_df,) = deduplicate_requests(log)
        plan = get_final_plan(deduplicated_df)
        assert rows(deduplicated_df) == rows(log.distinct())
    assert "Exchange hashpartitioning" not in plan
    assert len(re.findall(r"FileScan parquet \[request_id#\w+,args", plan)) == 1


def test_duplicate_detection_reads_only_ids_and_uses_skew_join_for_hot_key(
    spark, log, monkeypatch
):
    plans = []
    original_cls = request_log.DeletionVectors
    monkeypatch.setattr(
        request_log,
        "DeletionVectors",
        lambda df: plans.append(get_final_plan(df)) or original_cls(df),
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, skew_conf):
        deduplicate_requests(log)
    assert "args" not in plans[0] and "(skew=true)" in plans[0]


@pytest.mark.parametrize(
    "limit",
    [6000, 1000],
    ids=["several files to a broadcast", "several broadcasts to a file"],
)
def test_vectors_over_broadcast_limit_are_applied_in_chunks(
    spark, log, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(deletion_vectors, "BROADCAST_BYTES", limit)
    chunks = list(deduplicate_requests(log))
    assert len(chunks) > 2
    assert rows(publish(chunks, str(tmp_path))) == rows(log.distinct())


def test_each_chunk_scans_only_its_own_files(spark, log, monkeypatch):
    monkeypatch.setattr(deletion_vectors, "BROADCAST_BYTES", 6000)
    assert sum(
        chunk.rdd.getNumPartitions() for chunk in deduplicate_requests(log)
    ) == len(log.inputFiles())


def test_failure_in_later_chunk_preserves_previous_output(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="lost executor"):
        publish(
            [
                spark.range(5),
                spark.range(1).filter(F.raise_error("lost executor").isNull()),
            ],
            str(tmp_path),
        )
    assert rows(read_output(spark, str(tmp_path))) == [(0,)]


def test_handles_derived_rows_null_ids_and_column_name_collisions(spark, log, tmp_path):
    exploded_df = log.filter("request_id < 5").withColumn(
        "twice", F.explode(F.lit([1, 1]))
    )
    assert rows(next(deduplicate_requests(exploded_df))) == rows(exploded_df.distinct())
    null_ids_df = table(
        spark,
        "prompt_requests",
        [request(None), request(None, "spam"), request(1), request(1)],
    )
    colliding_df = null_ids_df.withColumns(
        {name: F.lit(0) for name in ("file", "page", "words", "address", "_metadata")}
    )
    output_df = run_gate(colliding_df, ["spam"], str(tmp_path))
    assert rows(output_df, "request_id", "verdict") == [
        (None, "accepted"),
        (None, "rejected"),
        (1, "accepted"),
    ]
