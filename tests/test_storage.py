from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from textgate.sources.tables import create_local_df
from textgate.storage.keyed_table import KeyedTable
from textgate.storage.outputs import publish, read_output
from textgate.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)

SCHEMA = "key string, value bigint"


def make_failing_df(spark):
    return spark.range(1).select(
        F.lit("a").alias("key"),
        F.raise_error("lost executor").cast("bigint").alias("value"),
    )


def test_failed_publish_keeps_previous_output(spark, tmp_path):
    output_dir = str(tmp_path)
    publish(create_local_df(spark, [("a", 1)], SCHEMA), output_dir)
    with pytest.raises(Exception, match="lost executor"):
        publish(make_failing_df(spark), output_dir)
    assert rows(read_output(spark, output_dir)) == [("a", 1)]
    publish(create_local_df(spark, [("b", 2)], SCHEMA), output_dir)
    assert rows(read_output(spark, output_dir)) == [("b", 2)]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    publish(create_local_df(spark, [("a", 1)], SCHEMA), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_reading_missing_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_output(spark, str(tmp_path))


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        publish(spark.range(1), str(tmp_path), label="../elsewhere")


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_keeps_latest_row_per_key_and_is_idempotent_per_label(
    spark, tmp_path, compact_after
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    assert rows(table.read()) == []
    upserts = [
        ("one", [("a", 1), ("b", 1), (None, 1)]),
        ("two", [("a", 2), (None, 2)]),
        ("three", [("b", None), ("c", 3)]),
        ("one", [("a", 9)]),
        ("four", [("c", 4)]),
    ]
    for label, updates in upserts:
        table.upsert(create_local_df(spark, updates, SCHEMA), label)
    assert rows(table.read()) == [(None, 2), ("a", 2), ("b", None), ("c", 4)]


def test_failed_upsert_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(make_failing_df(spark), "one")
    assert not table.has_applied("one")
    table.upsert(create_local_df(spark, [("a", 1)], SCHEMA), "one")
    assert rows(table.read()) == [("a", 1)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)


def test_external_readers_resolve_current_version_from_pointer_file(spark, tmp_path):
    for value in (1, 2):
        publish(create_local_df(spark, [("a", value)], SCHEMA), str(tmp_path))
    assert rows(
        spark.read.parquet(str(tmp_path / (tmp_path / "_CURRENT").read_text()))
    ) == [("a", 2)]


def test_compaction_rewrites_only_versions_at_same_level(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=1)
    for i in range(6):
        table.upsert(create_local_df(spark, [(str(i), i), ("all", i)], SCHEMA), str(i))
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("*merged*"))
    ] == [3, 3, 5, 3]
    assert rows(table.read()) == [*((str(i), i) for i in range(6)), ("all", 5)]
