"""Tests for bucket pruning: lookups scan only the buckets for their keys, and bucketing never changes results."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    rows,
    run_sql,
    settings,
    get_reference_sql,
)
from textgate.plans import streams
from textgate.sources.tables import create_local_df
from textgate.storage import keyed_table
from textgate.storage.keyed_table import KeyedTable

SCHEMA = "key bigint, part bigint, value bigint"


@pytest.fixture
def keyed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 4000)
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key", "part"], compact_after=3, bucket_by="key"
    )


def make_keyed_rows(spark, num_rows, value):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS key", "0L AS part", f"{value}L AS value"
    )


def get_scanned_buckets(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_lookup_scans_one_bucket_per_version_regardless_of_size(spark, keyed):
    for value, num_rows in enumerate([20_000, 3000, 10]):
        keyed.upsert(make_keyed_rows(spark, num_rows, value), str(value))
    assert len(get_scanned_buckets(keyed.read())) > 20
    for key, value in [(5, 2), (2999, 1), (19_999, 0)]:
        result_df = keyed.read(near=create_local_df(spark, [(key,)], "key int"))
        assert len(get_scanned_buckets(result_df)) == 3
        assert rows(result_df.filter(F.col("key") == key)) == [(key, 0, value)]
    assert rows(keyed.read(near=create_local_df(spark, [], "key bigint"))) == []

    keyed.upsert(create_local_df(spark, [(None, 0, 7)], SCHEMA), "fourth")
    result_df = keyed.read_unmerged(
        near=create_local_df(spark, [(None,)], "key bigint")
    )
    assert len(get_scanned_buckets(result_df)) == 1 and rows(
        result_df.filter("key IS NULL")
    ) == [(None, 0, 7)]
    expected = [
        (None, 0, 7),
        *((key, 0, (key < 3000) + (key < 10)) for key in range(20_000)),
    ]
    assert (
        rows(keyed.read())
        == rows(keyed.read(near=create_local_df(spark, [(0,)], "part bigint")))
        == expected
    )


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, keyed):
    skewed_df = spark.range(6000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS part", "1L AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keyed.upsert(skewed_df, "one")
    result_df = keyed.read(near=create_local_df(spark, [(0,)], "key bigint"))
    assert len(get_scanned_buckets(result_df)) == 1 and len(result_df.inputFiles()) >= 4
    assert result_df.filter("key = 0").count() == 3000


def test_upsert_interrupted_before_bucketing_is_still_readable(
    spark, keyed, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(KeyedTable, "_rewrite")
        keyed.upsert(make_keyed_rows(spark, 3000, 1), "one")
    keyed.upsert(make_keyed_rows(spark, 3000, 9), "one")
    assert rows(
        keyed.read(near=create_local_df(spark, [(7,)], "key bigint")).filter("key = 7")
    ) == [(7, 0, 1)]


def test_bucket_by_must_be_key_column(spark, tmp_path):
    with pytest.raises(ValueError, match="bucket_by"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_by="value")


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_user_strikes,
        streams.stream_review_outcomes,
        streams.stream_feed_gate,
    ],
)
def test_streams_match_reference_sql_when_every_version_is_bucketed(
    spark, awkward_data, monkeypatch, query
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 100)
    monkeypatch.setattr(keyed_table, "MAX_BUCKETS", 4)
    assert_tables_equal(
        query(spark, awkward_data).toArrow(),
        run_sql(get_reference_sql(query), awkward_data),
    )
