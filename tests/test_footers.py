"""Tests for Parquet footer validation: a column missing from any file must raise instead of being read as nulls."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_tables_equal, mount_folder
from textgate import ConfigurationError, gate
from textgate.sources import footers
from textgate.sources.tables import SCHEMAS, read_parquet
from textgate.storage import folders
from textgate.streaming.runtime import (
    await_all,
    read_committed_output,
    read_arrivals,
    start_append_stream,
)


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_files(output_dir, *tables):
    output_dir.mkdir(exist_ok=True)
    for number, part in enumerate(tables):
        pq.write_table(part, output_dir / f"part {number:02d}é.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", SCHEMAS)
def test_validates_every_column_in_every_file(spark, awkward_data, tmp_path, name):
    full_table = stored(awkward_data, name)
    for column in full_table.column_names:
        table_dir = write_files(
            tmp_path / column,
            full_table,
            full_table.rename_columns({column: "renamed"}),
            full_table,
        )
        with pytest.raises(
            ConfigurationError, match=f"01é.parquet lacks the columns {column}$"
        ):
            read_parquet(spark, table_dir, name)


def test_detects_renamed_nested_field(spark, awkward_data, tmp_path):
    chats_df = read_parquet(
        spark, f"{awkward_data}/chat_requests.parquet", "chat_requests"
    )
    renamed_df = chats_df.withColumn(
        "args",
        chats_df.args.cast(dict(chats_df.dtypes)["args"].replace("tool:", "function:")),
    )
    for df in (chats_df, renamed_df):
        df.write.parquet(str(tmp_path), "append")
    with pytest.raises(
        ConfigurationError, match="lacks the columns args.messages.tool_calls.tool$"
    ):
        read_parquet(spark, str(tmp_path), "chat_requests")


def test_large_table_footers_are_read_on_executors(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.delattr(folders, "last_bytes")
    full_table = stored(awkward_data, "form_requests")
    parts = [full_table.rename_columns({"args": "ARGS"})] * (
        2 * footers.MAX_DRIVER_SCAN_FILES
    )
    (tmp_path / "empty.parquet").touch()
    assert read_parquet(
        spark, write_files(tmp_path, *parts), "form_requests"
    ).count() == len(parts) * len(full_table)
    with pytest.raises(ConfigurationError, match="32é.parquet lacks the columns args$"):
        read_parquet(
            spark,
            write_files(tmp_path, *parts, full_table.drop_columns("args")),
            "form_requests",
        )


def test_validates_footers_on_hadoop_only_filesystem(spark, awkward_data, tmp_path):
    full_table = stored(awkward_data, "form_requests")
    write_files(tmp_path, *[full_table] * 20, full_table.drop_columns("args"))
    with pytest.raises(ConfigurationError, match="20é.parquet lacks the columns args$"):
        read_parquet(spark, mount_folder(spark, tmp_path), "form_requests")


def test_error_names_non_parquet_file(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("made-up notes")
    with pytest.raises(
        ConfigurationError, match="notes.txt lacks the columns item_id, text"
    ):
        read_parquet(
            spark,
            write_files(tmp_path, pa.table({"item_id": [1], "text": ["a"]})),
            "benchmark",
        )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("form_requests", "args"),
        ("chat_requests", "args"),
        ("feed_updates", "phrase"),
        ("feed_updates", "added_at"),
        ("prompt_requests", "request_id"),
        ("hook_timings", "elapsed_us"),
        ("review_labels", "should_block"),
    ],
)
def test_stream_fails_on_new_file_with_missing_column(
    spark, awkward_data, tmp_path, name, column
):
    full_table = stored(awkward_data, name)
    job_dir = str(tmp_path / "job")
    stream_df = read_arrivals(spark, write_files(tmp_path / "inbox", full_table), name)
    await_all(start_append_stream(stream_df, job_dir))
    pq.write_table(
        full_table.drop_columns(column), tmp_path / "inbox" / "later.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match=f"later.parquet lacks the column {column}"
    ):
        await_all(start_append_stream(stream_df, job_dir))
    assert_tables_equal(
        read_committed_output(spark, job_dir, SCHEMAS[name]).toArrow().select([0]),
        full_table.select([0]),
    )


@pytest.mark.parametrize("through_mount_table", [False, True])
def test_stream_fails_on_renamed_nested_field(
    spark, awkward_data, tmp_path, through_mount_table
):
    full_table = stored(awkward_data, "chat_requests")
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    write_files(input_dir, full_table)
    stream_df = read_arrivals(
        spark,
        mount_folder(spark, input_dir) if through_mount_table else str(input_dir),
        "chat_requests",
    )
    await_all(start_append_stream(gate(stream_df, ["spam"]), job_dir))
    chats_df = read_parquet(
        spark, f"{awkward_data}/chat_requests.parquet", "chat_requests"
    )
    renamed_df = chats_df.withColumn(
        "args",
        chats_df.args.cast(dict(chats_df.dtypes)["args"].replace("body:", "content:")),
    )
    renamed_df.write.parquet(str(input_dir / "late 100%"))
    with pytest.raises(
        StreamingQueryException, match="lacks the column args.messages.body"
    ):
        await_all(start_append_stream(gate(stream_df, ["spam"]), job_dir))
    assert read_committed_output(spark, job_dir, "chat_id bigint").count() == len(
        full_table
    )
