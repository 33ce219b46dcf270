"""Test reading directories of request files, using synthetic data."""

import gzip
import random
from pathlib import Path

import pytest

from tests.support import mount_folder, rows
from textgate.sources import line_source
from textgate.sources.line_source import LineSource
from textgate.sources.request_files import read_request_lines_stream, read_request_lines
from textgate.streaming.gates import read_file_gate, start_file_gate
from textgate.streaming.runtime import await_all

REQUEST_LINE = '{"prompt_id": "p",\r"args": {"deep": ["Spam"], "flat": "spam"}}'
LOCATION_COLUMNS = "file_name", "byte_offset", "raw_line", "skipped"


def write(folder, name, content, mode="wb"):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    with (folder / name).open(mode) as file:
        file.write(content.encode() if isinstance(content, str) else content)


def make_inbox_reader(tmp_path, task_bytes=100):
    path_options = {
        "folder": (tmp_path / "inbox").as_uri(),
        "ledger": (tmp_path / "ledger").as_uri(),
    }
    return LineSource(
        {"task_bytes": task_bytes, "files_per_batch": 0, **path_options}
    ).streamReader(None)


def read_offset_range(reader, start, end):
    batches = (
        batch
        for partition in reader.partitions(start, end)
        for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_reads_all_lines_recursively_and_reports_skipped_files(spark, tmp_path):
    inbox = tmp_path / "in box"
    write(inbox, "a.jsonl", f"{REQUEST_LINE}\r\n\nlast")
    write(inbox, "day=1/é +%20/a.jsonl", "nested\n")
    write(inbox, "packed.gz", gzip.compress(b"one\ntwo\n"))
    write(inbox, "cut.gz", gzip.compress(b"deliberately cut off")[:-9])
    for name in ("_late.jsonl", "day=1/.partial", ".a.jsonl.crc"):
        write(inbox, name, "odd name")
    write(inbox, "_SUCCESS", "")
    assert rows(
        read_request_lines(spark, f"{inbox}/", task_bytes=16), *LOCATION_COLUMNS
    ) == [
        ("_late.jsonl", 0, "odd name", None),
        ("a.jsonl", 0, REQUEST_LINE, None),
        ("a.jsonl", len(REQUEST_LINE) + 2, "", None),
        ("a.jsonl", len(REQUEST_LINE) + 3, "last", None),
        ("cut.gz", 0, None, "damaged"),
        ("day=1/.partial", 0, None, "unfinished"),
        ("day=1/é +%20/a.jsonl", 0, "nested", None),
        ("packed.gz", 0, "one", None),
        ("packed.gz", 4, "two", None),
    ]
    file_path = f"{mount_folder(spark, tmp_path)}/in box/a.jsonl"
    assert rows(read_request_lines(spark, file_path), "file_name") == [("a.jsonl",)] * 3


@pytest.mark.parametrize("task_bytes", [1, 2, 7, 1000])
def test_each_line_is_read_once_at_its_offset_for_any_split_size(
    tmp_path, monkeypatch, task_bytes
):
    monkeypatch.setattr(line_source, "_BATCH_BYTES", 5)
    content = bytes(random.Random(1).choices(b"aaa\xff\n", k=300))
    write(tmp_path / "inbox", "file", content)
    line_starts = [
        0,
        *(i + 1 for i, byte in enumerate(content[:-1]) if byte == ord("\n")),
    ]
    reader = make_inbox_reader(tmp_path, task_bytes)
    lines = read_offset_range(reader, reader.initialOffset(), reader.latestOffset())
    assert lines == [
        ("file", start, content[start:].split(b"\n")[0], None) for start in line_starts
    ]


def test_tracks_appended_rewritten_and_deleted_files_and_replays_batches(tmp_path):
    inbox = tmp_path / "inbox"
    reader = make_inbox_reader(tmp_path)
    write(inbox, "grows", "one\n")
    offsets = [reader.initialOffset(), reader.latestOffset()]
    assert reader.latestOffset() == offsets[-1]
    write(inbox, "grows", "two\n", "ab")
    offsets.append((reader := make_inbox_reader(tmp_path)).latestOffset())
    assert read_offset_range(reader, *offsets[:2]) == [("grows", 0, b"one", None)]
    assert read_offset_range(reader, *offsets[1:]) == [("grows", 4, b"two", None)]

    write(inbox, "grows", "new")
    write(inbox, "goes", "line")
    latest_offset = reader.latestOffset()
    (inbox / "goes").unlink()
    skipped = [("goes", 0, None, "vanished"), ("grows", 8, None, "rewritten")]
    assert sorted(read_offset_range(reader, offsets[-1], latest_offset)) == skipped


@pytest.mark.parametrize(
    ("behaviour", "key"),
    [("lower_flat", "flat"), ("exact_flat", "deep"), ("lower_deep", "deep")],
)
def test_file_gate_processes_each_line_exactly_once_across_restart(
    spark, tmp_path, behaviour, key
):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    for name, content in [
        ("one.jsonl", f"{REQUEST_LINE}\n{REQUEST_LINE}\n"),
        ("later/one.jsonl", "{\n"),
    ]:
        write(inbox, name, content)
        lines = read_request_lines_stream(spark, str(inbox), folder)
        await_all(start_file_gate(lines, ["Spam", "x"], folder, behaviour=behaviour))
    assert rows(
        read_file_gate(spark, folder), "file_name", "raw_line", "outcome", "blocked_key"
    ) == [
        ("later/one.jsonl", "{", "unreadable", None),
        *[("one.jsonl", REQUEST_LINE, "rejected", key)] * 2,
    ]


def test_late_hidden_files_are_read_or_reported_and_line_ids_are_stable_after_crash(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    write(inbox, "first.jsonl", f"{REQUEST_LINE}\n{REQUEST_LINE}\n")
    lines = read_request_lines_stream(spark, str(inbox), folder, files_per_batch=1)
    await_all(start_file_gate(lines, ["spam", "x"], folder))
    # Simulate a crash: deleting the commit log forces the first micro-batch to be replayed.
    for commit in Path(folder, "progress", "commits").iterdir():
        commit.unlink()
    for name in ("_late.jsonl", ".upload"):
        write(inbox, name, REQUEST_LINE)
    await_all(start_file_gate(lines, ["spam", "x"], folder))
    gated_df = read_file_gate(spark, folder)
    outcomes = [
        (".upload", "skipped"),
        ("_late.jsonl", "rejected"),
        *[("first.jsonl", "rejected")] * 2,
    ]
    assert rows(gated_df, "file_name", "outcome") == outcomes
    assert rows(gated_df, "line_id", *LOCATION_COLUMNS) == rows(
        read_request_lines(spark, str(inbox))
    )
    assert gated_df.select("line_id").distinct().count() == 4
