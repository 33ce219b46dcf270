import hashlib
import io
import random
import struct

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import assert_tables_equal, mount_folder, rows, settings
from textgate.llm.queries import archive_round_trip
from textgate.llm.queries_sql import ARCHIVE_ROUND_TRIP
from textgate.llm.warc import read_archives, write_archives
from textgate.llm.warc_format import ArchiveError, FrameReader, parse_record
from textgate.sources.tables import create_local_df
from textgate.storage import folders

# A valid record, handwritten from the WARC specification. The tests deliberately corrupt it.
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:example:1>\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n"
    b"WARC-Block-Digest: sha1:" + hashlib.sha1(b"hello").hexdigest().encode() + b"\r\n"
    b"Note: folded\r\n over\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
)


def pages(spark, page_rows):
    return create_local_df(spark, page_rows, "page_id bigint, url string, html string")


def round_trip(spark, output_dir, pages_df, **options):
    write_archives(pages_df, str(output_dir), **options)
    return read_archives(spark, str(output_dir)).collect()


def test_round_trip_preserves_payloads_and_frames_decompress_independently(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        prose(0, 200_000),
        *(prose(seed, 99) for seed in range(1, 400)),
    ]
    pages_df = pages(
        spark, [(i, f"https://example.org/{i}", text) for i, text in enumerate(texts)]
    ).coalesce(1)
    records = round_trip(spark, tmp_path / "out put", pages_df, archive_bytes=200_000)
    expected = {i: (text or "").encode() for i, text in enumerate(texts)}
    assert {
        int(row.fields["page-id"]): row.payload for row in records
    } == expected and len(records) == len(texts)
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest() for row in records
    )

    archives = sorted((tmp_path / "out put").glob("*.warc.zst"))
    content = archives[1].read_bytes()
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and len(archives) > 2
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + length]))
    )
    last_record = max(
        (row for row in records if row.archive.endswith(archives[1].name)),
        key=lambda row: row.offset,
    )
    assert decoder.decompress(content[last_record.offset :]).endswith(
        last_record.payload + b"\r\n\r\n"
    )

    streamed_df = read_archives(spark, mount_folder(spark, tmp_path))
    low_limits = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, low_limits | {"spark.sql.sources.binaryFile.maxLength": "1"}):
        assert rows(streamed_df, "record_id", "offset") == sorted(
            (row.record_id, row.offset) for row in records
        )


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_max_page_id(
    spark, tmp_path
):
    large, small = "é" * 500, "x" * 999
    page_rows = [
        (1, "u1", large),
        (9, None, large),
        (9, None, large),
        (None, "a b\r\nc", large),
    ]
    page_rows += [(2, "", small), (3, "u", small)]
    colliding_df = pages(spark, page_rows).withColumns(
        {"payload": F.lit(1), "content": F.lit(2), "original": F.lit(3)}
    )
    records = round_trip(spark, tmp_path / "out", colliding_df)
    summary = [
        (
            row.fields.get("page-id", ""),
            row.record_type,
            row.fields.get("refers-to-page-id"),
        )
        + (row.payload_bytes, row.target_uri)
        for row in records
    ]
    assert sorted(summary) == [
        ("", "revisit", "9", 1000, "a%20b%0D%0Ac"),
        ("1", "revisit", "9", 1000, "u1"),
        ("2", "response", None, 999, "about:blank"),
        ("3", "response", None, 999, "u"),
        *[("9", "response", None, 1000, "about:blank")] * 2,
    ]
    by_id = {row.record_id: row for row in records}
    for revisit in (row for row in records if row.record_type == "revisit"):
        assert (
            not revisit.payload
            and by_id[revisit.fields["warc-refers-to"]].payload_digest
            == revisit.payload_digest
        )


def test_query_revisits_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", "x" * 999, "x" * 1000, *(prose(seed, 160) for seed in range(30))]
    page_rows = [
        (page_id, "u", rng.choice([texts[3], rng.choice(texts)]))
        for page_id in rng.sample(range(999), 200)
    ]
    pages(spark, page_rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = duckdb.sql(
        ARCHIVE_ROUND_TRIP.replace(
            "FROM pages", f"FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
    )
    assert_tables_equal(
        archive_round_trip(spark, str(tmp_path)).toArrow(), expected.to_arrow_table()
    )
    assert len(expected.filter("record_type = 'revisit'")) > 100


def test_interrupted_write_leaves_no_output_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    pages_df = pages(spark, [(1, "u", "text")])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(folders, "change_suffixes")
        write_archives(pages_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert len(round_trip(spark, tmp_path / "out", pages_df)) == 1
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "out"))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", pages(spark, [])) == []


def test_reads_uncompressed_dictionary_and_skips_extension_frames():
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + prose(seed, 9).encode() for seed in range(99)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A53, 2) + b"hi"
    assert list(
        FrameReader(io.BytesIO(dictionary_frame + frame + extension_frame + frame))
    ) == [RECORD, RECORD]
    assert parse_record(RECORD).fields["note"] == "folded over"
    with pytest.raises(ArchiveError, match="undecodable"):
        list(FrameReader(io.BytesIO(frame)))


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/0.9", "not a WARC"),
        (b"WARC-Date", b"Date", "missing warc-date"),
        (b"Note:", b"Note", "malformed header"),
        (b"length: 5", b"length: 6", "declared length"),
        (b"length: 5", b"length: five", "declared length"),
        (b"hello\r\n\r\n", b"hello", "declared length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "declared length"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"sha1:", b"sha1:?", "malformed digest"),
        (b"resource", b"revisit", "warc-profile"),
    ],
)
def test_corrupt_records_raise_archive_error(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_corrupt_records_fail_strict_read_and_become_error_rows_otherwise(
    spark, tmp_path
):
    valid_frame = zstandard.compress(RECORD)
    corrupt_frame = zstandard.compress(RECORD.replace(b"hello", b"hell"))
    (tmp_path / "a.warc.zst").write_bytes(
        corrupt_frame + valid_frame + valid_frame[:-3]
    )
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    assert rows(
        read_archives(spark, str(tmp_path), strict=False), "offset", "payload", "error"
    ) == [
        (0, None, "the block does not have the declared length"),
        (len(corrupt_frame), b"hello", None),
        (len(corrupt_frame + valid_frame), None, "the archive ends inside a frame"),
    ]
    with pytest.raises(PythonException, match="a.warc.zst at byte 0"):
        read_archives(spark, str(tmp_path)).collect()
