"""Write web pages to Zstandard-compressed WARC archives and read such archives into a DataFrame."""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textgate.llm.blocks import iter_blocks
from textgate.llm.frames import stage
from textgate.llm.warc_format import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGIC,
    ArchiveError,
    FrameReader,
    format_record,
    format_digest,
    parse_digest,
    parse_record,
    skippable_frame,
)
from textgate.storage import folders

ARCHIVE_SUFFIX = ".warc.zst"

# WARC extension fields that link a record to its page, and a revisit record to the page that stores its payload.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

RECORDS_SCHEMA = """
    archive string, offset bigint, record_type string, record_id string, target_uri string, fields map<string,string>,
    payload binary, payload_bytes bigint, payload_digest string, error string"""

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# This codec stops Spark's text reader from decompressing an archive or splitting it across tasks.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ARCHIVE_SUFFIX,
    # The same setting under the key used by Spark's bundled shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ARCHIVE_SUFFIX,
}

_DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLE_RECORDS = 400
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    fetched_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to archives in ``folder``, which must not already exist.

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the largest id is written as the ``response`` and the others as ``revisit`` records that refer to it. Each archive
    holds about ``archive_bytes`` of records, compressed with a dictionary trained on them. Spark's own writer commits
    the files, so any file system is supported and task retries leave no duplicates. The folder is published atomically.

    A null html becomes an empty payload, and long payloads are not truncated. A null or empty url becomes
    ``about:blank``, and characters not allowed in a URI are percent-encoded. Null ids sort lowest. Rows tied for the
    largest id are all responses. Other columns are ignored. Empty input produces a folder with no records.
    """
    if folders.exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    page_key = F.struct("page_id", "url")
    payload_counts = hashed_pages.groupBy("content").agg(
        F.max(page_key).alias("original"), F.count("content").alias("copies")
    )
    originals = stage(
        payload_counts.where("copies > 1").drop("copies"), "repeated-payloads"
    )
    # Small payloads are not deduplicated. Salt their null join keys so they don't skew the join onto one task.
    salted_pages = hashed_pages.withColumn(
        "content",
        F.coalesce("content", F.xxhash64(page_key).cast("string").cast("binary")),
    )
    pages_with_originals = salted_pages.join(originals, "content", "left").drop(
        "content"
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in batches
            for page in _iter_rows(batch)
        )
        for group in _batch_by_size(records, len, archive_bytes):
            yield pa.record_batch(
                {
                    "archive": pa.array(
                        [_build_archive(group).removesuffix(b"\n")], pa.binary()
                    )
                }
            )

    # The text writer outputs each row's bytes unchanged, then appends the line feed that was stripped above.
    archives = pages_with_originals.mapInArrow(
        encode_archives, "archive binary"
    ).select(F.col("archive").cast("string"))
    # Spark picks the file extension, so write and rename the files in a staging folder that readers ignore.
    spark, (parent, separator, name) = pages.sparkSession, folder.rstrip(
        "/"
    ).rpartition("/")
    staging_folder = f"{parent}{separator}_{name}-{uuid.uuid4().hex}"
    archives.write.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
        staging_folder
    )
    folders.change_suffixes(spark, staging_folder, "part-*", ARCHIVE_SUFFIX)
    folders.move(spark, staging_folder, folder)


def read_archives(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``path`` in parallel, returning one ``RECORDS_SCHEMA`` row per record.

    ``offset`` is the start of the record's frame, and ``fields`` holds its header fields with lowercased names.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload; for a revisit they are the declared
    values, if any. Archives of any size are streamed to their task, which decodes one record at a time.

    If ``strict``, a corrupt record fails the job. Otherwise it produces a row with only its location and ``error``,
    and reading continues unless the frame itself cannot be decoded. Empty files and folders produce no rows.
    """
    reader = spark.read.options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
        **_PASSTHROUGH_CODEC_OPTIONS,
    )
    size = F.col("_metadata.file_size").alias("size")
    line = F.col("value").cast("binary").alias("piece")
    lines = reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("archive"), size, line
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (archive, size), chunks in groupby(_stretches(batches), itemgetter(0)):
            rows = _iter_archive_rows(
                unquote(archive), _ChunkStream(map(itemgetter(1), chunks), size), strict
            )
            for group in _batch_by_size(
                rows, lambda row: len(row.get("payload", b"")) + 1024, _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(group, schema)

    return lines.mapInArrow(decode_archives, RECORDS_SCHEMA)


class _ChunkStream:
    """File-like reader over the first ``size`` bytes of an iterator of chunks."""

    def __init__(self, chunks: Iterator[bytes], size: int):
        self._stretches = chunks
        self._left = size
        self._current = io.BytesIO()

    def read(self, count: int) -> bytes:
        """Read up to ``count`` bytes. An empty result means end of stream."""
        if not (content := self._current.read(count)):
            chunk = next(self._stretches, b"")[: self._left]
            self._current, self._left = io.BytesIO(chunk), self._left - len(chunk)
        return content or self._current.read(count)


def _stretches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ``((archive, size), chunk)`` pairs, rejoining the bytes that the text reader split on line feeds."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["archive"]).run_ends.to_pylist()]
        ):
            lines = batch["piece"][start:end].to_numpy(zero_copy_only=False)
            yield (
                batch["archive"][start].as_py(),
                batch["size"][start].as_py(),
            ), b"\n".join([*lines, b""])


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    offset = 0
    for payloads in iter_blocks(batch["payload"]):
        yield from batch.slice(offset, len(payloads)).to_pylist()
        offset += len(payloads)


def _batch_by_size(items: Iterable, size_fn, limit: int) -> Iterator[list]:
    """Group consecutive ``items`` into batches, emitting each as soon as its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_fn(item)) >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = format_digest(payload)
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_FIELD: original["page_id"],
        }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    """Return a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {date} {page_id} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARS)


def _build_archive(records: list[bytes]) -> bytes:
    """Build an archive: an optional dictionary frame, one frame per record, and a skippable frame with a line feed."""
    dictionary = _train_dictionary(records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    header_frames = (
        [skippable_frame(DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes()))]
        if dictionary
        else []
    )
    return b"".join(
        [
            *header_frames,
            *map(compressor.compress, records),
            skippable_frame(SKIPPABLE_MAGIC, b"\n"),
        ]
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on evenly sampled records, or return None if there are too few."""
    samples = [
        record[:_DICTIONARY_BYTES]
        for record in records[:: len(records) // _DICTIONARY_SAMPLE_RECORDS + 1]
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return None


def _iter_archive_rows(
    archive: str, stream: _ChunkStream, strict: bool
) -> Iterator[dict]:
    frame_reader = FrameReader(stream)

    def handle_corrupt_record(error: ArchiveError) -> dict:
        if strict:
            raise ArchiveError(f"{archive} at byte {frame_reader.offset}: {error}")
        return {"archive": archive, "offset": frame_reader.offset, "error": str(error)}

    frames = iter(frame_reader)
    while True:
        try:
            if (content := next(frames, None)) is None:
                return
            yield {
                "archive": archive,
                "offset": frame_reader.offset,
            } | _parse_record_row(content)
        except ArchiveError as error:
            yield handle_corrupt_record(error)


def _parse_record_row(content: bytes) -> dict:
    fields, http_fields, payload = parse_record(content)
    if fields["warc-type"] == "revisit":
        length = http_fields.get("content-length", "")
        declared_digest = parse_digest(fields.get("warc-payload-digest", ""))
        size = int(length) if length.isdecimal() and len(length) < 19 else None
        digest = (
            declared_digest[1].hex()
            if declared_digest and declared_digest[0] == "sha1"
            else None
        )
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
