"""Serialize and parse WARC 1.1 records in Zstandard archives, following the IIPC specification.

An archive may begin with a skippable frame that holds an optionally compressed dictionary. Each record is a single
frame, so it can be decoded independently given its offset. Other skippable frames contain no records and are ignored.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the first skippable frame type and of the dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

# Versions, required fields and digest algorithms used to validate a record against the specification.
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt."""


class Record(NamedTuple):
    """A validated record with lowercased field names. ``payload`` is the raw block without any HTTP headers."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a skippable frame, which Zstandard decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def format_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` formatted as a WARC digest field."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(field: str) -> tuple[str, bytes] | None:
    """Parse a base16 or base32 digest field into ``(algorithm, value)``, or return None for an unknown algorithm."""
    algorithm, _, value = field.partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in DIGEST_ALGORITHMS:
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        raise ArchiveError("malformed digest") from None


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are None and adding the length and digest of ``block``."""
    fields = fields | {
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    return b"\r\n".join([VERSIONS[-1], *lines]) + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse the single record in a frame, validating its version, fields, length, terminator and digests."""
    header, _, body = content.partition(BLANK_LINE)
    version, *lines = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    if version not in VERSIONS:
        raise ArchiveError("not a WARC 1.0 or 1.1 record")
    if not all(b":" in line for line in lines):
        raise ArchiveError("malformed header line")
    fields = _parse_header_fields(lines)
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"missing {', '.join(missing)}")
    if fields["warc-type"] == "revisit" and "warc-profile" not in fields:
        raise ArchiveError("missing warc-profile")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError("the block does not have the declared length")
    _check_digest(fields, "warc-block-digest", block)

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        http_fields = _parse_header_fields(http_header.split(b"\r\n")[1:])
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_partial and "transfer-encoding" not in http_fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_fields, payload)


class FrameReader:
    """Iterate over an archive's decompressed record frames in order. ``offset`` is the start of the current frame."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._pending = b""
        self._fetched = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while True:
            self.offset = self._fetched - len(self._pending)
            if not self._peek(8):
                return
            magic = int.from_bytes(self._pending[:4], "little")
            try:
                if magic & ~0xF != SKIPPABLE_MAGIC:
                    yield self._decode_frame(decompressor)
                    continue
                content = self._take(int.from_bytes(self._take(8)[4:], "little"))
                if magic == DICTIONARY_MAGIC:
                    if content.startswith(zstandard.FRAME_HEADER):
                        content = (
                            zstandard.ZstdDecompressor()
                            .decompressobj()
                            .decompress(content)
                        )
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(content)
                    )
            except zstandard.ZstdError as error:
                raise ArchiveError(f"undecodable frame: {error}") from None

    def _decode_frame(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder, chunks = decompressor.decompressobj(), []
        while not decoder.eof:
            if not self._peek(1):
                raise ArchiveError("the archive ends inside a frame")
            chunks.append(decoder.decompress(self._pending))
            self._pending = decoder.unused_data
        return b"".join(chunks)

    def _peek(self, count: int) -> bytes:
        """Buffer at least ``count`` bytes, or up to the end of the archive, and return the unconsumed buffer."""
        while len(self._pending) < count and (
            chunk := self._stream.read(_READ_CHUNK_BYTES + len(self._pending))
        ):
            self._pending += chunk
            self._fetched += len(chunk)
        return self._pending

    def _take(self, count: int) -> bytes:
        if len(self._peek(count)) < count:
            raise ArchiveError("the archive ends inside a frame")
        data, self._pending = self._pending[:count], self._pending[count:]
        return data


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in parts}


def _check_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    if (expected := parse_digest(fields.get(name, ""))) and hashlib.new(
        expected[0], content
    ).digest() != expected[1]:
        raise ArchiveError(f"{name} does not match")
