"""Text file data source that accounts for every file and identifies each line by file name and byte offset.

Spark's text source silently ignores files whose names begin with ``_`` or ``.``, never revisits a file, and does not
expose line offsets. This source either reads a file, including data appended later, or emits a row with the reason it
was ``skipped``.

The streaming reader persists each listing of new or changed files to a write-ahead log (the ``ledger``) before
reporting it to Spark. The stream offset is the number of listings, so a replayed batch reads the same byte ranges.
"""

import io
import json
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from textgate.storage.folders import get_arrow_filesystem

# Reasons for skipping a file, or the remainder of one.
UNFINISHED = "unfinished"
REWRITTEN = "rewritten"
VANISHED = "vanished"
DAMAGED = "damaged"

# File name patterns for in-progress writes, checksum files and compressed files.
_UNFINISHED_NAME = re.compile(r"(^|/)(\.|_temporary/)|\._COPYING_$")
_CHECKSUM_NAME = re.compile(r"(^|/)\.[^/]*\.crc$")
_COMPRESSED = (".gz", ".bz2", ".lz4", ".zst")

_ROWS = pa.schema(
    {
        "file_name": pa.string(),
        "byte_offset": pa.int64(),
        "raw": pa.binary(),
        "skipped": pa.string(),
    }
)

# Estimated cost of opening a file and approximate maximum size of an Arrow batch, both in bytes.
_OPENING_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


class FileSplit(NamedTuple):
    """The lines starting in byte range ``[start, end)`` of a file that has grown from ``old_size`` to ``size``."""

    file_name: str
    old_size: int
    size: int
    modified: int
    skipped: str | None
    start: int = 0
    end: int = 0


class LineSource(DataSource):
    """Options: ``folder`` (URI), ``task_bytes`` and, for streams, ``ledger`` (URI) and ``files_per_batch`` (0: all)."""

    @classmethod
    def name(cls) -> str:
        return "textgate_lines"

    def schema(self) -> StructType:
        return from_arrow_schema(_ROWS)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _LineBatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _LineStreamReader(self.options)


class _BaseLineReader:
    """Logic shared by the batch and streaming readers."""

    def __init__(self, options: dict):
        self._uri = options["folder"]
        self._task_bytes = int(options["task_bytes"])

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, root = get_arrow_filesystem(self._uri)
        if file_system.get_file_info(root).is_file:
            root = root.rpartition("/")[0]
        for split in map(FileSplit._make, partition.value):
            yield from _read_record_batches(
                file_system, f"{root}/{split.file_name}", split
            )

    def _news(self, seen_files: dict[str, tuple[int, int]]) -> list[FileSplit]:
        """List files that are new or whose size or modification time differs from ``seen_files``, oldest first."""
        file_system, root = get_arrow_filesystem(self._uri)
        root_info = file_system.get_file_info(root)
        changes = []
        for entry in (
            [root_info]
            if root_info.is_file
            else file_system.get_file_info(FileSelector(root, recursive=True))
        ):
            name = entry.path.removeprefix(root).lstrip("/") or entry.base_name
            old_size = seen_files.get(name, (0, 0))[0]
            state = (entry.size, entry.mtime_ns)
            if (
                not entry.is_file
                or seen_files.get(name) == state
                or _CHECKSUM_NAME.search(name)
            ):
                continue
            if old_size and (entry.size <= old_size or name.endswith(_COMPRESSED)):
                changes.append(FileSplit(name, old_size, *state, REWRITTEN))
            elif entry.size:
                changes.append(
                    FileSplit(
                        name,
                        old_size,
                        *state,
                        UNFINISHED if _UNFINISHED_NAME.search(name) else None,
                    )
                )
        return sorted(changes, key=lambda change: (change.modified, change.file_name))

    def _tasks(self, changes: Iterable[FileSplit]) -> list[InputPartition]:
        """Split large files and pack small ones into input partitions of about ``task_bytes`` each."""
        splits = []
        for change in changes:
            step = (
                change.size + 1
                if change.skipped or change.file_name.endswith(_COMPRESSED)
                else self._task_bytes
            )
            starts = range(change.old_size, max(change.size, change.old_size + 1), step)
            splits += [
                change._replace(start=start, end=min(start + step, change.size))
                for start in starts
            ]
        cumulative_costs = accumulate(
            (max(split.end - split.start, _OPENING_BYTES) for split in splits),
            initial=0,
        )
        tasks = groupby(
            zip(cumulative_costs, splits), lambda pair: pair[0] // self._task_bytes
        )
        return [
            InputPartition([tuple(split) for _, split in task]) for _, task in tasks
        ] or [InputPartition([])]


class _LineBatchReader(_BaseLineReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._tasks(self._news({}))


class _LineStreamReader(_BaseLineReader, DataSourceStreamReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self._ledger = options["ledger"]
        self._files_per_batch = int(options["files_per_batch"]) or None
        self._listings, self._known = 0, {}

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        file_system, ledger_dir = get_arrow_filesystem(self._ledger)
        while file_system.get_file_info(
            path := f"{ledger_dir}/{self._listings}.json"
        ).is_file:
            self._known |= {
                change.file_name: (change.size, change.modified)
                for change in self._listing(self._listings)
            }
            self._listings += 1
        changes = self._news(self._known)[: self._files_per_batch]
        if changes:
            file_system.create_dir(ledger_dir)
            with file_system.open_output_stream(f"{path}.partial") as listing_file:
                listing_file.write(
                    json.dumps([change._asdict() for change in changes]).encode()
                )
            file_system.move(f"{path}.partial", path)
        return {"listings": self._listings + bool(changes)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._tasks(
            change
            for index in range(start["listings"], end["listings"])
            for change in self._listing(index)
        )

    def commit(self, end: dict) -> None:
        """Do nothing. Committed listings are retained because they also track which files have been seen."""

    def _listing(self, index: int) -> list[FileSplit]:
        file_system, ledger_dir = get_arrow_filesystem(self._ledger)
        with file_system.open_input_stream(
            f"{ledger_dir}/{index}.json"
        ) as listing_file:
            return [FileSplit(**entry) for entry in json.loads(listing_file.read())]


def _read_record_batches(
    file_system: FileSystem, path: str, split: FileSplit
) -> Iterator[pa.RecordBatch]:
    skip_reason, offset = split.skipped, split.start
    try:
        for chunk_offset, lines in (
            () if skip_reason else _read_line_chunks(file_system, path, split)
        ):
            *offsets, offset = accumulate(map(len, lines), initial=chunk_offset)
            stripped_lines = [
                line.removesuffix(b"\n").removesuffix(b"\r") for line in lines
            ]
            yield pa.record_batch(
                [
                    [split.file_name] * len(lines),
                    offsets,
                    stripped_lines,
                    [None] * len(lines),
                ],
                _ROWS,
            )
    except FileNotFoundError:
        skip_reason = VANISHED
    except OSError as error:
        # Anything other than a decompression error may be transient, so re-raise and let Spark retry the task.
        if not re.search("inflate|compress", str(error).replace(path, "")):
            raise
        skip_reason = DAMAGED
    if skip_reason:
        yield pa.record_batch(
            [[split.file_name], [offset], [None], [skip_reason]], _ROWS
        )


def _read_line_chunks(
    file_system: FileSystem, path: str, split: FileSplit
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start offset, lines)`` chunks. For compressed files, offsets refer to the decompressed data."""
    is_compressed = path.endswith(_COMPRESSED)
    raw_stream = (
        file_system.open_input_stream(path)
        if is_compressed
        else file_system.open_input_file(path)
    )
    with io.BufferedReader(raw_stream, 1 << 20) as source:
        offset = split.start
        if offset > split.old_size:
            # A line that crosses the split boundary belongs to the previous split.
            offset = source.seek(offset - 1) + len(source.readline())
        elif offset:
            source.seek(offset)
        while is_compressed or offset < split.end:
            block = source.read(
                _BATCH_BYTES if is_compressed else min(_BATCH_BYTES, split.end - offset)
            )
            if not block and is_compressed:
                return
            if not block:
                raise FileNotFoundError(f"{path} has lost its end")
            if not block.endswith(b"\n"):
                block += source.readline(
                    -1 if is_compressed else split.size - offset - len(block)
                )
            yield offset, io.BytesIO(block).readlines()
            offset += len(block)
