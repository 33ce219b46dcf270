"""Read JSON Lines request files. Each line is expected to be ``{"prompt_id": string, "args": object}``.

Lines end with LF or CRLF. A carriage return anywhere else is treated as part of the line.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from textgate.functions.json_text import (
    ARGUMENTS_TYPE,
    extract_arguments,
    extract_from_json,
)
from textgate.sources.line_source import LineSource
from textgate.storage import folders

LINES_SCHEMA = "line_id bigint, file_name string, byte_offset bigint, raw_line string, skipped string"

# Target number of input bytes per task.
TASK_BYTES = 64 << 20


def read_request_lines(
    spark: SparkSession, folder: str, *, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read the raw lines of all files under ``folder`` as ``LINES_SCHEMA`` rows, decompressing files as needed.

    ``file_name`` is relative to ``folder``. ``line_id`` is a hash of ``file_name`` and ``byte_offset``, so it is stable
    across runs. A skipped file yields one row with a null ``raw_line`` and the reason in ``skipped``: ``unfinished``
    (named like ``.name`` or ``_temporary/``), ``vanished`` (deleted or truncated) or ``damaged`` (corrupt archive).
    """
    return _load_lines(spark, spark.read.option("task_bytes", task_bytes), folder)


def read_request_lines_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    *,
    files_per_batch: int | None = None,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Streaming version of ``read_request_lines``. Progress is stored in ``state_dir``, which only one job may use.

    Lines appended to a file are also read. A file modified in any other way is skipped as ``rewritten``.
    """
    folders.make_folder(spark, f"{state_dir}/ledger")
    options = {
        "ledger": folders.resolve_arrow_uri(spark, f"{state_dir}/ledger"),
        "files_per_batch": files_per_batch or 0,
    }
    return _load_lines(
        spark, spark.readStream.options(task_bytes=task_bytes, **options), input_dir
    )


def parse_line(*, deep: bool = True, members: bool = False) -> Column:
    """Parse ``raw_line`` into ``struct<prompt_id, arguments>``, validating the payload schema without type coercion.

    The result is null if the line is not strict JSON, and both fields are null if the JSON does not match the schema.
    ``arguments`` is the result of ``extract_arguments`` on ``args``.
    """

    def extract(line: Any) -> tuple:
        if (
            type(line) is dict
            and type(line.get("prompt_id")) is str
            and isinstance(line.get("args"), dict | None)
        ):
            return line["prompt_id"], extract_arguments(
                line.get("args"), deep=deep, members=members
            )
        return None, None

    return extract_from_json(
        "raw_line", extract, f"struct<prompt_id:string, arguments:{ARGUMENTS_TYPE}>"
    )


def classify_line_error(parsed: Column) -> Column:
    """Classify a line as ``skipped`` (null ``raw_line``), ``blank``, ``unreadable`` or ``invalid``; null if valid."""
    return (
        F.when(F.isnull("raw_line"), "skipped")
        .when(F.btrim("raw_line", F.lit(" \t")) == "", "blank")
        .when(parsed.isNull(), "unreadable")
        .when(parsed["prompt_id"].isNull(), "invalid")
    )


def _load_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    spark.dataSource.register(LineSource)
    df = (
        reader.format(LineSource.name())
        .option("folder", folders.resolve_arrow_uri(spark, folder))
        .load()
    )
    line_id = F.xxhash64("file_name", "byte_offset").alias("line_id")
    line = F.col("raw").cast("string")
    return df.select(
        line_id, "file_name", "byte_offset", line.alias("raw_line"), "skipped"
    )
