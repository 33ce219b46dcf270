"""Schemas and readers for the tables in a gateway's data folder, each stored as ``<name>.parquet``."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from textgate.errors import ConfigurationError
from textgate.sources.footers import find_missing_columns

# Maximum bytes of policies, routes or config files collected to the driver. Word lists stored in tables do not count.
CONFIGURATION_LIMIT = 64 << 20

_FIRST_LOOK_BYTES = 32 << 20

ABSENT_FROM = "absent_from"

SCHEMAS = {
    "prompt_requests": """
        request_id bigint, received_at timestamp, logged_at timestamp, tenant_id string, server_id string,
        route_path string, user_id bigint, prompt_id string, args string""",
    "request_lines": "line_id bigint, file_name string, raw_line string",
    "form_requests": """
        form_id bigint, received_at timestamp, tenant_id string, prompt_id string, args map<string,string>""",
    "chat_requests": """
        chat_id bigint, received_at timestamp, tenant_id string, prompt_id string,
        args struct<
            user_text:string, system_text:string, max_tokens:int, temperature:double, streamed:boolean,
            attachment:binary, stop_words:array<string>, slots:map<string,string>, examples:array<array<string>>,
            messages:array<struct<
                speaker:string, body:string, tool_calls:array<struct<tool:string, params:map<string,string>>>>>>""",
    "review_labels": """
        review_id bigint, request_id bigint, reviewed_at timestamp, reviewer string, should_block boolean""",
    "word_lists": "list_name string, words array<string>",
    "list_edits": "edit_id bigint, list_name string, word string, edit_kind string, edited_at timestamp",
    "feed_phrases": "phrase_id bigint, feed string, phrase string, added_at timestamp",
    "gate_policies": """
        policy_id bigint, policy_name string, policy_mode string, priority int,
        conditions array<struct<prompts:array<string>, server_ids:array<string>, tenant_ids:array<string>>>,
        config struct<words:array<string>>""",
    "gate_routes": "route_path string, plugins array<string>",
    "suite_files": "suite_id bigint, file_path string, file_text string",
    "hook_timings": """
        timing_id bigint, suite_id bigint, cpu string, impl string, list_pos int, sample_pos int,
        measured_at timestamp, elapsed_us double""",
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SCHEMAS |= {
    "feed_updates": SCHEMAS["feed_phrases"],
    "candidate_policies": SCHEMAS["gate_policies"],
    "candidate_routes": SCHEMAS["gate_routes"],
}


def get_read_schema(table: str, besides: str | None = None) -> StructType:
    """Return the declared schema of ``table``, extended with any extra DDL columns in ``besides``."""
    return StructType.fromDDL(
        f"{SCHEMAS[table]}, {besides}" if besides else SCHEMAS[table]
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    optional: Collection[str] = (),
    besides: str | None = None,
) -> DataFrame:
    """Read Parquet data from ``path`` with the schema of ``table``, checking that every file has the declared columns.

    Only ``optional`` columns may be missing. They are read as null, and their ``ABSENT_FROM`` metadata records a file
    they are missing from. ``besides`` declares extra columns, all of which are optional.
    """
    df = spark.read.schema(get_read_schema(table, besides)).parquet(path)
    missing = find_missing_columns(df, path, StructType.fromDDL(SCHEMAS[table]))
    if missing_required := sorted(missing.keys() - optional):
        file = missing[missing_required[0]]
        raise ConfigurationError(
            f"{file} lacks the columns {', '.join(n for n in missing_required if missing[n] == file)}"
        )
    for name, file in missing.items():
        df = df.withMetadata(name, {ABSENT_FROM: file})
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, requiring all of its declared columns."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def file_stream_options(files_per_batch: int | None = None) -> dict:
    """Return file stream options that pick up every file under a folder, regardless of nesting depth or age."""
    # By default, Spark silently skips files whose modification time is over a week older than that of the newest file.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    return (
        options | {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else options
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Create a small config DataFrame through Arrow, so that Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    batch = pa.RecordBatch.from_struct_array(pa.array(rows, to_arrow_type(schema)))
    return spark.createDataFrame(pa.Table.from_batches([batch]), schema)


def collect_within_limit(
    table: DataFrame, limit: int, *, size: Column | None = None, usual_rows: int = 128
) -> list[Row] | None:
    """Collect ``table``, or return None if the total row ``size`` (by default, bytes of JSON) exceeds ``limit``.

    The size check never collects unbounded data. An initial probe of about ``usual_rows`` rows, with oversized rows
    nulled out, handles most tables in a single job. For other tables, the total size is computed on the executors.
    """
    size = F.octet_length(F.to_json(F.struct("*"))) if size is None else size
    row_if_small = F.when(size <= _FIRST_LOOK_BYTES // usual_rows, F.struct("*"))
    probe_rows = table.select(size, row_if_small).take(usual_rows + 1)
    if len(probe_rows) <= usual_rows and all(row is not None for _, row in probe_rows):
        return (
            [row for _, row in probe_rows]
            if sum(row_size for row_size, _ in probe_rows) <= limit
            else None
        )
    return table.collect() if table.agg(F.sum(size)).first()[0] <= limit else None


def collect_configuration(table: DataFrame, description: str) -> list[Row]:
    """Collect a config table to embed in a query plan, raising an error if it exceeds ``CONFIGURATION_LIMIT``."""
    if (rows := collect_within_limit(table, CONFIGURATION_LIMIT)) is None:
        raise ConfigurationError(
            f"{description} take too many bytes, and may take {CONFIGURATION_LIMIT} at most"
        )
    return rows
