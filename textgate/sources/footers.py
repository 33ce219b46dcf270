"""Detect Parquet files that are missing expected columns.

Spark fills a missing column with nulls on a per-file basis, and the gate accepts everything if payloads or words are
null. Batch reads therefore validate every file's footer before reading any rows. Streaming reads cannot list their
files up front, so a missing column defaults to a sentinel value, and the task that encounters the sentinel fails.
For types that cannot use a sentinel, such as booleans and nested fields, the task reads the footer instead.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from textgate.storage import folders

# Up to this many files, reading the footers on the driver is faster than launching a Spark job.
MAX_DRIVER_SCAN_FILES = 16

# SQL literal for each supported type, chosen so that it never appears in real logs.
_SENTINELS = {
    "string": "'<this column is absent from its file: 9f2c41d7>'",
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7976931348623157E308D",
    "timestamp": "TIMESTAMP '1901-02-03 04:05:06.789012Z'",
}


def find_missing_columns(
    df: DataFrame, path: str, expected_schema: StructType
) -> dict[str, str]:
    """Map each expected column or nested field that is missing from a file of ``df`` to the first such file.

    Partition columns in directory names under ``path`` count as present. Only footers are read, on the executors for
    larger tables. If only Hadoop can open the file system, the driver fetches them through it with a small thread pool.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    fields = list(_field_paths(to_arrow_type(expected_schema)))
    depth = folders.depth(spark, path)
    normalize = _get_name_normalizer(spark)

    def find_missing_in_file(file: str, source: pa.NativeFile) -> list[tuple[str, str]]:
        if not source.size():
            return []
        partition_columns = (
            folder.partition("=")[0]
            for folder in urlsplit(file).path.split("/")[depth + 1 : -1]
        )
        return [
            (name, file)
            for name in _find_missing_paths(
                fields, [*partition_columns, *_read_field_paths(source)], normalize
            )
        ]

    def check_on_executor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = []
        try:
            for file in (file for batch in batches for file in batch[0].to_pylist()):
                file_system, location = folders.get_arrow_filesystem(file)
                with file_system.open_input_file(location) as source:
                    pairs += find_missing_in_file(file, source)
        except (OSError, pa.ArrowException):
            pairs = [(None, None)]
        yield pa.RecordBatch.from_struct_array(
            pa.array(pairs, pa.struct({"name": pa.string(), "file": pa.string()}))
        )

    if len(files) > MAX_DRIVER_SCAN_FILES:
        missing_df = folders.uris_to_df(spark, files).mapInArrow(
            check_on_executor, "name string, file string"
        )
        missing = dict(missing_df.groupBy("name").agg(F.min("file")).collect())
        if None not in missing:
            return missing

    def check_on_driver(file: str) -> list[tuple[str, str]]:
        footer_length = int.from_bytes(folders.last_bytes(spark, file, 8)[:4], "little")
        return find_missing_in_file(
            file, pa.BufferReader(folders.last_bytes(spark, file, footer_length + 12))
        )

    with ThreadPoolExecutor(MAX_DRIVER_SCAN_FILES) as pool:
        results = (pool.map if len(files) > MAX_DRIVER_SCAN_FILES else map)(
            check_on_driver, files
        )
        return dict(
            sorted((pair for result in results for pair in result), reverse=True)
        )


def fail_on_incomplete_files(
    df: DataFrame, input_dir: str, columns: Collection[str]
) -> DataFrame:
    """Make a file stream fail if it uses one of ``columns`` from a file missing that column or a nested field of it.

    Each task reads the footers of its files, so ``input_dir`` must be on a file system that pyarrow can open.
    """
    spark = df.sparkSession
    root = folders.resolve_arrow_uri(spark, input_dir)
    depth = folders.depth(spark, input_dir)
    normalize = _get_name_normalizer(spark)

    def validate_column(column: str) -> Column:
        fields = list(_field_paths(to_arrow_type(StructType([df.schema[column]]))))

        def get_schema_error(file: str) -> str | None:
            relative_parts = urlsplit(file).path.split("/")[depth + 1 :]
            file_system, location = folders.get_arrow_filesystem(
                "/".join([root, *relative_parts])
            )
            with file_system.open_input_file(location) as source:
                missing = _find_missing_paths(
                    fields, _read_field_paths(source), normalize
                )
            return f"{file} lacks the column {missing[0]}" if missing else None

        @F.arrow_udf("string")
        def schema_error_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = {}
            for batch in batches:
                encoded = batch.dictionary_encode()
                cache = {
                    file: cache[file] if file in cache else get_schema_error(file)
                    for file in encoded.dictionary.to_pylist()
                }
                yield pa.array(cache.values(), pa.string()).take(encoded.indices)

        error_message = schema_error_udf("_metadata.file_path")
        return F.when(
            error_message.isNotNull(), F.raise_error(error_message)
        ).otherwise(df[column])

    return df.withColumns({column: validate_column(column) for column in columns})


def supports_sentinel(data_type: DataType) -> bool:
    """Return whether a sentinel is enough to detect any missing part of a column of this type."""
    match data_type:
        case MapType():
            return supports_sentinel(data_type.keyType) and supports_sentinel(
                data_type.valueType
            )
        case ArrayType():
            return supports_sentinel(data_type.elementType)
    return data_type.simpleString() in _SENTINELS


def with_sentinel_defaults(schema: StructType, columns: Collection[str]) -> StructType:
    """Return a copy of ``schema`` in which ``columns`` default to a sentinel when missing from a file."""
    schema_copy = StructType.fromJson(schema.jsonValue())
    for name in columns:
        schema_copy[name].metadata = {
            "EXISTS_DEFAULT": _get_sentinel(schema_copy[name].dataType)
        }
    return schema_copy


def fail_on_sentinels(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Fail the job if it uses one of ``columns`` from a file missing it. Read ``df`` ``with_sentinel_defaults``."""

    def validate_column(name: str) -> Column:
        error = F.raise_error(
            F.concat("_metadata.file_path", F.lit(f" lacks the column {name}"))
        )
        return F.when(
            _is_sentinel(df[name], df.schema[name].dataType), error
        ).otherwise(df[name])

    return df.withColumns({name: validate_column(name) for name in columns})


def _get_name_normalizer(spark: SparkSession) -> Callable[[str], str]:
    return str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower


def _find_missing_paths(
    expected: Iterable[str], actual: Iterable[str], normalize: Callable[[str], str]
) -> list[str]:
    """Return the ``expected`` field paths missing from ``actual``, omitting those whose parent is also missing."""
    present = {"", *map(normalize, actual)}
    return [
        name
        for name in expected
        if normalize(name) not in present
        and normalize(name.rpartition(".")[0]) in present
    ]


def _read_field_paths(source: pa.NativeFile) -> Iterable[str]:
    try:
        return _field_paths(pa.struct(pq.read_schema(source)))
    except pa.ArrowInvalid:
        return ()


def _field_paths(data_type: pa.DataType, prefix: str = "") -> Iterator[str]:
    """Recursively yield the dotted path of every field. Arrays and maps do not add a path segment."""
    if pa.types.is_struct(data_type):
        for field in data_type:
            yield prefix + field.name
            yield from _field_paths(field.type, f"{prefix}{field.name}.")
    elif pa.types.is_nested(data_type):
        yield from _field_paths(
            data_type.item_type if pa.types.is_map(data_type) else data_type.value_type,
            prefix,
        )


def _get_sentinel(data_type: DataType) -> str:
    match data_type:
        case MapType():
            return f"map({_get_sentinel(data_type.keyType)}, {_get_sentinel(data_type.valueType)})"
        case ArrayType():
            return f"array({_get_sentinel(data_type.elementType)})"
    return _SENTINELS[data_type.simpleString()]


def _is_sentinel(value: Column, data_type: DataType) -> Column:
    match data_type:
        case MapType():
            return _is_sentinel(F.get(F.map_values(value), 0), data_type.valueType)
        case ArrayType():
            return _is_sentinel(F.get(value, 0), data_type.elementType)
    return value == F.expr(_SENTINELS[data_type.simpleString()])
