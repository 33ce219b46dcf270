"""Read word list test suites. Each suite is a JSON file with word lists and labelled sample texts to test them on.

::

    {"deny_word_lists": [{"name": "...", "words": ["..."]}],
     "sample_texts": [{"name": "...", "text": "...", "should_block": true}]}

Names are not unique, so lists and samples are identified by their 0-based positions in the file.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.arrays import array_sum, bind_once
from textgate.functions.json_text import extract_from_json
from textgate.sources.tables import read_parquet
from textgate.storage import folders

# Prompt ID used for sample requests, and the arguments that are each set to the sample text.
SAMPLE_PROMPT = "benchmark_test"
SAMPLE_ARGUMENTS = ("text", "system", "other")

_SUITE_TYPE = """struct<
    status:string,
    lists:array<struct<name:string, words:array<string>>>,
    samples:array<struct<name:string, text:string, should_block:boolean>>>"""


def read_suite_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``*.json`` file under ``folder`` as ``(suite_id, file_path, file_text)``. The ID is a hash of the path.

    A path ending in ``.parquet`` is read as a table that already has this schema.
    """
    if folder.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, folder, "suite_files")
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    texts_df = files_df.select(
        "path", F.col("content").cast("string").alias("file_text")
    )
    # Spark lists empty files but returns no rows for them. Add them back so they are reported like other invalid files.
    if files_df.count() < len(input_files := files_df._jdf.inputFiles()):
        path = F.regexp_replace(
            F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))),
            "^([^:]*):///",
            "$1:/",
        )
        empty_files_df = (
            folders.uris_to_df(spark, input_files)
            .select(path.alias("path"))
            .join(files_df, "path", "left_anti")
        )
        texts_df = texts_df.unionByName(
            empty_files_df.withColumn("file_text", F.lit(""))
        )
    return texts_df.select(
        F.xxhash64("path").alias("suite_id"),
        F.col("path").alias("file_path"),
        "file_text",
    )


def parse_suites(files_df: DataFrame) -> DataFrame:
    """Validate each file against the suite schema, adding ``status`` and, if it is ``ok``, ``lists`` and ``samples``.

    The error statuses are, in the order checked, ``unreadable``, ``missing_section``, ``bad_list`` and
    ``bad_sample``. Types are not coerced: the number 404 is not a valid word, and ``should_block`` is true only for
    JSON ``true``. ``file_text`` is retained only for invalid files.
    """
    parsed_df = files_df.withColumn(
        "suite", extract_from_json("file_text", _parse_suite, _SUITE_TYPE)
    )
    status = F.coalesce("suite.status", F.lit("unreadable"))
    return parsed_df.select(
        *files_df.drop("file_text").columns,
        F.when(status != "ok", F.col("file_text")).alias("file_text"),
        status.alias("status"),
        "suite.lists",
        "suite.samples",
    )


def filter_valid_suites(suites_df: DataFrame) -> DataFrame:
    """Return the parsed suites that passed validation."""
    return suites_df.filter(F.col("status") == "ok")


def extract_suite_patterns(suites_df: DataFrame) -> DataFrame:
    """Return one row per list and distinct lowercased ``pattern``, with its first occurrence's position and spelling.

    An empty list yields one row with null ``word_pos``, ``word`` and ``pattern``. No shuffle is required.
    """

    def to_pattern_struct(word: Column, pos: Column) -> Column:
        return F.struct(
            F.lower(word).alias("pattern"), pos.alias("word_pos"), word.alias("word")
        )

    def deduplicate_sorted(words: Column) -> Column:
        return F.filter(
            words,
            lambda word, pos: ~word["pattern"].eqNullSafe(
                F.get(words, pos - 1)["pattern"]
            ),
        )

    lists_df = suites_df.select(
        "suite_id", F.posexplode("lists").alias("list_pos", "list")
    )
    patterns = F.inline_outer(
        bind_once(
            F.sort_array(F.transform("list.words", to_pattern_struct)),
            deduplicate_sorted,
        )
    )
    patterns_df = lists_df.select(
        "suite_id", "list_pos", F.col("list.name").alias("list_name"), patterns
    )
    return patterns_df.select(
        "suite_id", "list_pos", "list_name", "word_pos", "word", "pattern"
    )


def suite_samples(suites_df: DataFrame) -> DataFrame:
    """Build one labelled gate request per sample, with ``args`` mapping each sample argument to the sample text."""
    samples_df = suites_df.select(
        "suite_id", F.posexplode("samples").alias("sample_pos", "sample")
    )
    texts = F.array_repeat("sample.text", len(SAMPLE_ARGUMENTS))
    return samples_df.select(
        "suite_id",
        "sample_pos",
        F.col("sample.name").alias("sample_name"),
        "sample.should_block",
        F.lit(SAMPLE_PROMPT).alias("prompt_id"),
        F.map_from_arrays(F.lit(list(SAMPLE_ARGUMENTS)), texts).alias("args"),
    )


def compute_suite_sizes(suites_df: DataFrame) -> DataFrame:
    """Compute ``list_sizes`` (in words), ``text_lengths`` (in code points) and ``word_count`` for each valid suite."""
    sizes_df = filter_valid_suites(suites_df).select(
        "suite_id",
        F.transform(
            "lists", lambda word_list: F.size(word_list["words"]).cast("bigint")
        ).alias("list_sizes"),
        F.transform(
            "samples", lambda sample: F.length(sample["text"]).cast("bigint")
        ).alias("text_lengths"),
    )
    return sizes_df.withColumn("word_count", array_sum("list_sizes"))


def _parse_suite(document: Any) -> tuple:
    if not _has_typed_fields(document, deny_word_lists=list, sample_texts=list):
        return "missing_section", None, None
    lists = document["deny_word_lists"]
    samples = document["sample_texts"]
    if not all(map(_is_word_list, lists)):
        return "bad_list", None, None
    if not all(_has_typed_fields(sample, name=str, text=str) for sample in samples):
        return "bad_sample", None, None
    return (
        "ok",
        [(item["name"], item["words"]) for item in lists],
        [
            (item["name"], item["text"], item.get("should_block") is True)
            for item in samples
        ],
    )


def _is_word_list(item: Any) -> bool:
    return _has_typed_fields(item, name=str, words=list) and all(
        isinstance(word, str) and word for word in item["words"]
    )


def _has_typed_fields(item: Any, **fields: type) -> bool:
    return isinstance(item, dict) and all(
        isinstance(item.get(name), field_type) for name, field_type in fields.items()
    )
