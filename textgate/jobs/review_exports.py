"""Jobs that export logged requests for re-review, and reviewed requests as test suites."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgate.analysis.feeds import find_retroactive_hits
from textgate.functions.arrays import is_non_empty
from textgate.functions.matching import Words
from textgate.functions.timeslots import utc_day
from textgate.operators.bloom import BloomFilter
from textgate.operators.request_log import (
    drop_copies,
    latest_labels,
    prefilter_reviewed_requests,
    request_strings,
)
from textgate.sources.suites import parse_suites, read_suite_files
from textgate.sources.tables import collect_configuration
from textgate.storage import folders
from textgate.storage.outputs import UNMARKED, new_version, publish
from textgate.storage.scratch import materialize


def queue_for_rereview(
    requests: DataFrame, phrases: DataFrame, output: str
) -> DataFrame:
    """Write the full, deduplicated requests from ``find_retroactive_hits``, prefiltering to avoid shuffling other payloads."""
    hits = materialize(find_retroactive_hits(requests, phrases))
    candidates = BloomFilter(hits, F.xxhash64("request_id"), hits.count()).sift(
        requests
    )
    return publish(drop_copies(candidates).join(hits, "request_id"), output)


def export_suites(
    requests: DataFrame, reviews: DataFrame, list_name: str, words: Words, output: str
) -> DataFrame:
    """Write one suite file per tenant and UTC day, and return the suites after reading back and validating them.

    Each reviewed request with at least one string becomes a sample: its id as the name, its newline-joined strings, and
    its latest label. Samples are ordered by ``received_at``, then id. Each file also records ``tenant_id`` and ``day``.
    Samples are sorted on disk and streamed to the file one per line, so no single row holds an entire suite.
    """
    payloads = drop_copies(
        prefilter_reviewed_requests(requests, reviews).select(
            "request_id", "received_at", "tenant_id", "args"
        )
    )
    labelled = payloads.join(latest_labels(reviews), "request_id").withColumn(
        "strings", request_strings()
    )
    sample = F.struct(
        F.col("request_id").cast("string").alias("name"),
        F.array_join("strings", "\n").alias("text"),
        F.col("label").alias("should_block"),
    )
    suite_metadata = F.to_json(
        F.struct("tenant_id", utc_day("received_at").alias("day"))
    )
    order_cols = ["received_at", "request_id"]
    samples = labelled.filter(is_non_empty("strings")).withColumns(
        {"about": suite_metadata, "sample": F.to_json(sample)}
    )

    if isinstance(words, DataFrame):
        words = [
            word
            for _, word in sorted(
                collect_configuration(words, "the words that every suite repeats")
            )
        ]
    word_lists_json = json.dumps([{"name": list_name, "words": list(words)}])
    header = F.concat(
        F.rtrim("about", F.lit("}")),
        F.lit(f',"deny_word_lists":{word_lists_json},"sample_texts":[\n'),
    )
    suite_window = Window.partitionBy("suite").orderBy(*order_cols)
    line = F.concat(
        F.when(F.lag("suite").over(suite_window).isNull(), header).otherwise(""),
        "sample",
        F.when(F.lead("suite").over(suite_window).isNull(), "]}").otherwise(","),
    )
    lines = (
        samples.withColumn("suite", F.md5("about"))
        .withColumn("line", line)
        .sortWithinPartitions("suite", *order_cols)
    )
    spark = requests.sparkSession
    with new_version(spark, output) as folder:
        lines.select("suite", "line").write.options(**UNMARKED).partitionBy(
            "suite"
        ).text(folder)
        folders.change_suffixes(spark, folder, "*/part-*", ".json")
    files = read_suite_files(spark, folder)
    return parse_suites(
        files.select(
            "*",
            F.inline(F.array(F.from_json("file_text", "tenant_id string, day date"))),
        )
    )
