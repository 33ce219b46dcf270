import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, documents
from tests.support import rows, settings
from textgate.llm.line_dedup import apply_bitmaps, build_keep_bitmaps

LINES = [
    "Home",
    " home\t",
    "HOME\r",
    "É",
    "é",
    "",
    " ",
    "ab",
    *(f"line {i}" for i in range(60)),
]


def reference_dedup_lines(texts, min_documents, keep_first, min_length):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = [(text or "").split("\n") for text in texts]
    occurrences_by_key = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for position, line in enumerate(lines):
            occurrences_by_key[normalize_line(line)].append((doc_id, position))
    dropped_occurrences = {
        occurrence
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= min_length and len(dict(occurrences)) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    for doc_id, lines in enumerate(lines_by_doc):
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped_occurrences
        ]
        yield doc_id, (
            "\n".join(kept_lines) if kept_lines != lines else texts[doc_id]
        ), len(lines), len(lines) - len(kept_lines)


def run_line_dedup(docs, **options):
    return rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs, **options)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
@pytest.mark.parametrize(
    "limits", [(1, True, 1), (10, False, 1), (8, True, 3), (3, False, 0)]
)
def test_matches_brute_force_across_batch_and_partition_boundaries(
    spark, limits, batch_rows
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(LINES, k=rng.randint(1, 12))) for _ in range(90)),
    ]
    options = dict(zip(("min_documents", "keep_first", "min_length"), limits))
    conf_overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert run_line_dedup(documents(spark, texts), **options) == list(
            reference_dedup_lines(texts, *limits)
        )


def test_bitmaps_are_run_length_encoded_and_cover_only_modified_documents(spark):
    bitmaps = build_keep_bitmaps(documents(spark, ["a\nb\nc", "a\nx\ny\nb\nc\nz", "q"]))
    assert [(row.document.doc_id, row.keep_runs) for row in bitmaps.collect()] == [
        (1, [0, 1, 2, 2])
    ]


def test_deduplicates_long_text_without_truncation(spark):
    texts = ["\n".join(f"{i}\nagain" for i in range(40_000)), "39999"]
    assert run_line_dedup(documents(spark, texts)) == list(
        reference_dedup_lines(texts, 1, True, 1)
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    docs = documents(
        spark, ["a\nb", "a\nb", "c\nd", "c\ne", "d\nf"], ids=[1, 1, 2, 2, None]
    )
    line_counts = Counter(
        line
        for _, text, *_ in run_line_dedup(docs, min_documents=2)
        for line in text.split()
    )
    assert line_counts == {"a": 2, "b": 2, "c": 1, "d": 1, "e": 1, "f": 1}
    assert run_line_dedup(docs)[:3] == [
        (None, "d\nf", 2, 0),
        (1, "a\nb", 2, 0),
        (1, "a\nb", 2, 0),
    ]


def test_handles_column_collisions_and_empty_input(spark):
    extra_columns = {
        name: F.lit("mine") for name in ("document", "keep_runs", "position", "n_lines")
    }
    docs = documents(spark, ["a", "a\nb"]).withColumns(extra_columns)
    result = rows(apply_bitmaps(docs, build_keep_bitmaps(docs)), "text", *extra_columns)
    assert result == [
        ("a", "mine", "mine", "mine", 1),
        ("b", "mine", "mine", "mine", 2),
    ]
    assert run_line_dedup(documents(spark, [])) == []
