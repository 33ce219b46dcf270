"""Validate the corpus queries on the supplied tables against reference SQL or held-out labels."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, rows, run_sql, get_reference_sql
from textgate.llm import queries
from textgate.llm.queries import read_corpus_table
from textgate.sources.tables import create_local_df


@pytest.mark.parametrize(
    "query",
    [
        queries.boilerplate_removal,
        queries.near_duplicate_groups,
        queries.archive_round_trip,
    ],
)
def test_exact_queries_match_reference_sql(spark, supplied_data, query):
    assert_tables_equal(
        query(spark, supplied_data).toArrow(),
        run_sql(get_reference_sql(query), supplied_data),
    )


def fraction_where(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def join_held_out_labels(spark, data_dir, query):
    return (
        query(spark, data_dir)
        .filter(queries.held_out())
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )


def test_training_labels_exclude_held_out_split(spark, supplied_data):
    training_df = queries.read_training_labels(spark, supplied_data, "toxic")
    assert rows(
        training_df.select(F.crc32(F.col("doc_id").cast("string")) % 4).distinct()
    ) == [(0,), (1,), (3,)]


def test_quality_verdicts_agree_with_held_out_labels(spark, supplied_data):
    verdicts_df = join_held_out_labels(
        spark, supplied_data, queries.quality_verdicts
    ).filter("n_words >= 20")
    assert fraction_where(verdicts_df, "int(kept) = quality") >= 0.98


def test_quality_scores_agree_with_held_out_labels(spark, supplied_data):
    assert (
        fraction_where(
            join_held_out_labels(spark, supplied_data, queries.quality_scores),
            "predicted = quality",
        )
        >= 0.98
    )


def test_toxicity_scores_agree_with_held_out_labels(spark, data_root):
    scored_df = join_held_out_labels(
        spark, str(data_root / "sf0.1"), queries.toxicity_scores
    )
    confusion = {
        row[:2]: row[2] for row in rows(scored_df.cube("toxic", "predicted").count())
    }
    assert (
        confusion[1, 1] >= 0.85 * confusion[1, None]
        and confusion[0, 0] >= 0.98 * confusion[0, None]
    )


def test_contamination_flags_documents_containing_benchmark_items(spark, supplied_data):
    items = [
        text
        for (text,) in rows(
            read_corpus_table(spark, supplied_data, "benchmark"), "text"
        )
    ]
    texts = rows(read_corpus_table(spark, supplied_data, "documents"), "doc_id", "text")
    verbatim_ids = {
        (doc_id,) for doc_id, text in texts if any(item in text for item in items)
    }
    flagged_ids = set(
        rows(
            queries.benchmark_contamination(spark, supplied_data).filter(
                "contaminated"
            ),
            "doc_id",
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


@pytest.mark.parametrize(
    "query, finding",
    [
        (queries.personal_data_spans, "spans <> ''"),
        (queries.secret_spans, "spans <> ''"),
        (queries.source_mix, "taken > size"),
    ],
)
def test_returns_one_row_per_document_and_flags_only_some(
    spark, supplied_data, query, finding
):
    result = rows(query(spark, supplied_data).selectExpr("doc_id", finding))
    assert [row[:1] for row in result] == rows(
        read_corpus_table(spark, supplied_data, "documents"), "doc_id"
    )
    assert {is_flagged for _, is_flagged in result} == {True, False}


@pytest.mark.parametrize(
    "threshold", [queries.QUALITY_THRESHOLD, queries.TOXICITY_THRESHOLD]
)
def test_prediction_threshold_is_inclusive(spark, threshold):
    scored_df = create_local_df(
        spark,
        [(0, math.nextafter(threshold, 0)), (1, threshold)],
        "doc_id bigint, score double",
    )
    assert rows(
        scored_df.select(*queries._prediction_columns(threshold)), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]
