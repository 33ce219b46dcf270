from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    labels,
    prose,
    make_quality_examples,
    split_words,
)
from tests.support import rows
from textgate.llm.frames import stage
from textgate.sources.tables import create_local_df

FOOTER = prose(901, 8)
ITEM = prose(902, 30)
ORIGINAL = prose(903, 200)
VIRAL = prose(904, 90)
LONG = prose(909, 60_000)
INJECTED_DOCS = {
    1000: junk(1000, 100),
    **{1100 + number: f"{prose(1100 + number, 80)}\n{FOOTER}" for number in range(10)},
    1200: ORIGINAL,
    1201: ORIGINAL,
    1202: f"{ORIGINAL} {prose(905, 9)}",
    1300: f"{prose(906, 50)} {ITEM}",
    **dict.fromkeys(range(1400, 1412), VIRAL),
}


def count_words(texts):
    return sum(len(split_words(text)) for text in texts)


def write_corpus(spark, output_dir, docs, quality_labels):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels(spark, quality_labels).withColumnRenamed("label", "quality").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_local_df(spark, [(0, ITEM)], "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts, quality_labels = make_quality_examples(0, 300)
    docs = documents(
        spark, [*texts, *INJECTED_DOCS.values()], ids=[*range(300), *INJECTED_DOCS]
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, quality_labels)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, function in corpus_pipeline.STAGES[:-1]:
        output_df = stage(function(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in rows(
                    docs.join(output_df, "doc_id", "left_anti"), "doc_id"
                )
            ]
        )
        docs = output_df
    assert removed_ids == [
        [*range(0, 300, 5), 1000],
        list(range(1401, 1412)),
        [1201, 1202],
        [1300],
    ]
    assert rows(docs.filter(F.col("text").contains(FOOTER)), "doc_id") == [(1100,)]
    assert docs.filter("n_chars != length(text)").isEmpty()

    texts = dict(rows(docs, "doc_id", "text"))
    text_by_doc_epoch = defaultdict(str)
    for chunk in (
        corpus_pipeline.run(spark, data_dir).orderBy("slot", "position").collect()
    ):
        text_by_doc_epoch[chunk.doc_id, chunk.epoch] += chunk.text
    assert all(
        texts[doc_id].startswith(text)
        for (doc_id, _), text in text_by_doc_epoch.items()
    )
    assert count_words(text_by_doc_epoch.values()) == pytest.approx(
        1.5 * count_words(texts.values()), abs=0.5
    )


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_stages_handle_nulls_duplicates_long_texts_and_column_collisions(
    spark, data_dir, name, function
):
    texts = [*EDGE_CASE_TEXTS, LONG, ORIGINAL, ORIGINAL]
    nulls = [None] * len(texts)
    docs = documents(spark, texts, ids=nulls, langs=nulls, sources=nulls)
    colliding_columns = {
        column: F.lit("x")
        for column in ("score", "document", "n_dropped", "matches", "slot")
    }
    input_df = docs.withColumns(
        colliding_columns | {"n_chars": F.lit(None).cast("bigint")}
    )
    output_texts = [
        text for (text,) in rows(function(spark, input_df, data_dir), "text")
    ]
    if name == "source_mixing":
        assert count_words(output_texts) == pytest.approx(
            1.5 * count_words(texts), abs=0.5
        )
    elif name == "quality_classifier":
        assert output_texts.count(ORIGINAL) == 2 and (None in output_texts) == (
            "" in output_texts
        )
    else:
        assert set(output_texts) == set(texts) and output_texts.count(ORIGINAL) == (
            1 if name == "ngram_jaccard_join" else 2
        )


def test_quality_filter_drops_nothing_without_labels(spark, tmp_path):
    docs = documents(spark, [ORIGINAL])
    assert (
        corpus_pipeline.drop_low_quality(
            spark, docs, write_corpus(spark, tmp_path, docs, [])
        ).count()
        == 1
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []), [])
        ).count()
        == 0
    )


def test_quality_filter_threshold_is_inclusive(spark, data_dir, monkeypatch):
    score = F.when(F.col("doc_id") == 1, corpus_pipeline.QUALITY_THRESHOLD).otherwise(
        corpus_pipeline.QUALITY_THRESHOLD - 1e-15
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "with_quality_score",
        lambda docs, model: docs.withColumn("score", score),
    )
    assert rows(
        corpus_pipeline.drop_low_quality(spark, documents(spark, ["a", "b"]), data_dir),
        "doc_id",
    ) == [(1,)]
