"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage selects only ``DOCUMENT_COLUMNS``, so extra columns are dropped and cannot collide with its working columns.
All columns are nullable, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.llm.decontamination import with_benchmark_matches
from textgate.llm.frames import WORD_PATTERN, stage
from textgate.llm.jaccard_join import deduplicate_by_group, similarity_groups
from textgate.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from textgate.llm.mixing import build_mixed_texts
from textgate.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    QUALITY_THRESHOLD,
    read_corpus_table,
    plan_production_mix,
    read_training_labels,
)
from textgate.llm.rule_ensemble import fit_rule_ensemble, with_quality_score

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score, using a rule ensemble trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If training yields no
    rules, the model cannot distinguish between documents, so all are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_rule_ensemble(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "quality"),
    )
    if not model.weights:
        return docs
    return (
        with_quality_score(docs, model)
        .filter(F.col("score") >= QUALITY_THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate boilerplate lines, keeping the first occurrence so that heavily duplicated text retains one copy.

    Documents left with no words are dropped, and ``n_chars`` is recomputed for modified texts. Null and empty texts
    pass through unchanged. Duplicate rows count as one document and get the same result.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    cleaned_df = apply_bitmaps(
        docs,
        build_keep_bitmaps(
            docs, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=True
        ),
    )
    is_unchanged = F.col("n_dropped") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` (nulls first) in each connected component of near-duplicate documents.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Duplicate rows are
    reduced to one. Texts with no words never match and are all kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return deduplicate_by_group(docs, similarity_groups(docs, width=5, similarity=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Rows are checked independently; null and empty texts are kept."""
    matches_df = with_benchmark_matches(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return matches_df.filter(F.size("matches") == 0).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per document segment in a block. Read it in ``slot``, ``position`` order.

    Null is treated as a separate source, duplicate rows count separately, and texts with no words produce no segments.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return build_mixed_texts(docs, plan_production_mix(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), arguments.data
    ).write.parquet(arguments.output)
