"""Queries that evaluate verdicts against human labels and train models on those labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.analysis import reviews
from textgate.jobs.review_exports import export_suites
from textgate.jobs.scoring import score_abuse, score_false_blocks
from textgate.models.themes import assign_quarantine_themes
from textgate.operators.bloom import BloomFilter
from textgate.operators.screen import flag
from textgate.plans.inputs import (
    INSULTS,
    MAIN_LIST,
    listed_words,
    read_request_log,
    read_review_log,
)
from textgate.sources.tables import read_table
from textgate.sources.word_lists import load_lists
from textgate.storage.scratch import new_scratch_path

# Models are trained on requests received before this timestamp and score the rest.
TRAINING_CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)


def evaluate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each combination of word list and gate behaviour."""
    word_lists = load_lists(read_table(spark, data_dir, "word_lists"))
    return reviews.compute_confusion_counts(
        read_request_log(spark, data_dir), word_lists, read_review_log(spark, data_dir)
    )


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled documents that are false positives or false negatives for the ``INSULTS`` list."""
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("toxic") == 1).alias("should_block")
    )
    bloom_filter = BloomFilter(labels_df, F.xxhash64("doc_id"))
    documents_df = bloom_filter.sift(read_table(spark, data_dir, "documents"))
    return reviews.mismatches(flag(documents_df, "text", INSULTS), labels_df, "doc_id")


def behaviour_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose verdict under the main list differs between gate behaviours."""
    return reviews.find_behaviour_differences(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified random sample of ten unreviewed requests per tenant and verdict."""
    words = listed_words(spark, data_dir)
    return reviews.sample_for_review(
        read_request_log(spark, data_dir), words, read_review_log(spark, data_dir)
    )


def export_review_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviewed requests and the main list as suite files, and return the samples read back from them."""
    words = listed_words(spark, data_dir)
    output_path = new_scratch_path(spark, "review-suites")
    suites_df = export_suites(
        read_request_log(spark, data_dir),
        read_review_log(spark, data_dir),
        MAIN_LIST,
        words,
        output_path,
    )
    with_word_count_df = suites_df.withColumn(
        "word_count", F.size(F.flatten("lists.words")).cast("bigint")
    )
    samples_df = with_word_count_df.select(
        "tenant_id",
        "day",
        "word_count",
        F.posexplode("samples").alias("sample_pos", "sample"),
    )
    sample_name = F.col("sample.name").alias("sample_name")
    return samples_df.select(
        "tenant_id",
        "day",
        "sample_pos",
        sample_name,
        "sample.text",
        "sample.should_block",
        "word_count",
    )


def suggest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words that are overrepresented in the abusive requests missed by the main list."""
    words = listed_words(spark, data_dir)
    return reviews.suggested_words(
        read_request_log(spark, data_dir), words, read_review_log(spark, data_dir)
    )


def learn_block_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and score each request after the cutoff on whether it should be blocked."""
    output_path = new_scratch_path(spark, "block-score")
    return score_abuse(
        read_request_log(spark, data_dir),
        read_review_log(spark, data_dir),
        TRAINING_CUTOFF,
        output_path,
    )


def rank_false_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and score each request after the cutoff that matches the main list as a possible false positive."""
    words = listed_words(spark, data_dir)
    output_path = new_scratch_path(spark, "false-blocks")
    return score_false_blocks(
        read_request_log(spark, data_dir),
        words,
        read_review_log(spark, data_dir),
        TRAINING_CUTOFF,
        output_path,
    )


def cluster_rejected_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the requests rejected by the main list, returning each with its theme, theme size and top terms."""
    return assign_quarantine_themes(
        read_request_log(spark, data_dir), listed_words(spark, data_dir)
    )
