"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.llm import personal_data, secret_scan
from textgate.llm.decontamination import with_benchmark_matches
from textgate.llm.frames import WORD_PATTERN
from textgate.llm.jaccard_join import similarity_groups
from textgate.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from textgate.llm.mixing import MixPlan, cyclic_weights, plan_mix, count_sampled_words
from textgate.llm.periodic_runs import with_periodic_runs
from textgate.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    fit_ngram_model,
)
from textgate.llm.rule_ensemble import fit_rule_ensemble, with_quality_score
from textgate.llm.spans import span_summary
from textgate.llm.token_counts import PrefixCounter, with_token_counts
from textgate.llm.toxicity import fit_toxicity_model, with_toxicity
from textgate.llm.warc import (
    ORIGINAL_PAGE_FIELD,
    PAGE_FIELD,
    read_archives,
    write_archives,
)
from textgate.storage.scratch import new_scratch_path

# Minimum scores for classifying a document as good quality or as toxic.
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3

# A line that appears in at least this many documents is treated as boilerplate.
BOILERPLATE_MIN_DOCUMENTS = 10

# The model's tokenizer file (relative to TOKENIZER_DIR) and its context length in tokens.
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split excluded from training. Null IDs are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the labels table as ``(doc_id, label)``, excluding held-out documents."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the word count of ``docs``, with cyclic weights 3, 1, 2 and at most two epochs per source."""
    return plan_mix(docs, cyclic_weights((3, 1, 2)), budget=1.5, max_epochs=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and its results from the fixed thresholds and the n-gram quality model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = apply_quality_rules(
        docs, fit_ngram_model(docs, read_training_labels(spark, data_dir, "quality"))
    )
    return scored_df.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "probability"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all boilerplate lines and return each document's line counts and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned_df = apply_bitmaps(
        docs,
        build_keep_bitmaps(
            docs, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=False
        ),
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    groups_df = similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "linked")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    page_id, refers_to = (
        F.try_element_at("fields", F.lit(name.lower())).cast("bigint")
        for name in (PAGE_FIELD, ORIGINAL_PAGE_FIELD)
    )
    return read_archives(spark, archive_dir).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII spans, whether matched by a detector or inferred from context."""
    spans_df = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return spans_df.select(
        "doc_id", *span_summary(F.col("spans"), list(personal_data.PII_DETECTORS))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, reporting the matched items and the minimum edit distance."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with the rule ensemble."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_rule_ensemble(docs, read_training_labels(spark, data_dir, "quality"))
    return with_quality_score(docs, model).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and classify it using both the fixed and per-language thresholds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return with_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "threshold", "flagged"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words the production mix samples from each document, along with its source's size and target."""
    return count_sampled_words(
        plan_production_mix(read_corpus_table(spark, data_dir, "documents"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's credential spans, whether matched by a detector or flagged by entropy."""
    secrets_df = secret_scan.with_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return secrets_df.select(
        "doc_id", *span_summary(F.col("secrets"), list(secret_scan.SECRET_DETECTORS))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many of its characters fit in the model's context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = with_token_counts(
        docs, PrefixCounter(TOKENIZER_FILE), budget=CONTEXT_TOKENS
    )
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", over_limit, "chars_within_budget"
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of its runs and collapsed text."""
    keyed_runs = F.transform(
        "runs",
        lambda run: F.struct(-run.length, run.start, run.period, run.alias("run")),
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    collapsed_words = F.regexp_extract_all(
        F.coalesce("collapsed", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    runs_df = with_periodic_runs(docs, min_exponent=4, min_length=6)
    return runs_df.withColumn("longest", F.array_min(keyed_runs)["run"]).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(collapsed_words, " "), 256).alias("collapsed_sha256"),
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
