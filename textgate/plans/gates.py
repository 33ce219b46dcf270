"""Batch queries that run the gate on the request log and persist the results."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.functions.timeslots import DAY, utc_day
from textgate.jobs.gates import (
    write_by_verdict,
    run_file_gate,
    run_flat_gate,
    run_gate,
    run_policy_gate,
    run_redaction,
)
from textgate.jobs.quarantine import Quarantine
from textgate.jobs.verdict_store import VerdictStore
from textgate.operators.gate import Behaviour, gate
from textgate.operators.policies import AUDIT
from textgate.plans.inputs import (
    CANDIDATE_LIST,
    load_configured_policies,
    listed_words,
    read_request_log,
    read_review_log,
)
from textgate.sources.gateway_config import load_policies, read_config
from textgate.sources.tables import read_table
from textgate.storage.scratch import new_scratch_path

INCREMENTS = 3

# Per-policy overrides of the default behaviour or hook, used by the mixed configuration.
POLICY_SETTINGS = {
    "incident": {"hooks": ["tool_pre_invoke"]},
    "house_rules": {"behaviour": Behaviour.LOWER_FLAT},
    "slang_trial": {"behaviour": Behaviour.LOWER_FLAT},
    "worst_words": {"behaviour": Behaviour.EXACT_FLAT},
    "brand_watch": {"behaviour": Behaviour.EXACT_FLAT},
}


def gate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate requests with the main list, write accepted and rejected rows separately, and return all verdicts."""
    words = listed_words(spark, data_dir)
    output_df = run_gate(
        read_request_log(spark, data_dir), words, new_scratch_path(spark, "gate")
    )
    violation_cols = [
        f"violation.{field}" for field in ("code", "reason", "description")
    ]
    return output_df.select(
        "request_id",
        "prompt_id",
        "args",
        "readable",
        "continue_processing",
        *violation_cols,
    )


def gate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate forms with the main list, write accepted and rejected rows separately, and return all verdicts."""
    verdicts_df = gate(
        read_table(spark, data_dir, "form_requests"), listed_words(spark, data_dir)
    )
    output_df = write_by_verdict(verdicts_df, new_scratch_path(spark, "form-gate"))
    return output_df.select(
        "form_id", "continue_processing", "violation.code", "verdict"
    )


def gate_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the raw request files and return the outcome for each line."""
    words = listed_words(spark, data_dir)
    output_df = run_file_gate(
        read_table(spark, data_dir, "request_lines"),
        words,
        new_scratch_path(spark, "file-gate"),
    )
    return output_df.select("line_id", "file_name", "prompt_id", "outcome")


def gate_exact_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's verdict and blocking argument, matching top-level arguments case-sensitively."""
    return _run_flat_gate(spark, data_dir, case_sensitive=True)


def gate_lower_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's verdict and blocking argument, matching top-level arguments case-insensitively."""
    return _run_flat_gate(spark, data_dir, case_sensitive=False)


def _run_flat_gate(
    spark: SparkSession, data_dir: str, case_sensitive: bool
) -> DataFrame:
    words = listed_words(spark, data_dir)
    output_path = new_scratch_path(spark, "flat-gate")
    output_df = run_flat_gate(
        read_request_log(spark, data_dir),
        words,
        output_path,
        case_sensitive=case_sensitive,
    )
    return output_df.select("request_id", "continue_processing", "blocked_key")


def gate_by_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's blocking policy, the block message, and the permissive policies that flagged it."""
    policies = load_configured_policies(spark, data_dir)
    output_df = run_policy_gate(
        read_request_log(spark, data_dir),
        policies,
        new_scratch_path(spark, "policy-gate"),
    )
    return output_df.filter(F.col("output") != AUDIT).select(
        "request_id", "blocked_by", "flagged_by", "message"
    )


def gate_mixed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's blocking and flagging policies, with per-policy behaviour and hook overrides applied."""
    policies = load_policies(
        read_config(spark, data_dir).with_settings(POLICY_SETTINGS)
    )
    output_df = run_policy_gate(
        read_request_log(spark, data_dir),
        policies,
        new_scratch_path(spark, "policy-gate"),
    )
    return output_df.filter(F.col("output") != AUDIT).select(
        "request_id", "blocked_by", "flagged_by"
    )


def redact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask words from the main list in each logged request. Unreadable requests get null ``redacted_args``."""
    words = listed_words(spark, data_dir)
    output_df = run_redaction(
        read_request_log(spark, data_dir), words, new_scratch_path(spark, "redaction")
    )
    redacted_args = F.when(F.col("output") == "passed", F.col("args"))
    return output_df.select(
        "request_id", "outcome", redacted_args.alias("redacted_args"), "masked"
    )


def settle_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all reviews incrementally in whole-day batches and return the log of quarantine status changes."""
    words = listed_words(spark, data_dir)
    reviews_df = read_review_log(spark, data_dir)
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.admit(read_request_log(spark, data_dir), words, "all")
    for _, end_date in _split_date_ranges(reviews_df, "reviewed_at"):
        quarantine.settle(reviews_df, end_date)
    return quarantine.moves()


def _split_date_ranges(
    df: DataFrame, timestamp_col: str
) -> Iterator[tuple[date, date]]:
    """Yield up to ``INCREMENTS`` inclusive (start, end) UTC date ranges that cover ``timestamp_col``."""
    start_date, max_date = df.agg(
        utc_day(F.min(timestamp_col)), utc_day(F.max(timestamp_col))
    ).first()
    if start_date is not None:
        interval = ((max_date - start_date).days // INCREMENTS + 1) * DAY
        while start_date <= max_date:
            yield start_date, min(start_date + interval - DAY, max_date)
            start_date += interval


def upsert_daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full log incrementally in whole-day batches of ``logged_at`` and return the stored daily totals."""
    words = listed_words(spark, data_dir)
    requests_df = read_request_log(spark, data_dir)
    store = VerdictStore(spark, new_scratch_path(spark, "verdicts"))
    for start_date, end_date in _split_date_ranges(requests_df, "logged_at"):
        store.load_days(requests_df, words, start_date, end_date)
    return store.daily_totals.read()


def rescreen_after_list_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored verdicts that change when the candidate list replaces the main list."""
    old_words = listed_words(spark, data_dir)
    new_words = listed_words(spark, data_dir, CANDIDATE_LIST)
    requests_df = read_request_log(spark, data_dir)
    store = VerdictStore(spark, new_scratch_path(spark, "verdicts"))
    store.load(requests_df, old_words, "all")
    return store.revise(requests_df, new_words, CANDIDATE_LIST).select(
        "request_id", "tenant_id", "change"
    )
