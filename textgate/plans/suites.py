"""Queries on word list test suites and their benchmark timings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.analysis import latency, suites
from textgate.jobs.benchmarks import compare_matchers, summarize_timings
from textgate.jobs.suites import check_suites, load_patterns, run_suites
from textgate.models.latency import fit_power_laws
from textgate.sources.suites import (
    SAMPLE_ARGUMENTS,
    parse_suites,
    suite_samples,
    compute_suite_sizes,
)
from textgate.sources.tables import read_table
from textgate.storage.scratch import new_scratch_path


def _read_suite_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "suite_files")


def _read_hook_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hook_timings")


def check_suite_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suite file's validation status: ``ok`` or the failure reason."""
    checked_suites = check_suites(
        _read_suite_files_table(spark, data_dir), new_scratch_path(spark, "suites")
    )
    return checked_suites.select("suite_id", "file_path", "status")


def load_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct lowercased patterns for each word list in the valid suites."""
    return load_patterns(
        _read_suite_files_table(spark, data_dir), new_scratch_path(spark, "suites")
    )


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled samples from valid suites as requests, with one column per argument."""
    samples = suite_samples(
        check_suites(
            _read_suite_files_table(spark, data_dir), new_scratch_path(spark, "suites")
        )
    )
    return samples.withColumns(
        {f"arg_{name}": F.col("args")[name] for name in SAMPLE_ARGUMENTS}
    ).drop("args")


def suite_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual case-insensitive verdicts for each list and sample in the valid suites."""
    return suites.suite_verdicts(
        parse_suites(_read_suite_files_table(spark, data_dir)), suites.IGNORE_CASE
    ).drop("behaviour")


def validate_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each suite passes under case-sensitive and case-insensitive matching."""
    return run_suites(
        _read_suite_files_table(spark, data_dir), new_scratch_path(spark, "suites")
    ).drop("file_path", "status")


def workload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the word count and sample lengths of each valid suite."""
    return suites.summarize_workloads(
        parse_suites(_read_suite_files_table(spark, data_dir))
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency statistics per machine, suite, matcher, list and sample."""
    statistics, _ = summarize_timings(
        _read_hook_timings(spark, data_dir), new_scratch_path(spark, "benchmark")
    )
    return statistics.drop("exact_total_us")


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each matcher's median, p99 and total time per machine and suite, with speedups over the baseline."""
    return compare_matchers(
        _read_hook_timings(spark, data_dir),
        _read_suite_files_table(spark, data_dir),
        new_scratch_path(spark, "benchmark"),
    )


def matcher_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latency of the interpreted and native matcher families on each machine type."""
    return latency.compare_matcher_families(_read_hook_timings(spark, data_dir))


def fastest_matcher_by_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each matcher is the fastest at each list size."""
    return latency.count_wins_by_list_size(
        _read_hook_timings(spark, data_dir),
        compute_suite_sizes(parse_suites(_read_suite_files_table(spark, data_dir))),
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per matcher and machine type."""
    return latency.estimate_quantiles(_read_hook_timings(spark, data_dir))


def fit_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law for each matcher's latency as a function of list size and text length."""
    return fit_power_laws(
        _read_hook_timings(spark, data_dir),
        compute_suite_sizes(parse_suites(_read_suite_files_table(spark, data_dir))),
    )
