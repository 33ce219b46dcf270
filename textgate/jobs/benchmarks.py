"""Aggregate raw call timings into a matcher comparison report."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.analysis.latency import (
    BASELINE_MATCHER,
    compute_combination_stats,
    matcher_comparison,
)
from textgate.sources.suites import parse_suites, compute_suite_sizes
from textgate.storage.outputs import publish

log = logging.getLogger(__name__)


def summarize_timings(timings: DataFrame, output: str) -> tuple[DataFrame, float]:
    """Write each combination's statistics to ``<output>/combinations``; return them and the unrounded grand total."""
    stats = publish(compute_combination_stats(timings), f"{output}/combinations")
    total_us = stats.agg(F.sum("exact_total_us")).first()[0] or 0.0
    log.info("all timed calls together took %r microseconds", total_us)
    return stats, total_us


def compare_matchers(
    timings: DataFrame,
    suite_files: DataFrame,
    output: str,
    *,
    baseline: str = BASELINE_MATCHER,
) -> DataFrame:
    """Run ``summarize_timings``, then write each matcher's metrics and speedups to ``<output>/comparison``."""
    stats, _ = summarize_timings(timings, output)
    comparison = matcher_comparison(
        stats, compute_suite_sizes(parse_suites(suite_files)), baseline=baseline
    )
    return publish(comparison, f"{output}/comparison")
