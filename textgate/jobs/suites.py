"""Load and run directories of test suites. Invalid files are quarantined without failing the job."""

import logging

from pyspark.sql import DataFrame

from textgate.analysis.suites import (
    SUITE_BEHAVIOURS,
    summarize_suite_results,
    suite_verdicts,
)
from textgate.sources.suites import parse_suites, extract_suite_patterns
from textgate.storage.outputs import publish
from textgate.storage.scratch import materialize

log = logging.getLogger(__name__)


def check_suites(files: DataFrame, output: str) -> DataFrame:
    """Parse every file once, and write the path, text and status of invalid files to ``<output>/quarantine``."""
    suites = materialize(parse_suites(files))
    invalid_suites = suites.filter("status != 'ok'").select(
        "suite_id", "file_path", "file_text", "status"
    )
    if count := publish(invalid_suites, f"{output}/quarantine").count():
        log.warning("%d suite files cannot be used; see %s/quarantine", count, output)
    return suites


def load_patterns(files: DataFrame, output: str) -> DataFrame:
    """Write the validated, lowercased word lists from the valid files to ``<output>/patterns``."""
    return publish(
        extract_suite_patterns(check_suites(files, output)), f"{output}/patterns"
    )


def run_suites(files: DataFrame, output: str) -> DataFrame:
    """Run every suite case-sensitively and case-insensitively, and return the ``summarize_suite_results`` summary.

    Combinations whose verdict differs from the expected one are written to ``<output>/mismatches``.
    """
    suites = check_suites(files, output)
    verdicts = suite_verdicts(suites, *SUITE_BEHAVIOURS)
    mismatches = publish(
        verdicts.filter("not matches_expected"), f"{output}/mismatches"
    )
    return summarize_suite_results(suites, mismatches)
