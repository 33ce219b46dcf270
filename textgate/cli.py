"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf`` and are not set here."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgate.analysis.latency import BASELINE_MATCHER
from textgate.errors import ConfigurationError
from textgate.jobs import benchmarks, gates, suites
from textgate.jobs.list_upkeep import validate_phrase_deliveries
from textgate.jobs.quarantine import Quarantine
from textgate.jobs.verdict_store import VerdictStore
from textgate.operators.gate import Behaviour
from textgate.operators.policies import PolicySet
from textgate.plans.catalog import discover_queries
from textgate.sources.gateway_config import load_policies, read_config
from textgate.sources.request_files import read_request_lines_stream, read_request_lines
from textgate.sources.suites import read_suite_files
from textgate.sources.tables import read_parquet
from textgate.sources.word_lists import load_list, read_word_lists
from textgate.storage.outputs import get_current_path, publish
from textgate.streaming.feeds import reinstate_phrases, retire_phrases, start_feed_gate
from textgate.streaming.gates import start_file_gate, start_gate, start_policy_gate
from textgate.streaming.runtime import await_all, read_arrivals

# Non-zero exit codes.
EXIT_SUITE_FAILED = 1
EXIT_BAD_CONFIGURATION = 2

# These columns are read as null when missing from a request log.
_OPTIONAL_REQUEST_COLUMNS = ("tenant_id", "server_id", "route_path", "user_id")

# Maximum number of failing suites printed to the terminal. The output contains all of them.
_MAX_FAILURES_SHOWN = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("textgate").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"textgate {args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        return args.run(spark, args) or 0
    except ConfigurationError as error:
        print(f"textgate: {error}", file=sys.stderr)
        return EXIT_BAD_CONFIGURATION


def _run_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a request log against one list, and write accepted and rejected requests apart."""
    words = _load_words(spark, args)
    output_df = gates.run_gate(
        _requests(spark, args), words, args.output, behaviour=args.behaviour
    )
    _print_summary(output_df, "verdict", args.output)


def _run_gate_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a folder of JSON-lines request files, setting bad lines aside."""
    words = _load_words(spark, args)
    lines = read_request_lines(spark, args.input)
    _print_summary(
        gates.run_file_gate(lines, words, args.output, behaviour=args.behaviour),
        "outcome",
        args.output,
    )


def _run_gate_inbox(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen JSON-lines request files as they arrive in a folder, resuming where the last run stopped."""
    words = _load_words(spark, args)
    lines = read_request_lines_stream(
        spark, args.input, args.output, files_per_batch=args.files_per_batch
    )
    await_all(
        start_file_gate(
            lines, words, args.output, behaviour=args.behaviour, every=args.every
        )
    )


def _run_gate_policies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a whole gateway configuration to a request log."""
    policies = _policies(spark, args)
    _print_summary(
        gates.run_policy_gate(_requests(spark, args), policies, args.output),
        "output",
        args.output,
    )


def _run_gate_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen request files as they arrive in a folder, resuming where the last run stopped."""
    words = _load_words(spark, args)
    requests = _read_request_stream(spark, args)
    options = {
        "behaviour": args.behaviour,
        "horizon": args.horizon,
        "every": args.every,
    }
    await_all(start_gate(requests, args.list, words, args.output, **options))


def _run_policy_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a gateway configuration to request files as they arrive, resuming where the last run stopped."""
    policies = _policies(spark, args)
    requests = _read_request_stream(spark, args, needed=policies.scope_columns)
    await_all(
        start_policy_gate(
            requests, policies, args.output, horizon=args.horizon, every=args.every
        )
    )


def _run_feed_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen arriving request files against a phrase table that arriving deliveries keep extending."""
    phrases = read_parquet(spark, args.phrases, "feed_phrases")
    requests = _read_request_stream(spark, args)
    deliveries = read_arrivals(spark, args.deliveries, "feed_updates")
    options = {"phrases": phrases, "horizon": args.horizon, "every": args.every}
    await_all(start_feed_gate(requests, deliveries, args.output, **options))


def _run_retire_phrases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw phrases from the output folder of a feed gate, and release the requests that only those blocked."""
    phrases = read_parquet(
        spark, args.retired, "feed_phrases", optional=("phrase_id", "feed", "added_at")
    )
    retire_phrases(phrases, args.output, args.revision).groupBy(
        "verdict"
    ).count().show()


def _run_reinstate_phrases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put retired phrases back in force in the output folder of a feed gate, and reject the released requests again."""
    phrases = read_parquet(
        spark, args.retired, "feed_phrases", optional=("phrase_id", "feed", "added_at")
    )
    reinstate_phrases(phrases, args.output, args.revision).groupBy(
        "verdict"
    ).count().show()


def _run_vet_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Try delivered phrases on a request log, and write the next phrase table with those that are admitted."""
    deliveries, phrases = (
        read_parquet(spark, path, "feed_phrases")
        for path in (args.deliveries, args.phrases)
    )
    validated_df = validate_phrase_deliveries(
        deliveries,
        phrases,
        _requests(spark, args),
        _load_reviews(spark, args),
        args.output,
    )
    _print_summary(validated_df, "status", f"{args.output}/phrases")


def _run_redact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pass the requests of a log on with the listed words masked, and quarantine the unreadable ones."""
    words = _load_words(spark, args)
    _print_summary(
        gates.run_redaction(_requests(spark, args), words, args.output, mask=args.mask),
        "outcome",
        args.output,
    )


def _run_admit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the requests of a log as accepted or quarantined, for reviews to settle later."""
    words = _load_words(spark, args)
    Quarantine(spark, args.output).admit(_requests(spark, args), words, args.increment)


def _run_settle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move stored requests into and out of quarantine as the reviews since the last run demand."""
    quarantine = Quarantine(spark, args.output)
    quarantine.settle(_load_reviews(spark, args), args.last_day)
    quarantine.moves().groupBy("change").count().show()


def _run_load_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the verdicts of some days of a request log to a verdict store, and correct its daily totals."""
    words = _load_words(spark, args)
    VerdictStore(spark, args.output).load_days(
        _requests(spark, args), words, args.first_day, args.last_day
    )


def _run_revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revise the verdicts of a verdict store under a new list."""
    words = _load_words(spark, args)
    changes = VerdictStore(spark, args.output).revise(
        _requests(spark, args), words, args.revision
    )
    changes.groupBy("change").count().show()


def _run_validate_suites(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a folder of test suites, and fail if a verdict differs from its label or a file cannot be used."""
    results_path = f"{args.output}/results"
    failed_df = publish(
        suites.run_suites(read_suite_files(spark, args.suites), args.output),
        results_path,
    ).filter("not passed")
    failure_count = failed_df.count()
    for run in failed_df.orderBy("file_path", "behaviour").take(_MAX_FAILURES_SHOWN):
        reason = (
            f"{run.false_blocks + run.misses} mismatches"
            if run.status == "ok"
            else run.status
        )
        print(f"FAILED {run.file_path} ({run.behaviour}): {reason}", file=sys.stderr)
    print(
        f"{failure_count} suite runs failed; results are in {get_current_path(spark, results_path)}"
    )
    return EXIT_SUITE_FAILED if failure_count else 0


def _run_benchmark_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare matchers by their call timings."""
    timings = read_parquet(spark, args.timings, "hook_timings")
    suite_files = read_suite_files(spark, args.suites)
    comparison = benchmarks.compare_matchers(
        timings, suite_files, args.output, baseline=args.baseline
    )
    _print_summary(comparison, "impl", f"{args.output}/comparison")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder and write its result."""
    publish(discover_queries()[args.name](spark, args.data), args.output).show()
    print(f"written to {get_current_path(spark, args.output)}")


def _load_words(spark: SparkSession, args: argparse.Namespace) -> list[str] | DataFrame:
    return load_list(read_word_lists(spark, args.lists), args.list)


def _policies(spark: SparkSession, args: argparse.Namespace) -> PolicySet:
    return load_policies(read_config(spark, args.config, kinds=dict(args.kind)))


def _load_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_parquet(spark, args.reviews, "review_labels")


def _requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_parquet(
        spark, args.input, "prompt_requests", optional=_OPTIONAL_REQUEST_COLUMNS
    )


def _read_request_stream(
    spark: SparkSession, args: argparse.Namespace, needed: Sequence[str] = ()
) -> DataFrame:
    """Return the request stream, after validating the schema of one existing input file, if there is one."""
    optional_columns = [
        name for name in _OPTIONAL_REQUEST_COLUMNS if name not in needed
    ]
    sample_file = (
        spark.read.format("binaryFile")
        .load(args.input, recursiveFileLookup=True)
        .select("path")
        .first()
    )
    if sample_file:
        read_parquet(
            spark, sample_file.path, "prompt_requests", optional=optional_columns
        )
    return read_arrivals(
        spark,
        args.input,
        "prompt_requests",
        optional=optional_columns,
        files_per_batch=args.files_per_batch,
    )


def _print_summary(df: DataFrame, group_column: str, output_path: str) -> None:
    df.groupBy(group_column).agg(F.count("*").alias("rows")).orderBy(
        group_column
    ).show()
    print(f"written to {get_current_path(df.sparkSession, output_path)}")


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    queries = sorted(discover_queries())
    options = {
        "input": {"required": True, "help": "the requests: a file or folder"},
        "lists": {
            "required": True,
            "help": "the named word lists: Parquet, or a JSON or YAML file",
        },
        "list": {"default": "main", "help": "the list to use (default: %(default)s)"},
        "behaviour": {
            "type": Behaviour,
            "choices": list(Behaviour),
            "default": Behaviour.LOWER_DEEP,
        },
        "config": {
            "required": True,
            "help": "a YAML or JSON file, or a folder with the policy and route tables",
        },
        "kind": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("KIND", "BEHAVIOUR"),
            "help": "the behaviour of the plugins of one kind; may be repeated",
        },
        "phrases": {"required": True, "help": "the phrase table in force, as Parquet"},
        "deliveries": {
            "required": True,
            "help": "the folder of delivered phrases, as Parquet",
        },
        "retired": {
            "required": True,
            "help": "the phrases to withdraw or put back, as Parquet with the column phrase",
        },
        "reviews": {"required": True, "help": "the reviews, as Parquet"},
        "mask": {
            "default": "*",
            "help": "what stands for each character of a listed word (default: %(default)s)",
        },
        "increment": {
            "required": True,
            "help": "a name for these requests; one that is finished is not repeated",
        },
        "every": {
            "type": _parse_seconds,
            "metavar": "SECONDS",
            "help": "keep running, and look for new files this often",
        },
        "horizon": {
            "type": _parse_seconds,
            "metavar": "SECONDS",
            "help": "how long to watch for a request's copies",
        },
        "files-per-batch": {
            "type": int,
            "metavar": "N",
            "help": "work through a backlog this many files at a time",
        },
        "first-day": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the first UTC day of logging to load",
        },
        "last-day": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the last UTC day to take in",
        },
        "revision": {
            "required": True,
            "help": "a name for the revision; one that is finished is not repeated",
        },
        "suites": {
            "required": True,
            "help": "a folder of JSON suite files, or a .parquet table of them",
        },
        "timings": {"required": True, "help": "the call timings, as Parquet"},
        "baseline": {
            "default": BASELINE_MATCHER,
            "help": "the matcher that speedups refer to (default: %(default)s)",
        },
        "name": {
            "required": True,
            "choices": queries,
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "data": {"required": True, "help": "the folder with the tables"},
        "output": {"required": True, "help": "the folder to write to"},
    }
    parser = argparse.ArgumentParser(
        prog="textgate", description="Screen prompts against lists of prohibited words."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *option_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*option_names, "output"):
            subparser.add_argument(f"--{option}", **options[option])
        subparser.set_defaults(run=handler)

    add_command("gate", _run_gate, "input", "lists", "list", "behaviour")
    add_command("gate-files", _run_gate_files, "input", "lists", "list", "behaviour")
    add_command(
        "gate-inbox",
        _run_gate_inbox,
        "input",
        "lists",
        "list",
        "behaviour",
        "every",
        "files-per-batch",
    )
    add_command("gate-policies", _run_gate_policies, "input", "config", "kind")
    add_command("redact", _run_redact, "input", "lists", "list", "mask")
    add_command(
        "gate-stream",
        _run_gate_stream,
        "input",
        "lists",
        "list",
        "behaviour",
        "every",
        "horizon",
        "files-per-batch",
    )
    add_command(
        "policy-stream",
        _run_policy_stream,
        "input",
        "config",
        "kind",
        "every",
        "horizon",
        "files-per-batch",
    )
    add_command(
        "feed-stream",
        _run_feed_stream,
        "input",
        "phrases",
        "deliveries",
        "every",
        "horizon",
        "files-per-batch",
    )
    add_command("retire-phrases", _run_retire_phrases, "retired", "revision")
    add_command("reinstate-phrases", _run_reinstate_phrases, "retired", "revision")
    add_command("vet-feed", _run_vet_feed, "input", "phrases", "deliveries", "reviews")
    add_command("admit", _run_admit, "input", "lists", "list", "increment")
    add_command("settle", _run_settle, "reviews", "last-day")
    add_command(
        "load-days", _run_load_days, "input", "lists", "list", "first-day", "last-day"
    )
    add_command("revise", _run_revise, "input", "lists", "list", "revision")
    add_command("validate-suites", _run_validate_suites, "suites")
    add_command(
        "benchmark-report", _run_benchmark_report, "suites", "timings", "baseline"
    )
    add_command("query", _run_query, "name", "data")
    return parser
