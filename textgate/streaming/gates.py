"""Streaming request gates. Word lists and policies are fixed at startup; restart the job to change them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.functions.matching import Words
from textgate.operators.gate import VERDICT_SCHEMA, Behaviour, gate, gate_lines
from textgate.operators.policies import PolicySet, apply_policies, with_audit_rows
from textgate.sources.request_files import LINES_SCHEMA
from textgate.sources.tables import SCHEMAS
from textgate.streaming.runtime import (
    deduplicate_stream,
    read_committed_output,
    start_append_stream,
    stop_when_caught_up,
)


def start_gate(
    requests: DataFrame,
    list_name: str,
    words: Words,
    folder: str,
    *,
    behaviour: Behaviour = Behaviour.LOWER_DEEP,
    horizon: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deliver each request once, whole, to ``verdict=accepted`` or ``verdict=rejected``, with the list's name.

    A restart with another list leaves what was delivered before as it is.
    """
    deduplicated_df = deduplicate_stream(requests, horizon).withColumn(
        "list_name", F.lit(list_name)
    )
    return start_append_stream(
        gate(deduplicated_df, words, behaviour=behaviour),
        folder,
        partition_by=["verdict"],
        every=every,
    )


def read_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted and rejected requests written by ``start_gate``."""
    result_schema = (
        f"list_name string, readable boolean, blocked_key string, {VERDICT_SCHEMA}"
    )
    return read_committed_output(
        spark, folder, f"{SCHEMAS['prompt_requests']}, {result_schema}"
    )


def start_file_gate(
    lines: DataFrame,
    words: Words,
    folder: str,
    *,
    behaviour: Behaviour = Behaviour.LOWER_DEEP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write each line of incoming request files exactly once, unmodified and partitioned by ``outcome``."""
    evaluated_df = gate_lines(lines, words, behaviour=behaviour)
    query = start_append_stream(
        evaluated_df, folder, partition_by=["outcome"], every=every or timedelta()
    )
    return stop_when_caught_up(query) if every is None else query


def read_file_gate(
    spark: SparkSession, folder: str, lines_schema: str = LINES_SCHEMA
) -> DataFrame:
    """Read all output partitions of ``start_file_gate``, given the schema of its input lines."""
    return read_committed_output(
        spark,
        folder,
        f"{lines_schema}, prompt_id string, blocked_key string, outcome string",
    )


def start_policy_gate(
    requests: DataFrame,
    policies: PolicySet,
    folder: str,
    *,
    horizon: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write each request exactly once to ``output=accepted`` or ``output=rejected``.

    Permissive policy matches are also written to ``output=audit``. All three are partitions of one sink, so they stay
    consistent whenever the job stops.
    """
    evaluated_df = with_audit_rows(
        apply_policies(deduplicate_stream(requests, horizon), policies)
    )
    return start_append_stream(
        evaluated_df, folder, partition_by=["output"], every=every
    )


def read_policy_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted, rejected and audit rows written by ``start_policy_gate``."""
    result_schema = "blocked_by bigint, flagged_by array<bigint>, message string, flagged_policy bigint, output string"
    return read_committed_output(
        spark,
        folder,
        f"{SCHEMAS['prompt_requests']}, {VERDICT_SCHEMA}, {result_schema}",
    )
