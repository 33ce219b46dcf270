"""Jobs that screen a batch of requests and route them to output partitions.

Each job writes all its partitions as a single output version, so every request lands in exactly one partition and a
rerun replaces them atomically. Each job returns the rows read back from ``output``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgate.functions.matching import Matcher, Words
from textgate.functions.names import unique_column_name
from textgate.operators.gate import Behaviour, gate, gate_lines, with_verdict
from textgate.operators.policies import (
    AUDIT,
    PolicySet,
    apply_policies,
    with_audit_rows,
)
from textgate.operators.request_log import (
    select_distinct_requests,
    deduplicate_requests,
)
from textgate.storage.outputs import publish


def run_gate(
    requests: DataFrame,
    words: Words,
    output: str,
    *,
    behaviour: Behaviour = Behaviour.LOWER_DEEP
) -> DataFrame:
    """Write each logged request, whole, to ``verdict=accepted`` or, with its violation, to ``verdict=rejected``."""
    matcher = Matcher(words, case_sensitive=Behaviour(behaviour).is_exact)
    return write_by_verdict(
        (
            gate(chunk, matcher, behaviour=behaviour)
            for chunk in deduplicate_requests(requests)
        ),
        output,
    )


def write_by_verdict(
    screened: DataFrame | Iterable[DataFrame], output: str
) -> DataFrame:
    """Write screened rows, given as one DataFrame or in chunks, partitioned by verdict."""
    return publish(screened, output, partition_by=["verdict"])


def run_redaction(
    requests: DataFrame, words: Words, output: str, *, mask: str = "*"
) -> DataFrame:
    """Mask the listed words in each request's JSON ``args`` and write the request to ``output=passed``.

    ``masked`` counts the replaced characters, and ``outcome`` is ``redacted`` or ``clean``. An ``unreadable`` payload
    cannot be redacted safely, so it is written unchanged to ``output=quarantine``.
    """
    temp_col = unique_column_name(requests, "redaction")
    redaction = Matcher(words).masked_json("args", mask=mask)
    result = F.col(temp_col)
    columns = {
        "args": F.coalesce(result["text"], "args"),
        "masked": F.zeroifnull(result["masked"]),
        "outcome": F.when(result.isNull(), "unreadable")
        .when(result["masked"] > 0, "redacted")
        .otherwise("clean"),
        "output": F.when(result.isNull(), "quarantine").otherwise("passed"),
    }
    chunks = (
        chunk.withColumn(temp_col, redaction).withColumns(columns)
        for chunk in deduplicate_requests(requests)
    )
    return publish(
        (chunk.drop(temp_col) for chunk in chunks), output, partition_by=["output"]
    )


def run_flat_gate(
    requests: DataFrame, words: Words, output: str, *, case_sensitive: bool
) -> DataFrame:
    """Screen the top-level arguments of each request and write the verdicts without the payloads.

    Blocked requests go to ``output=audit`` with their violation and the offending argument, ``blocked_key``.
    All other requests go to ``output=passed``.
    """
    behaviour = Behaviour.EXACT_FLAT if case_sensitive else Behaviour.LOWER_FLAT
    screened = select_distinct_requests(
        gate(requests, words, behaviour=behaviour),
        "prompt_id",
        "continue_processing",
        "blocked_key",
    )
    passed = F.col("continue_processing")
    records = with_verdict(screened, ~passed).withColumn(
        "output", F.when(passed, "passed").otherwise(AUDIT)
    )
    return publish(records, output, partition_by=["output"])


def run_file_gate(
    lines: DataFrame,
    words: Words,
    output: str,
    *,
    behaviour: Behaviour = Behaviour.LOWER_DEEP
) -> DataFrame:
    """Write each raw line of the request files with its source file name, partitioned by ``outcome``."""
    return publish(
        gate_lines(lines, words, behaviour=behaviour), output, partition_by=["outcome"]
    )


def run_policy_gate(requests: DataFrame, policies: PolicySet, output: str) -> DataFrame:
    """Write each request to ``output=accepted`` or ``output=rejected``, and each permissive hit to ``output=audit``."""
    policies.bind(requests)
    screened = (
        with_audit_rows(apply_policies(chunk, policies))
        for chunk in deduplicate_requests(requests)
    )
    return publish(screened, output, partition_by=["output"])
