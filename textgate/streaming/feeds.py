"""Streaming request gate for a phrase table of any size that is updated while the query runs."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.functions.json_text import is_valid_json
from textgate.operators.bloom import BloomFilter
from textgate.operators.gate import ACCEPTED, REJECTED, VERDICT_SCHEMA, with_verdict
from textgate.operators.phrase_index import PhraseIndex
from textgate.operators.request_log import request_strings
from textgate.sources.tables import SCHEMAS, get_read_schema
from textgate.storage import outputs
from textgate.storage.scratch import stored
from textgate.streaming.runtime import cached, deduplicate_stream, start_for_each_batch

_JUDGED = (
    f"{SCHEMAS['prompt_requests']}, readable boolean, phrase string, {VERDICT_SCHEMA}"
)
_REVISED = f"revision int, previous_phrase string, {_JUDGED}"


def start_feed_gate(
    requests: DataFrame,
    deliveries: DataFrame,
    folder: str,
    *,
    phrases: DataFrame | None = None,
    horizon: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deliver each request once, whole, to ``verdict=accepted`` or ``verdict=rejected``, with the ``phrase`` at fault.

    The first run stores ``phrases``. Each batch adds its ``deliveries`` to them and then judges its requests. A phrase
    applies to the requests received from its ``added_at`` on, so a verdict does not depend on when the gate gets to a
    request, as long as the phrase has arrived before it. Of several phrases, the one added first is named.
    """
    index = get_feed_index(requests.sparkSession, folder)
    if phrases is not None:
        index.add(phrases, "start")
    # Spark polls the sources in this order, so a batch never contains a request without the deliveries preceding it.
    stream_df = deduplicate_stream(requests, horizon).select(
        F.struct("*").alias("request")
    )
    stream_df = stream_df.unionByName(
        deliveries.select("phrase", "added_at"), allowMissingColumns=True
    )
    is_committed = partial(
        outputs.has_version, requests.sparkSession, f"{folder}/output"
    )
    return start_for_each_batch(
        stream_df,
        folder,
        partial(_judge, index, folder),
        is_done=is_committed,
        every=every,
    )


def _judge(index: PhraseIndex, folder: str, batch: DataFrame, label: str) -> None:
    with cached(batch):
        counts = batch.agg(
            F.count("phrase").alias("phrases"), F.count("request").alias("requests")
        ).first()
        if counts.phrases:
            index.add(batch, label)
        if not counts.requests:
            return
        requests = batch.filter("request IS NOT NULL").select("request.*")
        matches_df = stored(_find_earliest_phrases(index, requests), "first-phrases")
        outputs.publish(
            _judge_with_prefilter(requests, matches_df),
            f"{folder}/output",
            partition_by=["verdict"],
            label=label,
        )


def _find_earliest_phrases(index: PhraseIndex, requests: DataFrame) -> DataFrame:
    matches_df = index.hits(
        requests, ["request_id", "received_at"], request_strings()
    ).filter("added_at <= received_at")
    return matches_df.groupBy("request_id").agg(
        F.min(F.struct("added_at", "phrase"))["phrase"].alias("phrase")
    )


def _judged(requests: DataFrame, first: DataFrame) -> DataFrame:
    # Join from the index's session to get adaptive query execution, which the micro-batch's session lacks.
    return _with_feed_verdict(
        first.join(
            requests.withColumn("readable", is_valid_json("args")),
            "request_id",
            "right",
        )
    )


def _judge_with_prefilter(requests: DataFrame, first: DataFrame) -> DataFrame:
    """Like ``_judged``, for sparse matches. A Bloom filter lets nearly all unmatched requests skip the join shuffle."""
    match_filter = BloomFilter(first, F.xxhash64("request_id"), first.count())
    unmatched_df = match_filter.strangers(requests).withColumns(
        {"readable": is_valid_json("args"), "phrase": F.lit(None)}
    )
    return _judged(match_filter.sift(requests), first).unionByName(
        _with_feed_verdict(unmatched_df)
    )


def _with_feed_verdict(df: DataFrame) -> DataFrame:
    return with_verdict(df, ~F.col("readable") | F.col("phrase").isNotNull())


def retire_phrases(phrases: DataFrame, folder: str, retirement_id: str) -> DataFrame:
    """Retire ``phrases`` from the gate under ``folder``, running or not, and re-evaluate the requests they blocked.

    Those requests are appended in full to the ``revisions`` output with their ``previous_phrase``, and returned. They
    move to ``verdict=accepted`` if nothing else blocks them, or stay ``rejected`` with the next matching ``phrase``.

    Idempotent per ``retirement_id``: an interrupted run can be retried, and a completed one is not repeated. Each run
    also revises requests that earlier runs missed because a micro-batch was in progress, so a run with no phrases
    serves as a reconciliation pass.
    """
    spark = phrases.sparkSession
    label = f"retire-{retirement_id}"
    if not outputs.has_version(spark, f"{folder}/revisions", label):
        index = get_feed_index(spark, folder)
        index.retire(phrases, retirement_id)
        rejected_df = read_feed_gate(spark, folder).filter(F.col("verdict") == REJECTED)
        retired_df = index.retired()
        blocked_df = (
            BloomFilter(retired_df, F.xxhash64("phrase"))
            .sift(rejected_df)
            .join(retired_df, "phrase", "left_semi")
        )
        _publish_revision(index, blocked_df, folder, label)
    return _read_revision(spark, folder, label)


def reinstate_phrases(
    phrases: DataFrame, folder: str, reinstatement_id: str
) -> DataFrame:
    """Reactivate retired ``phrases`` in the gate under ``folder``, running or not, and revert their retirement.

    All revised requests are re-evaluated, and those whose ``phrase`` changes are appended to ``revisions`` and
    returned. A request accepted by the retirement returns to ``verdict=rejected``; one accepted on arrival stays
    accepted.

    Idempotent per ``reinstatement_id``: an interrupted run can be retried, and a completed one is not repeated. Only
    one retirement or reinstatement may run at a time.
    """
    spark = phrases.sparkSession
    label = f"reinstate-{reinstatement_id}"
    if not outputs.has_version(spark, f"{folder}/revisions", label):
        index = get_feed_index(spark, folder)
        index.reinstate(phrases, reinstatement_id)
        _publish_revision(
            index, _get_latest_revisions(read_revisions(spark, folder)), folder, label
        )
    return _read_revision(spark, folder, label)


def _publish_revision(
    index: PhraseIndex, verdicts_df: DataFrame, folder: str, label: str
) -> None:
    output = f"{folder}/revisions"
    requests = verdicts_df.select(
        *get_read_schema("prompt_requests").names,
        F.col("phrase").alias("previous_phrase"),
    )
    requests = stored(requests, "revised")
    changed_df = _judged(requests, _find_earliest_phrases(index, requests)).filter(
        "phrase IS DISTINCT FROM previous_phrase"
    )
    revision = len(outputs.list_all_versions(verdicts_df.sparkSession, output)) + 1
    outputs.publish(
        changed_df.withColumn("revision", F.lit(revision)),
        output,
        partition_by=["verdict"],
        label=label,
    )


def get_feed_index(spark: SparkSession, folder: str) -> PhraseIndex:
    """Return the phrase index of the gate under ``folder``."""
    return PhraseIndex(spark, f"{folder}/index")


def read_feed_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``start_feed_gate``, with one row per request and its latest verdict."""
    revisions_df = read_revisions(spark, folder)
    output = f"{folder}/output"
    accepted_df, rejected_df = (
        outputs.read_partition(spark, output, _JUDGED, verdict=v)
        for v in (ACCEPTED, REJECTED)
    )
    unrevised_df = rejected_df.join(
        revisions_df.select("request_id"), "request_id", "left_anti"
    )
    return accepted_df.unionByName(unrevised_df).unionByName(
        _get_latest_revisions(revisions_df)
    )


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the revisions from all retirements and reinstatements. Later ones have a higher ``revision``."""
    return _read_verdict_partitions(spark, f"{folder}/revisions", _REVISED)


def _read_revision(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return outputs.read_versions(
        spark,
        outputs.iter_complete_versions(spark, f"{folder}/revisions", label),
        _REVISED,
    )


def _get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    latest_df = revisions_df.groupBy("request_id").agg(
        F.max("revision").alias("revision")
    )
    return revisions_df.join(latest_df, latest_df.columns, "left_semi").drop(
        "revision", "previous_phrase"
    )


def _read_verdict_partitions(
    spark: SparkSession, output: str, schema: str
) -> DataFrame:
    partition_dfs = (
        outputs.read_partition(spark, output, schema, verdict=v)
        for v in (ACCEPTED, REJECTED)
    )
    return DataFrame.unionByName(*partition_dfs)
