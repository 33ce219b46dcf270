"""Shared utilities for streaming jobs: the file source, deduplication, and exactly-once sinks."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import timedelta
from threading import Thread

import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from textgate.functions.names import unique_column_name
from textgate.functions.timeslots import format_interval
from textgate.sources.footers import (
    supports_sentinel,
    fail_on_incomplete_files,
    fail_on_sentinels,
    with_sentinel_defaults,
)
from textgate.sources.tables import file_stream_options, get_read_schema
from textgate.storage.keyed_table import KeyedTable

# Streaming defaults, used unless the session overrides them. State is kept in RocksDB with changelog checkpointing.
# No job emits output when only the watermark advances, so no-data micro-batches are disabled.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_arrivals(
    spark: SparkSession,
    inbox: str,
    table: str,
    *,
    optional: Collection[str] = (),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from anywhere under ``inbox``, using the declared schema of ``table``.

    Logged requests from a file without ``args`` get an empty payload, which cannot be parsed, so a gate job quarantines
    them and continues. Any other missing column or nested field fails the job, unless the column is in ``optional``.
    """
    schema = get_read_schema(table)
    if table == "prompt_requests":
        schema["args"].metadata, optional = {"EXISTS_DEFAULT": "''"}, [
            *optional,
            "args",
        ]
    required_cols = [name for name in schema.names if name not in optional]
    sentinel_cols = [
        name for name in required_cols if supports_sentinel(schema[name].dataType)
    ]
    reader = spark.readStream.schema(
        with_sentinel_defaults(schema, sentinel_cols)
    ).options(**file_stream_options(files_per_batch))
    df = fail_on_sentinels(reader.parquet(inbox), sentinel_cols)
    non_sentinel_cols = [name for name in required_cols if name not in sentinel_cols]
    return (
        fail_on_incomplete_files(df, inbox, non_sentinel_cols)
        if non_sentinel_cols
        else df
    )


def deduplicate_stream(
    requests_df: DataFrame, horizon: timedelta | None = None
) -> DataFrame:
    """Deduplicate a stream of requests by ``request_id``, across micro-batches.

    By default every ID is kept in state indefinitely. ``horizon`` bounds the state: an ID is retained for at least that
    long after it arrives, and a later duplicate may pass through. The watermark uses processing time rather than event
    time, so late requests are never dropped.
    """
    # Streaming deduplication has no map-side step, so add one to keep a heavily duplicated ID from overloading a task.
    is_first = F.arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()(
        "request_id"
    )
    is_first_col = unique_column_name(requests_df, "first")
    arrived_at_col = unique_column_name(requests_df, "arrived_at")
    prefiltered_df = (
        requests_df.withColumn(is_first_col, is_first)
        .filter(is_first_col)
        .drop(is_first_col)
    )
    if horizon is None:
        return prefiltered_df.dropDuplicates(["request_id"])
    watermarked_df = prefiltered_df.withColumn(
        arrived_at_col, F.current_timestamp()
    ).withWatermark(arrived_at_col, format_interval(horizon))
    return watermarked_df.dropDuplicatesWithinWatermark(["request_id"]).drop(
        arrived_at_col
    )


def _first_occurrence_mask(ids: pa.Array) -> pa.Array:
    mask = np.zeros(len(ids), dtype=bool)
    mask[np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)[1]] = True
    return pa.array(mask)


def start_append_stream(
    df: DataFrame,
    job_dir: str,
    *,
    partition_by: Sequence[str] = (),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a stream to ``<job_dir>/output``. Each micro-batch is committed atomically across all partitions."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", f"{job_dir}/output")
        .partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, job_dir, every)


def read_committed_output(spark: SparkSession, job_dir: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from the micro-batches committed by ``start_append_stream``."""
    return spark.read.schema(schema).parquet(f"{job_dir}/output")


def start_upsert_stream(
    df: DataFrame,
    job_dir: str,
    table: KeyedTable,
    *,
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of new or updated rows into ``table``, applying ``merge(stored, batch)`` first if given.

    The stored rows passed to ``merge`` are pruned to the batch's keys, but may include a few rows with other keys.
    """

    def upsert_batch(batch: DataFrame, batch_label: str) -> None:
        if merge is None:
            table.upsert(batch, batch_label)
        else:
            with cached(batch):
                table.upsert(merge(table.read(near=batch), batch), batch_label)

    return start_for_each_batch(
        df, job_dir, upsert_batch, is_done=table.has_applied, every=every
    )


def start_for_each_batch(
    df: DataFrame,
    job_dir: str,
    handler: Callable[[DataFrame, str], None],
    *,
    is_done: Callable[[str], bool],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``handler``, with a label that is stable across retries.

    The handler is skipped if ``is_done`` reports that the label has already been processed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        if is_done(batch_label):
            # The job stopped before checkpointing this batch. It must still be evaluated for Spark to commit its state.
            _write_to_noop(batch)
        else:
            handler(batch, batch_label)

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        job_dir,
        every,
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist and fully materialize a micro-batch for a handler that reads it several times. Unpersist it on exit."""
    batch.persist()
    try:
        _write_to_noop(batch)
        yield
    finally:
        batch.unpersist()


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def stop_when_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Stop a query once it has processed all available data, for sources that Spark would limit to a single batch."""

    def drain_and_stop() -> None:
        # Failures are raised to the caller that awaits the query.
        with suppress(StreamingQueryException):
            query.processAllAvailable()
        query.stop()

    Thread(target=drain_and_stop, daemon=True).start()
    return query


def _write_to_noop(batch: DataFrame) -> None:
    batch.write.format("noop").mode("append").save()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, every: timedelta | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    with session_defaults(spark, _DEFAULT_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{job_dir}/progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session configs. Queries started inside the block keep these values."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
