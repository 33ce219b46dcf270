"""Replay stored tables through a streaming job, to backfill its results or test it before deployment."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgate.sources.request_files import read_request_lines_stream
from textgate.sources.tables import SCHEMAS, read_table
from textgate.storage import folders
from textgate.storage.scratch import new_scratch_path
from textgate.streaming.runtime import await_all, read_arrivals, session_defaults

DELIVERIES = 3


def random_delivery() -> Column:
    """Assign rows to deliveries by hash. This is a job's worst case: many late rows, and duplicates across batches."""
    return F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(DELIVERIES)
    )


def in_order_of(
    table: DataFrame, instant: str, *, applied_to: str | None = None
) -> Column:
    """Assign rows to deliveries by splitting the range of the timestamp column ``instant`` into equal intervals.

    To apply the same intervals to another table, pass its timestamp column as ``applied_to``. Out-of-range values are
    clamped to the nearest interval.
    """
    micros = F.unix_micros(instant)
    min_micros, max_micros = table.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    interval_index = F.floor(
        (F.unix_micros(applied_to or instant) - min_micros)
        * DELIVERIES
        / (max_micros - min_micros + 1)
    )
    return F.least(F.greatest(interval_index, F.lit(0)), F.lit(DELIVERIES - 1))


class TableReplaySource:
    """Replays a stored table as a file stream, moving one delivery of files at a time into the input directory.

    ``delivery_col`` assigns each row a delivery index in the range ``[0, DELIVERIES)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        delivery_col: Column | None = None,
    ):
        self.spark = spark
        self._folder = new_scratch_path(spark, f"replay-{table}")
        df = read_table(spark, data_dir, table).withColumn(
            "delivery", random_delivery() if delivery_col is None else delivery_col
        )
        self._writer(df).partitionBy("delivery").save(f"{self._folder}/waiting")
        self._table, self._inbox = table, f"{self._folder}/inbox"
        folders.make_folder(spark, self._inbox)

    @cached_property
    def stream(self) -> DataFrame:
        """A streaming DataFrame of the delivered rows."""
        return read_arrivals(self.spark, self._inbox, self._table)

    def deliver(self, delivery_index: int) -> None:
        """Move a delivery's staged files, if any, into the input directory."""
        staging_path = f"{self._folder}/waiting/delivery={delivery_index}"
        if folders.exists(self.spark, staging_path):
            folders.move(self.spark, staging_path, f"{self._inbox}/{delivery_index}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class LineReplaySource(TableReplaySource):
    """Replays a table as JSON Lines through the request file reader. Each line holds a full row, including its ID."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(F.to_json(F.struct("*")), "delivery").write.format("text")

    def stream_for(self, job_dir: str) -> DataFrame:
        """Return a stream of the delivered rows for the job that checkpoints under ``job_dir``."""
        lines_df = read_request_lines_stream(self.spark, self._inbox, job_dir)
        return lines_df.select(
            F.inline(
                F.array(
                    F.from_json("raw_line", SCHEMAS[self._table], {"mode": "FAILFAST"})
                )
            )
        )


def replay(
    start_job: Callable[[], StreamingQuery | Sequence[StreamingQuery]],
    *sources: TableReplaySource,
    deliveries: Sequence[int] = range(DELIVERIES),
) -> None:
    """Run the job to completion after each delivery. Every run after the first restarts from the checkpoint."""
    spark = sources[0].spark
    # Stateful shuffle partitions are never coalesced, so default to one per core unless the session sets a value.
    with session_defaults(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        for delivery_index in deliveries:
            for source in sources:
                source.deliver(delivery_index)
            await_all(start_job())
