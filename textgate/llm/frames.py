"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.storage.scratch import new_scratch_path
from textgate.streaming.runtime import session_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit the Arrow batch size: several copies of each batch are held off-heap, and Spark's default is 64 MB.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet on the cluster's shared storage and read it back.

    The staged table survives executor loss. Unlike a checkpoint, it is compressed, supports column pruning, and has
    size statistics that Spark can use to choose between a broadcast join and a shuffle join.
    """
    path = new_scratch_path(df.sparkSession, label)
    with session_defaults(df.sparkSession, _SMALL_BATCH_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(*extra_columns: str) -> Column:
    """Return a composite key that distinguishes documents even when IDs are null or duplicated.

    The key is never null and sorts by ``doc_id``, nulls first. Rows with the same ``doc_id``, ``text`` and
    ``extra_columns`` values have the same key.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text", *extra_columns).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
