"""Lookup tables too large to broadcast. Executors write them as shards, and tasks memory-map one shard at a time."""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.storage import folders
from textgate.storage.scratch import new_scratch_path


class MappedShards:
    """A handle to the shards written by ``store_shards``. It holds no data and can be sent to executors."""

    def __init__(self, folder: str, count: int):
        self._folder, self.count = folder, count

    def open(self, shard_id: int) -> pa.RecordBatch | None:
        """Memory-map a shard, or return None if no rows hashed to it. Pages load on demand and are shared by tasks."""
        folder = Path(
            self._folder
            if Path(self._folder).is_absolute()
            else SparkFiles.get(self._folder)
        )
        if not folder.is_dir():
            raise FileNotFoundError(f"{folder} cannot be reached from this machine")
        for path in folder.glob(f"shard={shard_id}/part-*"):
            with pa.memory_map(str(path)) as file:
                return pa.ipc.open_stream(file).read_next_batch()
        return None


def store_shards(
    df: DataFrame, hash_col: Column, count: int, build: Callable[[pa.Table], pa.Table]
) -> MappedShards:
    """Partition ``df`` by ``hash_col`` modulo ``count``, apply ``build`` to each shard, and write the results."""

    def serialize_shard(group: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        shard = build(group.drop_columns("shard")).combine_chunks()
        with pa.ipc.new_stream(sink, shard.schema) as writer:
            writer.write_table(shard)
        return pa.table(
            {"shard": group["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
        )

    spark = df.sparkSession
    grouped = df.withColumn("shard", F.pmod(hash_col, count).cast("int")).groupBy(
        "shard"
    )
    shards_df = grouped.applyInArrow(
        serialize_shard, "shard int, content binary"
    ).select("shard", F.col("content").cast("string"))
    # The text writer preserves each row's raw bytes and commits the files on any file system.
    folder = new_scratch_path(spark, "shards")
    shards_df.write.partitionBy("shard").text(folder, compression="none")
    if local_path := folders.mounted_path(spark, folder):
        return MappedShards(local_path, count)
    # Only local files can be memory-mapped, so have Spark copy remote shards to each executor's disk.
    spark.sparkContext.addFile(folder, recursive=True)
    return MappedShards(folder.rpartition("/")[2], count)
