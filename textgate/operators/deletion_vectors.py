"""Deletion vectors for filtering rows out of a stored table without shuffling the remaining rows.

A row's *address* is its file and its row index in that file. A file's *deletion vector* is a bitmap with one bit per
row, split into pages. Only pages that contain a deletion are stored. A scan joins each row to the broadcast pages and
tests one bit. The test is exact, so only addresses are ever shuffled, regardless of how many rows are deleted.
"""

import math
from collections.abc import Iterator
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgate.storage import folders
from textgate.storage.scratch import new_scratch_path, stored

# Maximum size of the pages in one broadcast. Covers about 450 million rows, or more if deletions are sparse.
BROADCAST_BYTES = 64 << 20

_PAGE_WORDS = 16
_PAGE_BYTES = 8 * (_PAGE_WORDS + 2)


def ensure_addressable(df: DataFrame) -> DataFrame:
    """Return ``df`` if each of its rows maps to a distinct row of a Parquet file, otherwise a materialized copy."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    try:
        if plan.nodeName() == "LogicalRelation" and df.select(row_address(df)).columns:
            return df
    except AnalysisException:
        pass
    return stored(df, "addressed-rows")


def is_addressable(df: DataFrame) -> bool:
    """Check whether ``ensure_addressable`` would return ``df`` unchanged, without reading any rows."""
    empty_df = df.filter(F.lit(False))
    return ensure_addressable(empty_df) is empty_df


def row_address(df: DataFrame) -> Column:
    """Return the ``struct<file, row>`` address column of an addressable DataFrame. ``file`` is a hash of the path."""
    return F.struct(_file_id(df).alias("file"), _row_index(df).alias("row"))


class DeletionVectors:
    """Bitmap pages that mark the given ``(file, row)`` ``addresses``, stored in the shared scratch folder."""

    def __init__(self, addresses: DataFrame):
        spark = addresses.sparkSession
        row_index = F.col("row")
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (row_index % 64).cast("int")
        )
        bits = addresses.select(
            "file",
            _page_index(row_index).alias("page"),
            _word(row_index).alias("word"),
            bit_mask.alias("bit"),
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {word}, bit, 0))" for word in range(_PAGE_WORDS)
        )
        pages = bits.groupBy("file", "page").agg(F.expr(f"array({words_sql}) AS words"))
        # Disable compression and dictionary encoding so that the size on disk bounds the broadcast size.
        folder = new_scratch_path(spark, "deletion-vectors")
        pages.write.option("parquet.enable.dictionary", False).parquet(
            folder, compression="none"
        )
        self._pages = spark.read.schema(pages.schema).parquet(folder)
        self._bytes = folders.size(spark, folder)

    def remaining(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the unmarked rows of ``df`` as one or more portions, which should be executed sequentially.

        Each portion scans one shard of the files and broadcasts only that shard's pages. If those pages still exceed
        the broadcast limit, as they can for one very large file, they are split and the shard is scanned once per split.
        """
        return self._portions(df, "left_anti")

    def marked(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the marked rows of ``df``, split into portions as in ``remaining``."""
        return self._portions(df, "left_semi")

    def flagged(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """Yield all rows of ``df`` in portions, adding a boolean column ``name`` that is true for marked rows."""
        for portion in self._portions(df, "left"):
            yield portion.select(df["*"], self._pages["page"].isNotNull().alias(name))

    def _portions(self, df: DataFrame, how: str) -> Iterator[DataFrame]:
        if self._bytes <= BROADCAST_BYTES:
            yield _filter_by_bitmap(df, self._pages, how)
            return
        num_shards = max(
            math.ceil(2 * self._pages.count() * _PAGE_BYTES / BROADCAST_BYTES), 1
        )
        page_counts = dict(
            self._pages.groupBy(F.pmod("file", F.lit(num_shards))).count().collect()
        )
        for shard in range(num_shards):
            num_splits = max(
                math.ceil(page_counts.get(shard, 0) * _PAGE_BYTES / BROADCAST_BYTES), 1
            )
            for split in range(num_splits):

                def is_in_split(file: Column, page: Column) -> Column:
                    return (F.pmod(file, num_shards) == shard) & (
                        F.pmod(F.xxhash64(file, page), num_splits) == split
                    )

                split_pages = self._pages.filter(
                    is_in_split(F.col("file"), F.col("page"))
                )
                yield _filter_by_bitmap(
                    df.filter(is_in_split(_file_id(df), _page_index(_row_index(df)))),
                    split_pages,
                    how,
                )


def union_portions(portions: Iterator[DataFrame]) -> DataFrame:
    """Union ``portions``. Multiple portions are first written out one at a time, so no job holds every broadcast."""
    first = next(portions)
    second = next(portions, None)
    if second is None:
        return first
    folder = new_scratch_path(first.sparkSession, "portions")
    for portion in chain([first, second], portions):
        portion.write.parquet(folder, "append")
    return first.sparkSession.read.schema(first.schema).parquet(folder)


def _filter_by_bitmap(df: DataFrame, pages: DataFrame, how: str) -> DataFrame:
    row_index = _row_index(df)
    matches_page = (_file_id(df) == pages["file"]) & (
        _page_index(row_index) == pages["page"]
    )
    is_marked = (
        F.getbit(pages["words"][_word(row_index)], (row_index % 64).cast("int")) == 1
    )
    return df.join(F.broadcast(pages), matches_page & is_marked, how)


def _file_id(df: DataFrame) -> Column:
    return F.xxhash64(df.metadataColumn("_metadata")["file_path"])


def _row_index(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["row_index"]


def _page_index(row_index: Column) -> Column:
    return F.call_function("div", row_index, F.lit(64 * _PAGE_WORDS))


def _word(row_index: Column) -> Column:
    return (F.shiftright(row_index, 6) % _PAGE_WORDS).cast("int")
