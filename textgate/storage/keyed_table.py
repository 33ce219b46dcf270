"""Upserts on plain Parquet."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textgate.operators.bloom import BloomFilter
from textgate.storage import folders, outputs
from textgate.storage.outputs import Version

# Approximate target size of a bucket. Once a version reaches MAX_BUCKETS, its buckets grow beyond this size.
BUCKET_BYTES = 8 << 20
MAX_BUCKETS = 1 << 16

_BUCKET = "key_bucket"

# The label of a compacted version. It encodes the compaction level, the oldest version number that it supersedes,
# and the bucket count if greater than one.
_MERGED = re.compile(
    r"merged-(?P<level>\d+)-from-(?P<oldest>\d+)(?:-in-(?P<buckets>\d+))?"
)


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only changed rows; reads keep the latest per key.

    Upserts are idempotent: each has a label that is applied at most once, so interrupted work can safely be retried.
    Compaction is tiered: more than ``compact_after`` consecutive versions at one level are merged into a single
    key-sorted version at the next level. Each row is therefore rewritten a logarithmic number of times, and reads
    merge only a few versions. Filters on key columns are pushed down past the merge to the Parquet scan.

    ``combine`` maps columns to an aggregate, such as ``F.min``, to use instead of the latest value.

    Set ``bucket_by`` to the key column used for lookups. Every version over ``BUCKET_BYTES`` is then partitioned into
    directories by the hash of that column, and a lookup reads only the buckets that its values hash to.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        *,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        bucket_by: str | None = None,
    ):
        if bucket_by not in (None, *keys):
            raise ValueError(
                f"bucket_by must be one of the keys {', '.join(keys)}, not {bucket_by!r}"
            )
        self._bucket_by = bucket_by
        self._combine = combine or {}
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._compact_after = compact_after

    def has_applied(self, label: str) -> bool:
        """Return whether the upsert with this label has been committed."""
        return outputs.has_version(self._spark, self._folder, f"upsert-{label}")

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have unique keys. Do nothing if ``label`` has already been applied."""
        if self.has_applied(label):
            return
        outputs.publish(df.to(self._schema), self._folder, label=f"upsert-{label}")
        while len(tier := self._newest_of_one_level()) > self._compact_after:
            self._rewrite(tier, _compaction_level(tier[0]) + 1)
        if _bucket_count(tier[0]) == 1 and self._buckets_for(tier[:1]) > 1:
            self._rewrite(tier[:1], _compaction_level(tier[0]))

    def read_upsert(self, label: str) -> DataFrame:
        """Read the rows written by the upsert with this label. The result is empty if it has not been committed."""
        return self._read(
            *outputs.iter_complete_versions(
                self._spark, self._folder, f"upsert-{label}"
            )
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table. Later upserts do not affect the returned DataFrame.

        If ``near`` is given, with some or all of the key columns, only matching rows and a few Bloom filter false
        positives are merged and returned. Other rows are skipped by bucket pruning or filtered out during the scan.
        """
        versions = self._live_versions()
        if near is None or not versions:
            return self._merge(versions)
        key_filter = BloomFilter(near, self._hash(near.columns), near.count())
        return self._merge(versions, key_filter, self._slots(near, versions))

    def read_unmerged(self, near: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but skip the merge and its shuffle, so a key may appear once per live version."""
        versions = self._live_versions()
        if near is None or not versions:
            return self._read(*versions)
        df = self._read(*versions, slots=self._slots(near, versions))
        return BloomFilter(near, self._hash(near.columns)).sift(df)

    def _rewrite(self, versions: list[Version], level: int) -> None:
        merged_df = self._merge(versions)
        label = f"merged-{level}-from-{_oldest_version_number(versions[-1])}"
        if (count := self._buckets_for(versions)) == 1:
            outputs.publish(merged_df.orderBy(*self._keys), self._folder, label=label)
        else:
            # Range partitioning on all key columns spreads a skewed bucket across several tasks.
            bucketed_df = merged_df.withColumn(_BUCKET, self._bucket(count)).orderBy(
                _BUCKET, *self._keys
            )
            outputs.publish(
                bucketed_df,
                self._folder,
                partition_by=[_BUCKET],
                label=f"{label}-in-{count}",
            )

    def _buckets_for(self, versions: list[Version]) -> int:
        """Choose a power-of-two bucket count, so that a bucket ID maps to any smaller count by modulo."""
        if self._bucket_by is None:
            return 1
        total_bytes = sum(
            folders.size(self._spark, version.path) for version in versions
        )
        return min(1 << (total_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)

    def _bucket(self, count: int) -> Column:
        return F.pmod(self._hash([self._bucket_by]), F.lit(count))

    def _hash(self, columns: Sequence[str]) -> Column:
        """Hash the keys in ``columns``, cast to the table's types so that lookups with other types still match."""
        return F.xxhash64(
            *(
                F.col(key).cast(self._schema[key].dataType)
                for key in self._keys
                if key in columns
            )
        )

    def _slots(self, near: DataFrame, versions: list[Version]) -> list[int] | None:
        """Collect the bucket IDs of ``near`` at the largest bucket count (at most ``MAX_BUCKETS``). None means all."""
        max_count = max(map(_bucket_count, versions), default=1)
        if max_count == 1 or self._bucket_by not in near.columns:
            return None
        return [
            bucket_id
            for (bucket_id,) in near.select(self._bucket(max_count))
            .distinct()
            .collect()
        ]

    def _merge(
        self,
        versions: list[Version],
        key_filter: BloomFilter | None = None,
        slots: list[int] | None = None,
    ) -> DataFrame:
        version_dfs = [
            self._read(v, slots=slots).withColumn("_version", F.lit(v.number))
            for v in versions
        ]
        df = reduce(DataFrame.unionByName, version_dfs or [self._read()])
        df = key_filter.sift(df) if key_filter else df
        if len(versions) > 1:
            value_cols = [name for name in self._schema.names if name not in self._keys]
            agg_exprs = [
                self._combine.get(name, _latest_value)(name).alias(name)
                for name in value_cols
            ]
            df = (
                df.groupBy(*self._keys).agg(*agg_exprs)
                if value_cols
                else df.select(*self._keys).distinct()
            )
        return df.select(*self._schema.names)

    def _read(self, *versions: Version, slots: list[int] | None = None) -> DataFrame:
        partitions = (
            partition
            for version in versions
            for partition in self._parts(version, slots)
        )
        return outputs.read_versions(self._spark, partitions, self._schema)

    def _parts(self, version: Version, slots: list[int] | None) -> list[Version]:
        """Return the directories of ``version`` that may contain rows for the bucket IDs in ``slots``."""
        if (count := _bucket_count(version)) == 1:
            return [version]
        bucket_dirs = {
            f"{_BUCKET}={bucket_id % count}"
            for bucket_id in (range(count) if slots is None else slots)
        }
        names = (
            name
            for name in folders.list_child_names(self._spark, version.path)
            if name in bucket_dirs
        )
        return [version._replace(path=f"{version.path}/{name}") for name in names]

    def _live_versions(self) -> list[Version]:
        """Return the committed versions that have not been superseded by compaction, newest first."""
        live: list[Version] = []
        for version in outputs.list_all_versions(self._spark, self._folder):
            if (
                not live or version.number < _oldest_version_number(live[-1])
            ) and outputs.is_complete(self._spark, version):
                live.append(version)
        return live

    def _newest_of_one_level(self) -> list[Version]:
        live = self._live_versions()
        return list(
            takewhile(
                lambda version: _compaction_level(version)
                == _compaction_level(live[0]),
                live,
            )
        )


def _latest_value(name: str) -> Column:
    return F.max_by(name, "_version")


def _compaction_level(version: Version) -> int:
    return int(match["level"]) if (match := _MERGED.fullmatch(version.label)) else 0


def _bucket_count(version: Version) -> int:
    return (
        int(match["buckets"] or 1) if (match := _MERGED.fullmatch(version.label)) else 1
    )


def _oldest_version_number(version: Version) -> int:
    return (
        int(match["oldest"])
        if (match := _MERGED.fullmatch(version.label))
        else version.number
    )
