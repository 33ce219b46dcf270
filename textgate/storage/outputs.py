"""Versioned outputs that are replaced atomically on each run.

Each write goes to the next numbered directory (``v000001``, ``v000002``, ...) and is committed by a ``_SUCCESS``
marker. Readers use the latest committed version, so a failed run leaves the previous version current and partial
results are never visible. Older versions remain until the storage retention policy removes them. Only one job at a
time may write to an output.

For external readers, an output's ``_CURRENT`` file contains the directory name of its latest unlabelled version.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textgate.sources.tables import create_local_df
from textgate.storage import folders

POINTER = "_CURRENT"

# Writer options that suppress the _SUCCESS marker, for writes that produce only part of a version.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

_LABEL = r"[\w.-]+"
_VERSION_NAME = re.compile(rf"v(\d+)(?:-({_LABEL}))?")


class Version(NamedTuple):
    """A numbered version directory of an output."""

    number: int
    label: str | None
    path: str


def list_all_versions(spark: SparkSession, output: str) -> list[Version]:
    """List all versions, including uncommitted ones, newest first."""
    matches = filter(
        None, map(_VERSION_NAME.fullmatch, folders.list_child_names(spark, output))
    )
    versions = [
        Version(int(match[1]), match[2], f"{output}/{match[0]}") for match in matches
    ]
    return sorted(versions, key=lambda version: version.number, reverse=True)


def is_complete(spark: SparkSession, version: Version) -> bool:
    """Return whether ``version`` has been committed."""
    return folders.exists(spark, f"{version.path}/_SUCCESS")


def iter_complete_versions(
    spark: SparkSession, output: str, label: str | None = None
) -> Iterator[Version]:
    """Yield committed versions, newest first, optionally filtered by ``label``."""
    for version in list_all_versions(spark, output):
        if label in (None, version.label) and is_complete(spark, version):
            yield version


def has_version(spark: SparkSession, output: str, label: str) -> bool:
    """Return whether a version with this label has been committed."""
    return any(iter_complete_versions(spark, output, label))


def publish(
    data: DataFrame | Iterable[DataFrame],
    output: str,
    *,
    partition_by: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Write ``data`` as a new version of ``output`` and return a DataFrame that reads it back.

    Multiple DataFrames are written sequentially, and the version is committed only after all writes succeed.
    """
    dfs = iter([data] if isinstance(data, DataFrame) else data)
    first_df = next(dfs)
    with new_version(first_df.sparkSession, output, label) as path:
        for df in chain([first_df], dfs):
            df.write.options(**UNMARKED).parquet(
                path, "error" if df is first_df else "append", partition_by
            )
    return (
        first_df.sparkSession.read.schema(first_df.schema)
        .parquet(path)
        .select(*first_df.columns)
    )


@contextmanager
def new_version(
    spark: SparkSession, output: str, label: str | None = None
) -> Iterator[str]:
    """Yield the path of the next version of ``output`` and commit it on success. Writes must use ``UNMARKED``."""
    if label is not None and not re.fullmatch(_LABEL, label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
        )
    number = (
        max((version.number for version in list_all_versions(spark, output)), default=0)
        + 1
    )
    name = f"v{number:06d}" + (f"-{label}" if label else "")
    yield f"{output}/{name}"
    folders.write_note(spark, f"{output}/{name}/_SUCCESS", "")
    if label is None:
        folders.write_note(spark, f"{output}/{POINTER}", name)


def get_current_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest committed version of ``output``."""
    for version in iter_complete_versions(spark, output):
        return version.path
    raise FileNotFoundError(f"{output} has no complete version")


def read_output(
    spark: SparkSession, output: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest committed version. If there is none and ``schema`` is given, return an empty DataFrame."""
    if schema is None:
        return spark.read.parquet(get_current_path(spark, output))
    return read_versions(
        spark, islice(iter_complete_versions(spark, output), 1), schema
    )


def read_versions(
    spark: SparkSession, versions: Iterable[Version], schema: StructType | str
) -> DataFrame:
    """Read zero or more versions into a single DataFrame."""
    paths = [version.path for version in versions]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def read_partition(
    spark: SparkSession, output: str, schema: str, **partition: str
) -> DataFrame:
    """Read one partition across all committed versions of an append-only output."""
    ((column, value),) = partition.items()
    parts = (
        v._replace(path=f"{v.path}/{column}={value}")
        for v in iter_complete_versions(spark, output)
    )
    df = read_versions(
        spark, (part for part in parts if folders.exists(spark, part.path)), schema
    )
    return df.withColumn(column, F.lit(value))
