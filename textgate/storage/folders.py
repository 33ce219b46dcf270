"""File system operations missing from the DataFrame API, for any file system that Spark can access."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import quote, unquote, urlsplit

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from textgate.errors import ConfigurationError

_RENAMES_AT_ONCE = 16


def _get_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    """Convert a ``FileStatus`` array to paths, fetching them from the JVM in a single transfer."""
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString(
        "\0"
    )
    return joined.split("\0") if joined else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def last_bytes(spark: SparkSession, uri: str, count: int) -> bytes:
    """Read the last ``count`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _get_fs_and_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
    length = fs.getFileStatus(hadoop_path).getLen()
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(length - count, 0))
        return bytes(stream.readAllBytes())


def uris_to_df(spark: SparkSession, uris) -> DataFrame:
    """Convert a Java array of URIs to a DataFrame with a ``uri`` column, without passing the data through Python."""
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uris)
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uri_seq, encoder).toDF(), spark
    ).toDF("uri")


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing ``path`` to a URI, applying the default file system, mount tables and symlinks."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or None if it does not resolve to a ``file:`` URI."""
    uri = urlsplit(resolve_uri(spark, path))
    return unquote(uri.path) if uri.scheme == "file" else None


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a ``resolve_uri`` result, for tasks, which have no JVM access."""
    fs, path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), "%/:@"))
    return fs, path.rstrip("/")


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve the URI of a directory to be read from Python. Raise if it is missing or PyArrow cannot access it."""
    if not exists(spark, path):
        raise ConfigurationError(f"{path} does not exist")
    try:
        get_arrow_filesystem(uri := resolve_uri(spark, path))
    except (OSError, ArrowException) as error:
        raise ConfigurationError(
            f"{path} must be on a file system that pyarrow can open: {error}"
        ) from error
    return uri


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file at ``path``, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must be an unused path on the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def change_suffixes(
    spark: SparkSession, folder: str, pattern: str, suffix: str
) -> None:
    """Replace the last extension of each file under ``folder`` that matches the glob ``pattern``, in parallel."""
    fs, glob_path = _get_fs_and_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    paths = _statuses_to_paths(spark, fs.globStatus(glob_path))
    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(
            pool.map(
                lambda path: move(spark, path, path.rpartition(".")[0] + suffix), paths
            )
        )
