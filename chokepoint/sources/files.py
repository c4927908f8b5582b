"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under `directory` that match a glob, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def input_files(df: DataFrame) -> Iterator[tuple[str, int, int]]:
    """Yield the URI, size and modification time of each input file of `df`, fetching file status lazily."""
    for uri in df._jdf.inputFiles():
        fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, unquote(uri))
        status = fs.getFileStatus(hadoop_path)
        yield uri, status.getLen(), status.getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. `target` must not exist."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended for directories created by the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
