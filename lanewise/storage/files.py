"""File utilities for any Hadoop-compatible file system.

Files are never overwritten. Content is written to a hidden staging path, which Spark's readers
skip, and then renamed. Like streaming checkpoints, this requires a file system with atomic renames.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def promote(spark: SparkSession, draft: str, target: str) -> None:
    """Commit the staged path ``draft`` by renaming it to ``target``, which must not exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} was written by another job")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, draft)[1], target_path):
        raise OSError(f"could not rename {draft} to {target}")


class StagingPath:
    """A unique path in ``folder``. Only the current run writes to it, so it is safe to delete."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{folder}/{self.name}"
        self._spark = spark

    def remove(self) -> None:
        """Recursively delete anything written to this path."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, folder: str, prefix: str = "_draft") -> Iterator[str]:
    """Yield a unique staging path in ``folder``, hidden by default, and clean it up on exit."""
    staging_path = StagingPath(spark, folder, prefix)
    try:
        yield staging_path.path
    finally:
        staging_path.remove()


@contextmanager
def drafting(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``target`` if the block succeeds."""
    with staging(spark, posixpath.dirname(target)) as staging_path:
        yield staging_path
        promote(spark, staging_path, target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    with drafting(spark, path) as staging_path:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
