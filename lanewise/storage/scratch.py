"""Working space under the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lanewise.storage import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lanewise-", ignore_cleanup_errors=True)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access.

    It must be configured on a cluster. A local session falls back to a temporary directory that
    lasts for the lifetime of the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return _get_local_temp_dir().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_folder(spark)}/lanewise-output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    The result survives executor loss, supports column pruning, and has size statistics that let
    downstream joins decide whether to broadcast it.
    """
    spark = rows.sparkSession
    folder = _scope.get() or f"{get_shared_folder(spark)}/lanewise-scratch"
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables written in the block on exit. Consume them before the block ends."""
    with files.staging(spark, get_shared_folder(spark), "lanewise-scratch") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Partitions lost to executor failure are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
