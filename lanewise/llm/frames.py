"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from lanewise.operators.sizes import fits_broadcast, repartition_if_small
from lanewise.sources.tables import table_path
from lanewise.storage.scratch import materialize, scratch_scope

# While a step is materialized, adaptive query execution splits join partitions skewed by hot keys.
# Its shuffle files are deleted immediately afterwards, since they are never read again.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable skew join optimization and shuffle file cleanup."""
    previous_conf = {name: spark.conf.get(name, None) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage, so the result survives executor loss."""
    with step_settings(rows.sparkSession):
        return materialize(rows)


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(rows.sparkSession):
            return outer_context.run(stored, step(rows, *args, **kwargs))

    return wrapper


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators that use the id as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose JSON representation sorts last
    is kept. Only the ids and the duplicate rows are shuffled, unless there are too many duplicate
    ids to broadcast.
    """
    rows = rows.withColumn(id_col, col(id_col).cast("long")).filter(isnotnull(id_col))
    duplicate_ids = rows.groupBy(id_col).count().filter("count > 1").select(id_col)
    if duplicate_ids.isEmpty():
        return repartition_if_small(rows, id_col)
    duplicate_ids = stored(duplicate_ids)
    if not fits_broadcast(duplicate_ids):
        return _keep_one_per_id(rows, id_col)
    unique_rows, duplicate_rows = (
        rows.join(broadcast(duplicate_ids), id_col, how).select(
            *map(column, rows.columns)
        )
        for how in ("left_anti", "left_semi")
    )
    return repartition_if_small(
        unique_rows.union(stored(_keep_one_per_id(duplicate_rows, id_col))), id_col
    )


def _keep_one_per_id(rows: DataFrame, id_col: str) -> DataFrame:
    row_struct = struct(*map(column, rows.columns))
    return (
        rows.groupBy(id_col)
        .agg(max_by(row_struct, to_json(row_struct)).alias("row"))
        .select("row.*")
    )


def bounded_sample(rows: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows for training by hashing ``key_col``."""
    row_count = max(rows.count(), 1)
    hash_bucket = pmod(xxhash64(key_col), lit(row_count))
    # Filter first so that each task does not emit `limit` candidate rows of its own.
    return (
        rows.filter(hash_bucket < 2 * limit).orderBy(hash_bucket, key_col).limit(limit)
    )


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(-(-(total_size or 0) // partition_size), 1)
