"""Size estimates for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame

# Smallest Parquet split Spark can read: for ordinary rows, and for rows holding whole file
# contents, which produce a few large row groups.
ROW_SPLIT_BYTES = 4 * 2**20
TEXT_SPLIT_BYTES = 512 * 2**20

_TASK_BYTES = 2**20
_MIN_TASKS = 8


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the leaf relations in the logical plan of ``df``.

    The inputs are measured because Spark's output size estimate is unreliable. An input of unknown
    size, such as a database table, is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the inputs of ``df`` are within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(
    df: DataFrame,
    *keys: str,
    measured: DataFrame | None = None,
    split_bytes: int = ROW_SPLIT_BYTES,
) -> DataFrame:
    """Repartition by ``keys`` if the input would leave most cores idle during expensive work.

    A large input already has enough splits and is not shuffled. A stream has no size, so pass its
    source table as ``measured``.
    """
    input_bytes = estimate_input_bytes(df if measured is None else measured)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, max(input_bytes // _TASK_BYTES, _MIN_TASKS))
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions >= 2 * max(input_bytes / split_bytes, 1)
        else df
    )
