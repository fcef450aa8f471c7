"""Global row numbers and running sums without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, zeroifnull

from lanewise.storage.scratch import materialize


def running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add each of ``sums`` as a running sum, along with its grand total as ``<name>_total``.

    The rows are range-partitioned on ``order_by``. Each partition is summed independently and
    offset by the total of the preceding partitions. ``order_by`` should have no ties, and the
    summed expressions no nulls.
    """
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = df.repartitionByRange(*order_by)
    ranged_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_names = {name: f"_start_{name}" for name in sums}
    offsets_df = (
        ranged_df.groupBy("_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in sums.items()))
        .select(
            "_range",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(offset_names[name])
                for name in sums
            ),
            *(F.sum(name).over(total_window).alias(f"{name}_total") for name in sums),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: col(offset_names[name]) + F.sum(expr).over(running_window)
        for name, expr in sums.items()
    }
    # The offsets are safe to broadcast: there is at most one row per shuffle partition.
    return (
        ranged_df.join(broadcast(offsets_df), "_range")
        .withColumns(running_cols)
        .drop("_range", *offset_names.values())
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, offset: int = 0
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers by ``order_by``, from ``offset + 1``."""
    numbered_df = running_sums(df, order_by, {name: lit(1)}).drop(f"{name}_total")
    return numbered_df.withColumn(name, col(name) + offset)
