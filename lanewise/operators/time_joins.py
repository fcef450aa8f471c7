"""Time-based joins that match at most one record per row, without a per-key cross product.

Both sides are reduced to their distinct timestamps and sorted together. The sort is partitioned by
key and time block, so a skewed key is spread over as many tasks as it has blocks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from lanewise.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
)
from lanewise.operators.joins import lookup_join
from lanewise.operators.rows import union_all

_TOLERANCES_PER_BLOCK = 16


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    block_size: timedelta = 6 * HOUR,
) -> DataFrame:
    """Left-join each row to the latest record with the same key at or before ``left_time_col``.

    With ``forward``, match the earliest record at or after that time. ``right_df`` must be unique
    on ``keys`` and ``right_time_col``. A row with no match in its own time block uses the record
    carried over from preceding blocks, which a second window finds using one row per block.
    """
    sort_order = desc if forward else asc
    record_struct = struct(
        *(column for column in right_df.columns if column not in keys)
    )
    records_df = right_df.select(
        *keys, col(right_time_col).alias("_time"), record_struct.alias("_record")
    )
    left_times_df = left_df.select(*keys, col(left_time_col).alias("_time")).distinct()
    timeline_df = union_all([records_df, left_times_df]).withColumns(
        {"_block": floor_time("_time", block_size), "_asks": isnull("_record")}
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(
        sort_order("_time"), "_asks"
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    filled_df = timeline_df.select(
        *keys,
        "_block",
        "_time",
        "_asks",
        last("_record", ignorenulls=True).over(running_window).alias("_record"),
        isnull(lead("_asks").over(block_window)).alias("_closes"),
    )

    key_window = Window.partitionBy(*keys).orderBy(sort_order("_block"))
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = filled_df.filter("_closes").select(
        *keys,
        "_block",
        last("_record", ignorenulls=True).over(preceding_window).alias("_opening"),
    )
    matches_df = (
        filled_df.filter("_asks")
        .join(carryover_df, [*keys, "_block"])
        .withColumn("_record", coalesce("_record", "_opening"))
        .select(*keys, col("_time").alias(left_time_col), "_record.*")
    )
    return lookup_join(left_df, matches_df, [*keys, left_time_col], "left")


def nearest_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    tolerance: timedelta,
    record_id: str,
) -> DataFrame:
    """Left-join each row to the record with the same key that is nearest in time.

    A match must be within ``tolerance`` in either direction, and ties go to the lowest
    ``record_id``. Records near a block boundary are replicated to the adjacent block.
    """
    block_size = max(tolerance, timedelta(seconds=1)) * _TOLERANCES_PER_BLOCK
    value_cols = [column for column in right_df.columns if column not in keys]
    blocks = (
        floor_time(shift_time(right_time_col, offset), block_size)
        for offset in (-tolerance, tolerance)
    )
    records_df = right_df.withColumn("_time", col(right_time_col)).withColumn(
        "_block", explode(array_distinct(array(*blocks)))
    )
    left_times_df = left_df.select(
        *keys,
        col(left_time_col).alias("_time"),
        floor_time(left_time_col, block_size).alias("_block"),
        lit(True).alias("_asks"),
    )
    timeline_df = (
        union_all([records_df, left_times_df])
        .groupBy(*keys, "_block", "_time")
        .agg(
            F.max("_asks").alias("_asks"),
            *(min_by(column, record_id).alias(column) for column in value_cols),
        )
    )

    def find_candidate(order: Column) -> Column:
        window = Window.partitionBy(*keys, "_block").orderBy(order)
        record = when(isnotnull(record_id), struct(*value_cols))
        return last(record, ignorenulls=True).over(window)

    def build_sort_key(candidate: Column) -> Column:
        distance = F.abs(micros_between("_time", candidate[right_time_col]))
        sort_key = struct(
            distance.alias("distance"), candidate[record_id], candidate.alias("record")
        )
        return when(distance <= to_micros(tolerance), sort_key)

    matches_df = (
        timeline_df.withColumn("_before", find_candidate(asc("_time")))
        .withColumn("_after", find_candidate(desc("_time")))
        .filter("_asks")
        .withColumn(
            "_best",
            least(build_sort_key(col("_before")), build_sort_key(col("_after"))),
        )
        .select(*keys, col("_time").alias(left_time_col), "_best.record.*")
    )
    return lookup_join(left_df, matches_df, [*keys, left_time_col], "left")
