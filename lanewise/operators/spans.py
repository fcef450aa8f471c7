"""Merge timestamps and short time intervals into longer ones (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lanewise.functions.times import to_micros, micros_between


def merge_intervals(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    ``df`` must have ``start_ts`` and ``end_ts`` columns. All intervals of a key are shuffled to one
    task, so merge a hot key in two steps: first within each day, by adding the day to ``keys``, and
    then across days. After the first step, its interval count is bounded by the date range.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(prev_max_end, "start_ts")
    return (
        df.withColumn("_opens", gap_micros > to_micros(max_gap))
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *aggregates
        )
        .drop("_span")
    )
