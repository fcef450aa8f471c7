"""Rate-limit events per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    element_at,
    explode,
    get,
    sort_array,
    when,
)

from lanewise.functions.times import to_micros, micros_between, shift_time
from lanewise.operators.joins import lookup_join
from lanewise.operators.skew import apply_by_group_size
from lanewise.operators.time_joins import as_of_join
from lanewise.storage.scratch import materialize


def throttle_event_times(
    df: DataFrame, keys: Sequence[str], time_col: str, cooldown: timedelta
) -> DataFrame:
    """Accept each key's first event, then each one at least ``cooldown`` after the last accepted.

    The result has the columns ``keys`` and ``time_col``.
    """
    return apply_by_group_size(
        df.select(*keys, time_col),
        keys,
        lambda small_df: _throttle_in_memory(small_df, keys, time_col, cooldown),
        lambda large_df: _throttle_by_pointer_jumping(
            large_df, keys, time_col, cooldown
        ),
    )


def _throttle_in_memory(
    df: DataFrame, keys: Sequence[str], time_col: str, cooldown: timedelta
) -> DataFrame:
    """Collect each key's timestamps into a sorted array and throttle them with a fold."""

    def append_if_allowed(acc: Column, ts: Column) -> Column:
        cooldown_elapsed = micros_between(element_at(acc, -1), ts) >= to_micros(
            cooldown
        )
        return when(cooldown_elapsed, array_append(acc, ts)).otherwise(acc)

    return (
        df.groupBy(*keys)
        .agg(sort_array(collect_set(time_col)).alias("times"))
        .withColumn("first", array(get("times", 0)))
        .select(
            *keys,
            explode(aggregate("times", "first", append_if_allowed)).alias(time_col)
        )
    )


def _throttle_by_pointer_jumping(
    df: DataFrame, keys: Sequence[str], time_col: str, cooldown: timedelta
) -> DataFrame:
    """Find a chain of n accepted timestamps by pointer jumping, using O(log n) joins.

    Each timestamp points to the one that would be accepted next. Each iteration follows the
    pointers from all timestamps accepted so far, then doubles the distance that the pointers span.
    """
    join_keys = [*keys, time_col]
    times_df = materialize(df.distinct())
    cooldowns_df = times_df.withColumn("wait_end", shift_time(time_col, cooldown))
    targets_df = times_df.withColumnRenamed(time_col, "target")
    pointers_df = as_of_join(
        cooldowns_df, targets_df, keys, "wait_end", "target", forward=True
    )
    pointers_df = pointers_df.select(*join_keys, "target").dropna(subset="target")
    accepted_df = times_df.groupBy(*keys).agg(F.min(time_col).alias(time_col))
    while True:
        pointers_df = materialize(pointers_df)
        active_pointers_df = lookup_join(
            pointers_df, accepted_df, join_keys, "left_semi", skewed=False
        )
        newly_accepted_df = materialize(
            active_pointers_df.select(*keys, col("target").alias(time_col))
        )
        if newly_accepted_df.isEmpty():
            return accepted_df
        accepted_df = accepted_df.unionByName(newly_accepted_df)
        first_hop_df = pointers_df.withColumnRenamed("target", "stopover")
        second_hop_df = pointers_df.withColumnRenamed(time_col, "stopover")
        pointers_df = lookup_join(
            first_hop_df, second_hop_df, [*keys, "stopover"]
        ).drop("stopover")
