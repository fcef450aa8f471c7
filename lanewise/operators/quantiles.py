"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one task. Here only small
groups are sorted in memory. For a large group, values are counted in histogram buckets, and the
bucket containing the target rank is subdivided until all its values are equal. Sensor readings
have low precision, so this usually converges in one pass.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from lanewise.operators.joins import lookup_join
from lanewise.operators.skew import apply_by_group_size
from lanewise.storage.scratch import materialize

_NUM_BINS = 16_384


class OrderStatistic(NamedTuple):
    """The value of ``column`` at the 1-based rank ``position(n)`` among its n non-null values."""

    column: str
    position: Callable[[Column], Column]


def discrete_quantile(column: str, fraction: float) -> OrderStatistic:
    """Define the smallest value whose cumulative distribution is at least ``fraction``."""
    return OrderStatistic(column, lambda count: ceil(count * fraction))


def percentile_bounds(
    column: str, fraction: float
) -> tuple[OrderStatistic, OrderStatistic]:
    """Return the two order statistics that bound an interpolated percentile."""
    return (
        OrderStatistic(column, lambda count: floor((count - 1) * fraction) + 1),
        OrderStatistic(column, lambda count: ceil((count - 1) * fraction) + 1),
    )


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, OrderStatistic],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with the ``wanted`` statistics and any additional ``aggregates``.

    A statistic is null if the group has no non-null values in its column.
    """
    columns = _get_value_columns(wanted)

    def compute_by_sorting(groups_df: DataFrame) -> DataFrame:
        array_names = {column: f"_sorted_{column}" for column in columns}
        # Repartition first, since partial aggregation does not shrink collect_list's shuffle.
        grouped = groups_df.repartition(*keys).groupBy(*keys)
        collected_df = grouped.agg(
            *aggregates,
            *(
                sort_array(collect_list(column)).alias(name)
                for column, name in array_names.items()
            ),
        )
        stat_cols = {
            name: get(
                array_names[column], position(size(array_names[column])).cast("int") - 1
            )
            for name, (column, position) in wanted.items()
        }
        return collected_df.withColumns(stat_cols).drop(*array_names.values())

    def compute_by_histogram(groups_df: DataFrame) -> DataFrame:
        buckets_df = _find_converged_buckets(groups_df, keys, wanted, materialize)
        stats_df = buckets_df.groupBy(*keys).agg(
            *(
                expr(f"max(low) FILTER (WHERE name = '{name}')").alias(name)
                for name in wanted
            )
        )
        aggregated_df = (
            groups_df.groupBy(*keys)
            .agg(F.count("*").alias("_rows"), *aggregates)
            .drop("_rows")
        )
        return lookup_join(
            aggregated_df, stats_df, keys, "left", match_nulls=True, skewed=False
        )

    return apply_by_group_size(rows, keys, compute_by_sorting, compute_by_histogram)


def overall_order_statistics(
    rows: DataFrame, wanted: Mapping[str, OrderStatistic]
) -> dict[str, float | None]:
    """Compute the ``wanted`` statistics over all of ``rows``; None where a column has no values."""

    def materialize_on_driver(buckets_df: DataFrame) -> DataFrame:
        # Each pass yields one row per statistic, too few to justify a scratch table.
        return rows.sparkSession.createDataFrame(buckets_df.toArrow())

    results = dict(
        _find_converged_buckets(rows, [], wanted, materialize_on_driver)
        .select("name", "low")
        .collect()
    )
    return {name: results.get(name) for name in wanted}


def _get_value_columns(wanted: Mapping[str, OrderStatistic]) -> list[str]:
    return list(dict.fromkeys(statistic.column for statistic in wanted.values()))


def _find_converged_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, OrderStatistic],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refine a bucket per group and statistic until ``low`` and ``high`` both equal the result.

    ``materialize_fn`` stores the output of each pass, which has one row per group and ``name``.
    """
    series_keys = [*keys, "source"]
    values_df = rows.unpivot(
        list(keys), _get_value_columns(wanted), "source", "value"
    ).dropna(subset="value")

    count = F.sum("size").over(Window.partitionBy(*series_keys))
    targets = [
        struct(
            lit(name).alias("name"),
            lit(column).alias("searched"),
            position(col("count")).cast("long").alias("position"),
        )
        for name, (column, position) in wanted.items()
    ]
    # Log-scale buckets cover all doubles without needing the value range in advance.
    log_bucket = expr(f"floor(signum(value) * log1p(abs(value)) * {_NUM_BINS})")
    coarse_df = (
        _compute_bucket_stats(values_df, series_keys, log_bucket)
        .withColumn("count", count)
        .select("*", inline(array(*targets)))
        .filter("source = searched")
    )
    buckets_df = materialize_fn(_select_target_bucket(coarse_df, series_keys))

    linear_bucket = expr(f"floor((value - low) / (high - low) * {_NUM_BINS})")
    while not (unconverged_df := buckets_df.filter("low < high")).isEmpty():
        candidates_df = lookup_join(
            values_df, unconverged_df, series_keys, match_nulls=True
        ).filter("value BETWEEN low AND high")
        refined_df = _compute_bucket_stats(
            candidates_df, [*series_keys, "name", "position"], linear_bucket
        )
        buckets_df = materialize_fn(
            _select_target_bucket(refined_df, series_keys).unionByName(
                buckets_df.filter("low = high")
            )
        )
    return buckets_df


def _compute_bucket_stats(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's size and range, and the total size of lower buckets as ``before``."""
    window = Window.partitionBy(*keys).orderBy("cell")
    return (
        values_df.groupBy(*keys, bucket.alias("cell"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("before", F.sum("size").over(window) - col("size"))
    )


def _select_target_bucket(
    buckets_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    return (
        buckets_df.withColumn("position", expr("position - before"))
        .filter("position BETWEEN 1 AND size")
        .select(*series_keys, "name", "position", "low", "high")
    )
