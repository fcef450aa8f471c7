"""Detect distribution drift between an incoming delivery and the warehouse before loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from lanewise.operators.ordering import running_sums
from lanewise.operators.rows import union_all
from lanewise.schemas import METRICS
from lanewise.sources.tables import read_table
from lanewise.storage.scratch import materialize
from lanewise.warehouse.star import FACT_TABLE

_SIDES = ("stored", "delivered")


def compute_drift(
    stored_df: DataFrame, delivered_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return both sides' counts and exact medians per metric, and the ``distance`` between them.

    ``distance`` is the Kolmogorov-Smirnov statistic: the largest gap between the empirical CDFs.
    Values are pre-aggregated before the shuffle, and cumulative counts use range partitioning.
    """
    values_df = union_all(
        df.unpivot([lit(side).alias("side")], list(metrics), "metric", "value")
        for side, df in zip(_SIDES, (stored_df, delivered_df), strict=True)
    )
    count_exprs = (count_if(col("side") == side).alias(side) for side in _SIDES)
    counts_df = materialize(values_df.groupBy("metric", "value").agg(*count_exprs))
    totals_df = materialize(_compute_metric_totals(counts_df, metrics))

    sum_cols = {f"{side}_reached": col(side) for side in _SIDES}
    cumulative_df = running_sums(
        counts_df.dropna(subset="value"), ["metric", "value"], sum_cols
    )

    def cumulative_count(side: str) -> Column:
        return col(f"{side}_reached") - col(f"{side}_before")

    def median(side: str) -> Column:
        is_at_or_above_median = 2 * cumulative_count(side) >= greatest(
            f"{side}_values", lit(1)
        )
        return F.min(when(is_at_or_above_median, col("value"))).alias(f"{side}_median")

    stored_cdf, delivered_cdf = (
        try_divide(cumulative_count(s), f"{s}_values") for s in _SIDES
    )
    stats_df = (
        cumulative_df.join(broadcast(totals_df), "metric")
        .groupBy("metric")
        .agg(
            *map(median, _SIDES),
            F.max(F.abs(stored_cdf - delivered_cdf)).alias("distance"),
        )
    )
    return totals_df.drop(*(f"{side}_before" for side in _SIDES)).join(
        stats_df, "metric", "left"
    )


def _compute_metric_totals(counts_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each side's non-null count, null count and cumulative offset per metric.

    The offset is the number of non-null values in all preceding metrics.
    """
    metrics_df = counts_df.sparkSession.range(1).select(
        explode(lit(list(metrics))).alias("metric")
    )
    sum_exprs = (
        expr(
            f"zeroifnull(sum({side}) FILTER (WHERE value {predicate})) AS {side}_{suffix}"
        )
        for suffix, predicate in (("values", "IS NOT NULL"), ("nulls", "IS NULL"))
        for side in _SIDES
    )
    preceding_window = Window.orderBy("metric").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        f"{s}_before": zeroifnull(F.sum(f"{s}_values").over(preceding_window))
        for s in _SIDES
    }
    return (
        union_all([counts_df, metrics_df])
        .groupBy("metric")
        .agg(*sum_exprs)
        .withColumns(offsets)
    )


def delivery_drift_check(
    spark: SparkSession, data_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Measure the drift of each metric in ``wide_readings`` relative to the fact table.

    A large distance suggests a unit change or failing sensors.
    """
    delivered_df = read_table(spark, delivery_dir or data_dir, "wide_readings")
    return compute_drift(read_table(spark, data_dir, FACT_TABLE), delivered_df, METRICS)
