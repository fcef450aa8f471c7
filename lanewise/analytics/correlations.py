"""Pairwise correlations between traffic metrics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, sqrt, struct, try_divide, when

from lanewise.reports.rows import read_slim_report_rows
from lanewise.schemas import METRICS


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of ``columns`` where both are non-null.

    A single scan sums values, squares and cross products per null pattern. Each pair then combines
    the patterns in which both columns are present. One ``corr`` per pair would need more
    aggregation buffers than Spark's codegen supports. The result is null if a column is constant.
    """
    pairs = list(combinations(sorted(columns), 2))
    null_pattern_stats = (
        _center_columns(df, columns)
        .groupBy(*(isnull(column).alias(f"no_{column}") for column in columns))
        .agg(
            count("*").alias("size"),
            *(_summary_stats(column).alias(column) for column in columns),
            *(F.sum(col(a) * col(b)).alias(f"{a}_{b}") for a, b in pairs),
        )
    )
    stack_args = ", ".join(f"'{a}', '{b}', {a}, {b}, {a}_{b}" for a, b in pairs)
    pair_stats = null_pattern_stats.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (metric_a, metric_b, a, b, products)",
        "size",
    ).filter("products IS NOT NULL")

    def centered_norm(side: str) -> Column:
        has_variance = F.min(f"{side}.low") < F.max(f"{side}.high")
        sum_of_squares = F.sum(f"{side}.squares") - F.sum(f"{side}.total") ** 2 / F.sum(
            "size"
        )
        return when(has_variance & (sum_of_squares > 0), sqrt(sum_of_squares))

    co_moment = F.sum("products") - F.sum("a.total") * F.sum("b.total") / F.sum("size")
    correlations = pair_stats.groupBy("metric_a", "metric_b").agg(
        F.sum("size").alias("pair_count"),
        try_divide(co_moment, centered_norm("a") * centered_norm("b")).alias(
            "correlation"
        ),
    )
    values_sql = ", ".join(map(str, pairs))
    all_pairs = df.sparkSession.sql(f"VALUES {values_sql} AS pairs(metric_a, metric_b)")
    return all_pairs.join(correlations, all_pairs.columns, "left").fillna(
        {"pair_count": 0}
    )


def _center_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract one complete row from the columns to keep sums of squares numerically stable."""
    offsets = df.select(*columns).dropna().first() or dict.fromkeys(columns, 0.0)
    return df.select(
        [(col(column) - offsets[column]).alias(column) for column in columns]
    )


def _summary_stats(column: str) -> Column:
    value = col(column)
    return struct(
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the seven metrics over the report rows."""
    return pairwise_correlations(read_slim_report_rows(spark, data_dir), METRICS)
