"""Outlier removal and flagging."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct

from lanewise.operators.joins import lookup_join
from lanewise.operators.quantiles import (
    compute_order_statistics,
    overall_order_statistics,
)
from lanewise.quality.fences import QUARTILES, exact_quartiles, compute_fences
from lanewise.reports.profiles import sort_by_frequency, count_row_frequencies
from lanewise.reports.rows import (
    REPORT_METRICS,
    drop_incomplete_rows,
    build_slim_report_rows,
    read_slim_report_rows,
)
from lanewise.schemas import METRICS
from lanewise.sources.tables import read_table
from lanewise.storage.editions import write_table
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.warehouse.star import FACT_TABLE, Star

DEFAULT_RANK_ERROR = 0.05
# Merging quantile sketches across tasks loses precision, so use a higher accuracy than requested.
_SKETCH_MARGIN = 10

_STEP_STATS_SCHEMA = pa.schema(
    {
        "step_no": pa.int32(),
        "metric": pa.string(),
        "rows_in": pa.int64(),
        **dict.fromkeys(("q1", "q3", "lower_fence", "upper_fence"), pa.float64()),
        "rows_out": pa.int64(),
    }
)


class TrimStep(NamedTuple):
    """Outlier removal statistics for one metric. Quartiles and fences are None if it has no values."""

    metric: str
    rows_in: int
    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None


def approximate_quartiles(
    column: str, rank_error: float = DEFAULT_RANK_ERROR
) -> Column:
    """Return an aggregate array of two column values that approximate Q1 and Q3 by rank."""
    accuracy = math.ceil(_SKETCH_MARGIN / rank_error)
    return percentile_approx(column, list(QUARTILES.values()), accuracy)


def trim_approximately(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> tuple[DataFrame, list[TrimStep]]:
    """Remove outliers and nulls column by column, using approximate quartiles of the remaining rows.

    Returns the filtered DataFrame and per-step statistics. ``df`` is scanned once per column.
    """
    steps = []
    for column in columns:
        quartiles_expr = approximate_quartiles(column, rank_error)
        count, quartiles = df.agg(F.count("*"), quartiles_expr).collect()[0]
        step = (
            TrimStep(column, count, *quartiles, *compute_fences(*quartiles))
            if quartiles
            else TrimStep(column, count)
        )
        df = df.filter(col(column).between(step.lower_fence, step.upper_fence))
        steps.append(step)
    return df, steps


def trim_exactly(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter rows like :func:`trim_approximately`, but using exact quartiles."""
    for column in columns:
        q1, q3 = overall_order_statistics(df, exact_quartiles(column)).values()
        if q1 is None:
            return df.limit(0)
        df = df.filter(col(column).between(*compute_fences(q1, q3)))
    return df


def summarize_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Return one row per column with its non-null count and approximate quartiles, in one scan."""
    summary_exprs = (
        struct(
            F.count(column).alias("value_count"),
            approximate_quartiles(column, rank_error).alias("quartiles"),
        ).alias(column)
        for column in columns
    )
    summary_df = df.agg(*summary_exprs).unpivot([], list(columns), "metric", "found")
    return summary_df.selectExpr(
        "metric",
        "found.value_count",
        "found.quartiles[0] AS q1",
        "found.quartiles[1] AS q3",
    )


def remove_outliers_single_pass(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Keep rows within the fences of all ``columns``, computed in one scan of the full input."""
    for column, _, q1, q3 in summarize_quartiles(df, columns, rank_error).collect():
        if q1 is None:
            return df.limit(0)
        df = df.filter(col(column).between(*compute_fences(q1, q3)))
    return df


def find_outliers_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per value outside the exact fences for its ``key`` and column.

    The output has the input columns plus ``metric``, ``metric_value`` and both fences.
    """
    quartile_specs = {}
    for column in columns:
        quartile_specs |= exact_quartiles(column, prefix=f"{column}_")
    quartiles_df = materialize(compute_order_statistics(df, [key], quartile_specs))
    stack_args = ", ".join(
        f"'{name}', {name}, {name}_q1, {name}_q3" for name in columns
    )
    lower, upper = compute_fences(col("q1"), col("q3"))
    return (
        lookup_join(df, quartiles_df, [key])
        .selectExpr(
            "*",
            f"stack({len(columns)}, {stack_args}) AS (metric, metric_value, q1, q3)",
        )
        .withColumns({"lower_fence": lower, "upper_fence": upper})
        .filter("metric_value NOT BETWEEN lower_fence AND upper_fence")
        .drop("q1", "q3", *quartile_specs)
    )


def _read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = drop_incomplete_rows(read_slim_report_rows(spark, data_dir))
    return df.select("traffic_id", "reading_ts", "location_id", *REPORT_METRICS)


def metric_quartiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Approximate the first and third quartile of each metric over the clean report rows."""
    return summarize_quartiles(
        _read_clean_readings(spark, data_dir), REPORT_METRICS, rank_error
    )


def remove_outliers_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Remove outliers one metric at a time using approximate quartiles.

    Writes the remaining rows to ``trimmed_readings`` and returns one row of statistics per step.
    """
    readings_df = materialize(_read_clean_readings(spark, data_dir))
    trimmed_df, steps = trim_approximately(readings_df, REPORT_METRICS, rank_error)
    written_df = write_table(
        resolve_output_folder(spark, output_dir), "trimmed_readings", trimmed_df
    )
    rows_out = [*(step.rows_in for step in steps[1:]), written_df.count()]
    step_stats = [
        {"step_no": index + 1, **step._asdict(), "rows_out": rows_out[index]}
        for index, step in enumerate(steps)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(step_stats, _STEP_STATS_SCHEMA))


def remove_outliers_one_pass(
    spark: SparkSession, data_dir: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Remove outliers for all metrics at once, in two scans and independently of metric order."""
    return remove_outliers_single_pass(
        _read_clean_readings(spark, data_dir), REPORT_METRICS, rank_error
    )


def remove_outliers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers one metric at a time, using exact quartiles for deterministic results."""
    return trim_exactly(
        materialize(_read_clean_readings(spark, data_dir)), REPORT_METRICS
    )


def cleaned_row_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each complete report row after exact outlier removal.

    Results are sorted by descending frequency.
    """
    star = Star.read(spark, data_dir)
    clean_df = materialize(
        drop_incomplete_rows(build_slim_report_rows(star)).select(*star.facts.columns)
    )
    trimmed_star = star.with_facts(trim_exactly(clean_df, REPORT_METRICS))
    return sort_by_frequency(count_row_frequencies(trimmed_star.joined()))


def location_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers within each location, returning one row per flagged fact and metric.

    Fences are computed per location so that busy roads are not compared with quiet ones.
    """
    facts_df = read_table(spark, data_dir, FACT_TABLE).filter("location_id IS NOT NULL")
    return find_outliers_by_key(facts_df, "location_id", METRICS).select(
        "traffic_id",
        "metric",
        "location_id",
        "metric_value",
        "lower_fence",
        "upper_fence",
    )
