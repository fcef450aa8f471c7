"""Iterative per-group outlier removal that runs until convergence.

Each group is first aggregated to its distinct values, with their frequency (``copies``) and
cumulative count (``upto``). Every pass leaves a contiguous range of these values, so its quartiles
can be derived from the same cumulative counts without sorting again.
"""

import itertools
import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    pandas_udf,
    struct,
)

from lanewise.operators.joins import lookup_join
from lanewise.operators.ordering import running_sums
from lanewise.operators.rows import union_all
from lanewise.operators.skew import apply_by_group_size
from lanewise.quality.fences import FENCE_FACTOR, QUARTILES, compute_fences
from lanewise.sources.tables import read_table
from lanewise.storage.scratch import materialize
from lanewise.warehouse.star import FACT_TABLE

_RESULT_TYPES = {
    "rows_in": "bigint",
    "rows_kept": "bigint",
    "passes": "int",
    "low": "double",
    "high": "double",
    "mean": "double",
}


def compute_stable_ranges(df: DataFrame, key: str, column: str) -> DataFrame:
    """Trim outliers from ``column`` within each ``key`` until a pass removes no rows.

    Returns one row per key with ``rows_in``, ``rows_kept``, the number of ``passes`` that removed
    rows, and the ``low``, ``high`` and ``mean`` of the remaining values.
    """
    value_counts_df = materialize(
        df.dropna(subset=[key, column])
        .groupBy(key, col(column).alias("value"))
        .agg(count("*").alias("copies"))
    )
    return apply_by_group_size(
        value_counts_df,
        [key],
        partial(_trim_in_memory, key),
        partial(_trim_by_joins, key),
    )


def _trim_in_memory(key: str, tally: DataFrame) -> DataFrame:
    """Collect each key's value counts into an array and run all passes in a pandas UDF.

    The nested functions call no code from this package, so executors do not need it installed.
    """

    def trim_group(values: np.ndarray, counts: np.ndarray) -> tuple:
        order = np.argsort(values)
        values, counts, rows_in = values[order], counts[order], counts.sum()
        for passes in itertools.count():
            cum_counts = np.cumsum(counts)
            ranks = [math.ceil(cum_counts[-1] * prob) for prob in QUARTILES.values()]
            q1, q3 = values[np.searchsorted(cum_counts, ranks)]
            margin = FENCE_FACTOR * (q3 - q1)
            is_inlier = (values >= q1 - margin) & (values <= q3 + margin)
            if is_inlier.all():
                return (
                    rows_in,
                    cum_counts[-1],
                    passes,
                    values[0],
                    values[-1],
                    values @ counts / cum_counts[-1],
                )
            values = values[is_inlier]
            counts = counts[is_inlier]

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def trim_groups_udf(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(trim_group, values, counts), columns=list(_RESULT_TYPES)
        )

    grouped_df = (
        tally.repartition(key)
        .groupBy(key)
        .agg(collect_list(struct("value", "copies")).alias("entries"))
    )
    trimmed_df = grouped_df.select(
        key, trim_groups_udf("entries.value", "entries.copies").alias("result")
    )
    return trimmed_df.select(key, "result.*")


def _trim_by_joins(key: str, tally: DataFrame) -> DataFrame:
    """Keep the value counts distributed and run each pass as two aggregations."""
    cumulative_df = materialize(
        running_sums(tally, [key, "value"], {"upto": col("copies")})
    )
    range_exprs = (
        expr("min(upto - copies) AS before"),
        F.sum("copies").alias("rows_kept"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr("sum(value * copies) / sum(copies) AS mean"),
    )
    quartile_exprs = [
        expr(
            f"min(value) FILTER (WHERE upto >= before + ceil(rows_kept * {prob})) AS {name}"
        )
        for name, prob in QUARTILES.items()
    ]
    active_df = materialize(
        cumulative_df.groupBy(key).agg(F.sum("copies").alias("rows_in"), *range_exprs)
    )
    converged_dfs: list[DataFrame] = []
    while not active_df.isEmpty():
        in_range_df = lookup_join(cumulative_df, active_df, [key]).where(
            "value BETWEEN low AND high"
        )
        trimmed_df = materialize(
            lookup_join(
                in_range_df,
                materialize(in_range_df.groupBy(key).agg(*quartile_exprs)),
                [key],
            )
            .where(col("value").between(*compute_fences(col("q1"), col("q3"))))
            .groupBy(key, "rows_in", col("rows_kept").alias("rows_before"))
            .agg(*range_exprs)
        )
        unchanged_df = trimmed_df.where("rows_kept = rows_before")
        converged_dfs.append(unchanged_df.withColumn("passes", lit(len(converged_dfs))))
        active_df = trimmed_df.where("rows_kept < rows_before").drop("rows_before")
    return union_all(converged_dfs).select(key, *_RESULT_TYPES)


def remove_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's normal range of travel times by trimming outliers until none remain."""
    ranges_df = compute_stable_ranges(
        read_table(spark, data_dir, FACT_TABLE), "location_id", "travel_time"
    )
    renames = {
        "low": "min_travel_time",
        "high": "max_travel_time",
        "mean": "mean_travel_time",
    }
    return ranges_df.withColumnsRenamed({"passes": "rounds", **renames})
