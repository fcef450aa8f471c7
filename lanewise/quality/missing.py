"""Imputation of missing measurements."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, isnotnull, isnull, lit

from lanewise.operators.joins import lookup_join
from lanewise.operators.quantiles import (
    OrderStatistic,
    compute_order_statistics,
    overall_order_statistics,
    discrete_quantile,
)
from lanewise.schemas import FLOW_METRICS
from lanewise.session import run_concurrently
from lanewise.sources.tables import read_table
from lanewise.storage.scratch import materialize
from lanewise.warehouse.star import FACT_TABLE


def fill_with_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with the exact median per ``key``, falling back to the global median.

    ``filled_count`` holds the number of values imputed in each row.
    """
    median_specs = {}
    for column in columns:
        median_specs[f"{column}_lower"] = discrete_quantile(column, 0.5)
        median_specs[f"{column}_upper"] = OrderStatistic(
            column, lambda count: floor(count / 2) + 1
        )

    def compute_group_medians() -> DataFrame:
        stats_df = compute_order_statistics(
            df.filter(isnotnull(key)), [key], median_specs
        )
        median_exprs = (
            f"({name}_lower + {name}_upper) / 2 AS {name}_median" for name in columns
        )
        return materialize(stats_df.selectExpr(key, *median_exprs))

    group_medians_df, global_stats = run_concurrently(
        df.sparkSession,
        compute_group_medians,
        partial(overall_order_statistics, df, median_specs),
    )
    filled_cols, filled_count = {}, lit(0)
    for column in columns:
        lower = global_stats[f"{column}_lower"]
        upper = global_stats[f"{column}_upper"]
        global_median = None if lower is None else (lower + upper) / 2
        filled_cols[column] = coalesce(column, f"{column}_median", lit(global_median))
        filled_count += (isnull(column) & isnotnull(filled_cols[column])).cast("int")
    return (
        lookup_join(df, group_medians_df, [key], "left")
        .withColumn("filled_count", filled_count)
        .withColumns(filled_cols)
        .select(*df.columns, "filled_count")
    )


def fill_missing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing volume, speed and density with the location's median, keeping every row."""
    facts_df = read_table(spark, data_dir, FACT_TABLE).select(
        "traffic_id", "location_id", *FLOW_METRICS
    )
    return fill_with_medians(facts_df, "location_id", FLOW_METRICS)
