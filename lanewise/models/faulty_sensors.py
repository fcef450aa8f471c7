"""Distinguish faulty sensors from congested roads.

In a jam all seven metrics are correlated: speed falls while density, travel time and emissions
rise. Normal behaviour is therefore modelled as one multivariate Gaussian per congestion level. A
reading that fits any of them is real traffic, however slow. A reading that is an outlier under all
of them suggests a sensor fault.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    least,
    lit,
    signum,
    sqrt,
)

from lanewise.functions.measures import is_heavily_congested
from lanewise.models.congestion import filter_labelled
from lanewise.operators.ordering import add_row_numbers
from lanewise.operators.rows import all_non_negative, any_null, with_columns_no_pushdown
from lanewise.quality.stuck_sensors import find_stuck_runs
from lanewise.reports.rows import read_slim_report_rows
from lanewise.schemas import METRICS, NON_NEGATIVE_METRICS
from lanewise.storage.scratch import materialize

# A 7-dimensional Gaussian sample exceeds this squared Mahalanobis distance with probability 1e-6.
OUTLIER_DISTANCE_THRESHOLD = 40.5
# The z-score for the lower confidence bound on a location's fault rate.
CONFIDENCE_Z = 3.0

# Each level's covariance is shrunk towards the pooled covariance, with a prior of this many rows.
_PRIOR_ROWS = len(METRICS) + 1
_VARIANCE_FLOOR = 1e-6
_ROOT_COLUMNS = [f"root_{metric}" for metric in METRICS]


class TrafficState(NamedTuple):
    """A multivariate Gaussian, represented by its affine whitening transform."""

    weights: np.ndarray
    offsets: np.ndarray

    def squared_distance(self) -> str:
        """Return a SQL expression for a reading's squared Mahalanobis distance from the mean."""
        squares = []
        for row, offset in zip(
            self.weights.tolist(), self.offsets.tolist(), strict=True
        ):
            weighted_columns = zip(row, _ROOT_COLUMNS, strict=True)
            terms = " + ".join(
                f"{weight!r}D * {column}"
                for weight, column in weighted_columns
                if weight
            )
            squares.append(f"pow({terms} + {offset!r}D, 2)")
        return " + ".join(squares)


def _fit_states(df: DataFrame) -> list[TrafficState]:
    """Fit one Gaussian per congestion level, shrinking small levels to the pooled covariance."""
    products = (
        col(a) * col(b) for a, b in combinations_with_replacement(_ROOT_COLUMNS, 2)
    )
    level_stats_df = df.groupBy("congestion_level").agg(
        F.count("*").alias("size"),
        array(*map(F.sum, _ROOT_COLUMNS)).alias("sums"),
        array(*map(F.sum, products)).alias("products"),
    )
    moments = [
        _moments(*level) for level in level_stats_df.drop("congestion_level").collect()
    ]
    total_rows, total_scatter = (sum(level[i] for level in moments) for i in (0, 2))
    states = []
    for row_count, means, scatter in moments:
        covariance = (scatter + _PRIOR_ROWS * total_scatter / total_rows) / (
            row_count + _PRIOR_ROWS
        )
        covariance += np.diag(_VARIANCE_FLOOR * (1 + means**2 + covariance.diagonal()))
        weights = np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
        states.append(TrafficState(weights, -weights @ means))
    return states


def _moments(
    row_count: int, sums: list, products: list
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a level's row count, mean vector and scatter matrix."""
    means = np.array(sums) / row_count
    upper = np.zeros((len(_ROOT_COLUMNS), len(_ROOT_COLUMNS)))
    upper[np.triu_indices(len(_ROOT_COLUMNS))] = products
    return (
        row_count,
        means,
        upper + np.triu(upper, 1).T - row_count * np.outer(means, means),
    )


def _flag_outliers(sqrt_df: DataFrame, states: list[TrafficState]) -> DataFrame:
    """Add the outlier flag ``fits_no_state``. No rows are flagged if ``states`` is empty."""
    conditions = [
        f"{state.squared_distance()} > {OUTLIER_DISTANCE_THRESHOLD}" for state in states
    ]
    for i, condition in enumerate(conditions):
        sqrt_df = with_columns_no_pushdown(sqrt_df, **{f"outside_{i}": expr(condition)})
    outlier_sql = " AND ".join(f"outside_{i}" for i in range(len(conditions)))
    return sqrt_df.withColumn("fits_no_state", expr(outlier_sql or "FALSE"))


def count_fault_indicators(readings_df: DataFrame) -> DataFrame:
    """Count the incomplete, negative, implausible and congested readings per location."""
    # A square root transform makes the skewed metrics approximately normal.
    sqrt_cols = (signum(metric) * sqrt(F.abs(metric)) for metric in METRICS)
    sqrt_df = with_columns_no_pushdown(
        readings_df, **dict(zip(_ROOT_COLUMNS, sqrt_cols, strict=True))
    )
    is_non_negative = all_non_negative(NON_NEGATIVE_METRICS)
    is_missing = any_null(NON_NEGATIVE_METRICS)
    train_df = filter_labelled(sqrt_df).filter(is_non_negative & ~any_null(METRICS))
    # Spikes inflate the covariance of the first fit, so refit without the outliers it flags.
    states = _fit_states(
        _flag_outliers(train_df, _fit_states(train_df)).filter("NOT fits_no_state")
    )
    return (
        _flag_outliers(sqrt_df, states)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("readings"),
            count_if(is_missing).alias("missing_readings"),
            count_if(~is_missing & ~is_non_negative).alias("negative_readings"),
            count_if(is_non_negative & col("fits_no_state")).alias(
                "implausible_readings"
            ),
            count_if(is_heavily_congested()).alias("congested_readings"),
        )
    )


def count_stuck_readings(readings_df: DataFrame) -> DataFrame:
    """Count the timestamps in stuck runs per location, omitting locations that have none."""
    runs_df = find_stuck_runs(readings_df)
    return runs_df.groupBy("location_id").agg(
        F.sum("time_count").alias("frozen_readings")
    )


def rank_by_faults(counts_df: DataFrame) -> DataFrame:
    """Rank locations by fault score.

    ``counts_df`` holds the counts from :func:`count_fault_indicators` and
    :func:`count_stuck_readings`.

    ``fault_share`` is the fraction of readings that are incomplete, negative, implausible or stuck.
    ``fault_score`` is its Wilson lower bound, so a few bad readings from a location with little
    data do not rank first. ``is_suspect`` is true if that bound exceeds the network-wide rate.
    """
    fault_count = expr(
        "missing_readings + negative_readings + implausible_readings + frozen_readings"
    )
    fault_rate = least(fault_count / col("readings"), lit(1.0))
    score_cols = {
        "fault_share": fault_rate,
        "fault_score": _wilson_lower_bound(fault_rate, col("readings")),
    }
    scored_df = materialize(counts_df.withColumns(score_cols))
    network_rate_df = scored_df.selectExpr(
        "try_divide(sum(fault_share * readings), sum(readings))"
    )
    ranked_df = add_row_numbers(
        scored_df, [desc("fault_score"), "location_id"], "rank_no"
    )
    return ranked_df.withColumn(
        "is_suspect", col("fault_score") > network_rate_df.scalar()
    )


def _wilson_lower_bound(proportion: Column, count: Column) -> Column:
    z2 = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * sqrt(proportion * (1 - proportion) * count + z2 / 4)
    return (proportion * count + z2 / 2 - margin) / (count + z2)


def faulty_sensor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by the evidence of sensor faults, as opposed to congestion.

    Returns each location's fault indicator counts, ``fault_score``, rank and ``is_suspect``.
    """
    columns = ("location_id", "reading_ts", "congestion_level", *METRICS)
    readings_df = materialize(read_slim_report_rows(spark, data_dir).select(*columns))
    counts_df = count_fault_indicators(readings_df).join(
        count_stuck_readings(readings_df), "location_id", "left"
    )
    return rank_by_faults(counts_df.fillna({"frozen_readings": 0}))
