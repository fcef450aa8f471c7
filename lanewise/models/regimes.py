"""Cluster readings into traffic regimes, such as free flow and jam."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    rint,
    stddev_pop,
    struct,
)

from lanewise.models.features import SEED, deduplicate_with_weights, feature_vector
from lanewise.operators.rows import all_non_negative
from lanewise.reports.rows import read_slim_report_rows
from lanewise.schemas import FLOW_METRICS
from lanewise.storage.editions import write_table
from lanewise.storage.scratch import materialize, resolve_output_folder

# To fit the centroids, points are quantized to a grid with this many steps per standard deviation.
_GRID_LINES = 20


def with_regimes(df: DataFrame, columns: Sequence[str], num_clusters: int) -> DataFrame:
    """Add ``regime``, each row's k-means cluster over the standardized ``columns``."""
    scaled_cols = _standardize_columns(df, columns)
    quantized_df = df.select(
        [rint(col * _GRID_LINES) / _GRID_LINES for col in scaled_cols]
    )
    points_df = deduplicate_with_weights(quantized_df.toDF(*columns)).select(
        feature_vector(columns), "weight"
    )
    if points_df.count() < 2:
        return df.withColumn("regime", lit(0))
    model = KMeans(
        k=num_clusters, maxIter=50, tol=0.01, seed=SEED, weightCol="weight"
    ).fit(points_df)

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (col - float(value)) ** 2
            for col, value in zip(scaled_cols, centroid, strict=True)
        )

    distances = array(*map(squared_distance, model.clusterCenters()))
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return df.withColumn("regime", nearest_cluster.cast("int"))


def _standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale the columns to mean 0 and standard deviation 1. A constant column becomes 0."""
    moments = (struct(avg(column), stddev_pop(column)) for column in columns)
    return [
        (F.col(column) - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(
            columns, df.agg(*moments).collect()[0], strict=True
        )
    ]


def traffic_regime_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, regimes: int = 5
) -> DataFrame:
    """Cluster the readings into regimes by volume, speed and density.

    Writes each regime's size and means to ``regime_profiles`` and returns the clustered readings.
    """
    valid_df = read_slim_report_rows(spark, data_dir).filter(
        all_non_negative(FLOW_METRICS)
    )
    readings_df = materialize(valid_df.select("traffic_id", *FLOW_METRICS))
    clustered_df = with_regimes(readings_df, FLOW_METRICS, regimes)
    profiles_df = clustered_df.groupBy("regime").agg(
        count("*").alias("readings"),
        *(
            avg(metric).alias(metric.replace("traffic", "mean"))
            for metric in FLOW_METRICS
        ),
    )
    write_table(
        resolve_output_folder(spark, output_dir), "regime_profiles", profiles_df
    )
    return clustered_df
