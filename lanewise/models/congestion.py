"""Classify the congestion level of a reading from its metrics."""

import logging

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, get, lit

from lanewise.functions.measures import CONGESTION_LEVELS
from lanewise.models.features import (
    SEED,
    deduplicate_with_weights,
    feature_vector,
    log_bin,
)
from lanewise.models.holdout import split_by_time
from lanewise.reports.rows import read_slim_report_rows
from lanewise.sources.sensor_format import valid_readings
from lanewise.sources.tables import read_table
from lanewise.storage import files
from lanewise.storage.scratch import resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import append_stream

_log = logging.getLogger(__name__)

# Bin resolution per metric. Density and speed are the strongest predictors of congestion.
_STEPS_PER_DOUBLING = {
    "traffic_volume": 0.5,
    "traffic_speed": 2,
    "traffic_density": 16,
    "travel_time": 1,
    "delay_reduction": 0.25,
    "emission_levels": 1,
    "queue_length_reduction": 0.25,
}
# Lower than any real bin, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1e6


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled with one of the three standard congestion levels."""
    return df.filter(col("congestion_level").isin(*CONGESTION_LEVELS))


def train(df: DataFrame) -> DecisionTreeClassificationModel | None:
    """Fit a decision tree to the labelled rows of ``df``, or return None if there are none."""
    label_index = (
        array_position(lit(list(CONGESTION_LEVELS)), col("congestion_level")) - 1
    )
    train_df = deduplicate_with_weights(
        filter_labelled(df).select(
            *_feature_columns(), label_index.cast("double").alias("label")
        )
    )
    if train_df.isEmpty():
        _log.warning(
            "no labelled reading to learn from: the lowest level will be predicted"
        )
        return None
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(CONGESTION_LEVELS)}}
    label = col("label").alias("label", metadata=label_metadata)
    classifier = DecisionTreeClassifier(
        maxDepth=5, maxBins=256, weightCol="weight", seed=SEED
    )
    model = classifier.fit(
        train_df.select(feature_vector(list(_STEPS_PER_DOUBLING)), label, "weight")
    )
    return model.setRawPredictionCol("").setProbabilityCol("")


def predict(model: DecisionTreeClassificationModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_level`` to a batch or streaming DataFrame.

    If ``model`` is None, every row gets the lowest level.
    """
    if model is None:
        return df.withColumn("predicted_level", lit(CONGESTION_LEVELS[0]))
    scored_df = model.transform(df.select("*", feature_vector(_feature_columns())))
    level = get(lit(list(CONGESTION_LEVELS)), col("prediction").cast("int"))
    return scored_df.select(*df.columns, level.alias("predicted_level"))


def load_or_train_model(
    train_df: DataFrame, path: str
) -> DecisionTreeClassificationModel | None:
    """Load the model from ``path`` if it exists; otherwise train on ``train_df`` and save it."""
    spark = train_df.sparkSession
    if files.exists(spark, path):
        return DecisionTreeClassificationModel.load(path)
    model = train(train_df)
    if model is not None:
        with files.drafting(spark, path) as staging_path:
            model.save(staging_path)
    return model


def _feature_columns() -> list[Column]:
    return [
        coalesce(log_bin(metric, steps), lit(_MISSING_SENTINEL)).alias(metric)
        for metric, steps in _STEPS_PER_DOUBLING.items()
    ]


def congestion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a congestion level classifier on the metrics and test it on the last two weeks.

    Returns the actual and the predicted level of each labelled test row.
    """
    train_df, test_df = split_by_time(read_slim_report_rows(spark, data_dir))
    scored_df = predict(train(train_df), filter_labelled(test_df))
    return scored_df.selectExpr(
        "traffic_id", "congestion_level AS actual_level", "predicted_level"
    )


def stream_congestion_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Score unlabelled streaming readings with a classifier trained on ``wide_readings``.

    The model is trained and saved on the first run, so scoring is consistent across restarts.
    """
    folder = resolve_output_folder(spark, output_dir)
    model = load_or_train_model(
        read_table(spark, data_dir, "wide_readings"), f"{folder}/model"
    )
    scored_df = predict(model, valid_readings(options.messages(spark, data_dir)))
    output_df = scored_df.select(
        "message_id", "reading_ts", "traffic_density", "predicted_level"
    )
    return append_stream(output_df, folder, "scored_readings", options)
