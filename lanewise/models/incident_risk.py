"""Predict incident probability from features that are known in advance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, zeroifnull

from lanewise.functions.measures import INCIDENT_TYPES, WEATHER_CONDITIONS, has_incident
from lanewise.models.features import (
    deduplicate_with_weights,
    feature_vector,
    one_hot_encode,
    log_bin,
)
from lanewise.models.holdout import split_by_time
from lanewise.reports.rows import read_report_rows
from lanewise.storage.scratch import materialize

# Categories to one-hot encode for each feature. Nulls and other values encode as all zeros.
_CATEGORIES = {
    "weather_condition": WEATHER_CONDITIONS,
    "hour_of_day": range(24),
    "day_of_week": range(7),
    "number_of_lanes": range(1, 9),
}


def fit_risk_model(df: DataFrame) -> Column:
    """Fit a logistic regression to report rows and return the risk as a column expression.

    The features are weather, hour, weekday, lane count and population density. The risk is 0 if
    ``df`` is empty.
    """
    population_bin = zeroifnull(log_bin("population_density", 1))
    label = has_incident().cast("double")
    train_df = deduplicate_with_weights(
        df.select(*_CATEGORIES, population_bin.alias("area"), label.alias("label"))
    )
    if train_df.isEmpty():
        return lit(0.0)

    flags = [
        flag
        for column, values in _CATEGORIES.items()
        for flag in one_hot_encode(column, values)
    ]
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4
    )
    model = regression.fit(
        train_df.select(feature_vector([*flags, "area"]), "label", "weight")
    )
    terms = zip(
        [*flags, population_bin], model.coefficients.toArray().tolist(), strict=True
    )
    log_odds = sum(
        (feature * coef for feature, coef in terms), start=lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))


def incident_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an incident risk model on weather, time and road; test it on the last two weeks.

    Only rows with one of the three standard incident types are used.
    """
    columns = (
        "traffic_id",
        "reading_ts",
        "incident_type",
        "population_density",
        *_CATEGORIES,
    )
    # Materialize so the star schema join runs once, not for each of the three passes.
    splits = split_by_time(
        materialize(read_report_rows(spark, data_dir).select(*columns))
    )
    train_df, test_df = (
        df.filter(col("incident_type").isin(*INCIDENT_TYPES)) for df in splits
    )
    risk = fit_risk_model(train_df)
    return test_df.select(
        "traffic_id", has_incident().alias("had_incident"), risk.alias("risk")
    )
