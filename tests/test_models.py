"""Tests that evaluate the models on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lanewise.functions.measures import CONGESTION_LEVELS, INCIDENT_TYPES
from lanewise.models.congestion import (
    congestion_classifier,
    load_or_train_model,
    stream_congestion_scoring,
)
from lanewise.models.faulty_sensors import faulty_sensor_detection
from lanewise.models.holdout import split_by_time
from lanewise.models.incident_risk import incident_risk_model
from lanewise.models.regimes import traffic_regime_clusters, with_regimes
from lanewise.models.travel_time import travel_time_regression
from lanewise.models.volume_forecast import volume_forecast
from lanewise.schemas import FLOW_METRICS, METRICS
from lanewise.storage.editions import get_latest_version_path
from lanewise.warehouse.star import DIMENSION_IDS
from tests.support.compare import run_sql_definition, run_sql
from tests.support.tables import add_file, collect_column, utc


@pytest.fixture(scope="module")
def split(medium_tables):
    """Return the training and test sets as pandas DataFrames."""
    pdf = run_sql_definition(medium_tables, "split_rows")
    return pdf[~pdf.is_test], pdf[pdf.is_test]


def test_split_holds_out_last_fourteen_calendar_days(spark):
    timestamps = [
        utc("2024-03-01 23:59:59"),
        utc("2024-03-02"),
        utc("2024-03-15 00:00:01"),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "reading_ts timestamp")
    train_df, test_df = split_by_time(df)
    assert collect_column(train_df, "reading_ts") == timestamps[:1]
    assert collect_column(test_df, "reading_ts") == timestamps[1:]


def test_congestion_classifier_meets_accuracy_threshold(spark, medium_tables, split):
    test = split[1][split[1].congestion_level.isin(CONGESTION_LEVELS)]
    predictions = congestion_classifier(spark, medium_tables).toPandas()
    assert sorted(predictions.traffic_id) == sorted(test.traffic_id)
    assert (predictions.actual_level == predictions.predicted_level).mean() >= 0.8


def test_stream_scoring_matches_density_bands_and_saves_model(
    spark, medium_tables, out
):
    scored = stream_congestion_scoring(spark, medium_tables, out).toPandas()
    assert len(scored) == len(run_sql_definition(medium_tables, "valid_readings"))
    band_mode_query = f"""
        SELECT floor(traffic_density / 10) AS band, mode(congestion_level) AS usual
        FROM wide_readings WHERE congestion_level IN {CONGESTION_LEVELS} GROUP BY band
    """
    bands = run_sql(medium_tables, band_mode_query).to_pandas()
    joined = scored.assign(band=scored.traffic_density // 10).merge(bands)
    assert (joined.predicted_level == joined.usual).mean() >= 0.85
    assert load_or_train_model(spark.range(0), f"{out}/model").numNodes > 1


def test_travel_time_regression_beats_median_baseline(spark, medium_tables, split):
    train, test = (pdf[pdf.travel_time > 0] for pdf in split)
    predictions = travel_time_regression(spark, medium_tables).toPandas()
    assert sorted(predictions.traffic_id) == sorted(test.traffic_id)
    assert np.isfinite(predictions.predicted_travel_time).all()
    mae = (
        (predictions.predicted_travel_time - predictions.actual_travel_time)
        .abs()
        .mean()
    )
    assert mae <= 0.8 * (test.travel_time - train.travel_time.median()).abs().mean()


def test_volume_forecast_beats_location_mean_baseline(spark, medium_tables, split):
    def aggregate_hourly(pdf):
        valid = pdf[pdf.traffic_volume >= 0]
        grouped = valid.groupby(["location_id", valid.reading_ts.dt.floor("h")])
        return grouped.traffic_volume.mean().reset_index()

    train, test = map(aggregate_hourly, split)
    baseline = train.groupby("location_id").traffic_volume.mean()
    forecasts = volume_forecast(spark, medium_tables).toPandas()
    assert len(forecasts) == test.location_id.isin(baseline.index).sum()
    mae = (forecasts.forecast_volume - forecasts.actual_volume).abs().mean(skipna=False)
    assert (
        mae
        <= 0.85
        * (forecasts.location_id.map(baseline) - forecasts.actual_volume).abs().mean()
    )


def test_incident_risk_meets_auc_threshold_and_is_calibrated(
    spark, medium_tables, split
):
    # Using an Observation makes the session unserializable, along with any model referencing it.
    spark.range(1).observe(Observation(), count("*")).collect()
    predictions = incident_risk_model(spark, medium_tables).toPandas()
    assert len(predictions) == split[1].incident_type.isin(INCIDENT_TYPES).sum()
    positives = predictions.had_incident.sum()
    negatives = (~predictions.had_incident).sum()
    rank_sum = predictions.risk.rank()[predictions.had_incident].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.63
    assert predictions.risk.mean() == pytest.approx(
        predictions.had_incident.mean(), abs=0.05
    )


def test_regime_clusters_are_compact_and_assign_nearest_centroid(
    spark, medium_tables, out
):
    clustered = traffic_regime_clusters(spark, medium_tables, out).toPandas()
    points = clustered[list(FLOW_METRICS)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clustered.regime).mean()
    sq_distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values]
    )
    assigned_sq_distances = (
        (points - centroids.loc[clustered.regime].values) ** 2
    ).sum(axis=1)
    assert (assigned_sq_distances <= sq_distances.min(axis=0) + 1e-9).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.6 * (points.values**2).sum()
    profiles_df = spark.read.parquet(
        f"{get_latest_version_path(spark, out)}/regime_profiles.parquet"
    )
    assert (
        dict(profiles_df["regime", "readings"].collect())
        == clustered.regime.value_counts().to_dict()
    )


def test_identical_points_form_single_regime(spark):
    df = spark.createDataFrame([(1.0, 2.0)] * 3, "a double, b double")
    assert collect_column(with_regimes(df, ["a", "b"], 5), "regime") == [0, 0, 0]


@pytest.mark.parametrize(
    ("jam_readings", "others_jam"), [(40, True), (29, False), (5, False)]
)
def test_flags_faulty_sensors_but_not_congested_road(
    spark, tmp_path, jam_readings, others_jam
):
    rng = random.Random(5)
    free_flow = (900, 70, 12, 5, 8, 0.2, 15)
    jammed = (300, 4, 75, 30, 2, 1.5, 3)
    jammed_road = 1
    inconsistent_sensor = 2
    stuck_sensor = 3
    negative_sensor = 4

    def make_fact(location_id, time_id):
        is_jam = location_id == jammed_road or others_jam and time_id % 10 == 0
        values = [
            value * rng.uniform(0.9, 1.1) for value in (jammed if is_jam else free_flow)
        ]
        if location_id == inconsistent_sensor and time_id % 2:
            values[2] = jammed[2]
        elif location_id == stuck_sensor:
            values = free_flow
        elif location_id == negative_sensor and time_id % 2:
            values[1] = -1
        ids = dict(
            zip(DIMENSION_IDS, (time_id, 1, 1, location_id, 1 + is_jam), strict=True)
        )
        metrics = dict(zip(METRICS, values, strict=True))
        return {"traffic_id": location_id * 100 + time_id, **ids, **metrics}

    time_ids = range(40)
    roads = range(1, 61)
    start = utc("2024-03-01")
    tables = {
        "dim_time": [
            {"time_id": n, "reading_ts": start + timedelta(hours=n / 4)}
            for n in time_ids
        ],
        "dim_location": [{"location_id": road} for road in roads],
        "dim_weather": [{"weather_id": 1}],
        "dim_incident": [{"incident_id": 1}],
        "dim_congestion": [
            {"congestion_id": 1, "congestion_level": "Low"},
            {"congestion_id": 2, "congestion_level": "High"},
        ],
        "fact_traffic": [
            make_fact(road, time_id)
            for road in roads
            for time_id in (
                time_ids[:jam_readings] if road == jammed_road else time_ids
            )
        ],
    }
    for name, rows in tables.items():
        add_file(tmp_path, name, rows)
    result = faulty_sensor_detection(spark, str(tmp_path)).toPandas()
    assert set(result[result.is_suspect].location_id) == {
        inconsistent_sensor,
        stuck_sensor,
        negative_sensor,
    }
    assert sorted(result.rank_no) == list(roads)
