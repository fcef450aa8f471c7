"""Build report rows from facts that have a timestamp and a match in every dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewise.functions.measures import (
    peak_category,
    total_emissions,
    two_places,
    vehicles_per_unit_density,
)
from lanewise.operators.joins import filter_known_keys
from lanewise.schemas import FLOW_METRICS
from lanewise.warehouse.star import LABEL_DIMENSIONS, LOCATION, TIME, Star

REPORT_METRICS = (
    *FLOW_METRICS,
    "travel_time",
    "delay_reduction",
    "queue_length_reduction",
    "emission_levels",
)
REPORT_COLUMNS = (
    "traffic_id",
    "reading_ts",
    "hour_of_day",
    "peak_category",
    "day_of_week",
    "weather_condition",
    "incident_type",
    "number_of_lanes",
    "population_density",
    "congestion_level",
    *REPORT_METRICS,
    "vehicles_per_unit_density",
    "total_emissions_estimate",
)
REQUIRED_FIELDS = ("reading_ts", *FLOW_METRICS)


def build_report_rows(star: Star) -> DataFrame:
    """Join the star schema and derive the peak category and two measures, keeping all five IDs."""
    return _filter_and_derive_columns(star.joined())


def build_slim_report_rows(star: Star) -> DataFrame:
    """Return the same rows as :func:`build_report_rows`, without lanes and population density.

    Location is the only dimension that grows with the fact table. Checking only that the location
    key exists avoids the full fact table shuffle needed to join a large dimension.
    """
    filtered_star = star.with_facts(
        filter_known_keys(star.facts, star.members(LOCATION), LOCATION.id)
    )
    return _filter_and_derive_columns(filtered_star.joined([TIME, *LABEL_DIMENSIONS]))


def read_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the star schema in ``data_dir`` and apply :func:`build_report_rows`."""
    return build_report_rows(Star.read(spark, data_dir))


def read_slim_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the star schema in ``data_dir`` and apply :func:`build_slim_report_rows`."""
    return build_slim_report_rows(Star.read(spark, data_dir))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp, volume, speed or density."""
    return df.dropna(subset=REQUIRED_FIELDS)


def _filter_and_derive_columns(joined_df: DataFrame) -> DataFrame:
    derived_cols = {
        "peak_category": peak_category(col("hour_of_day")),
        "vehicles_per_unit_density": vehicles_per_unit_density(),
        "total_emissions_estimate": two_places(total_emissions()),
    }
    return joined_df.filter("reading_ts IS NOT NULL").withColumns(derived_cols)
