"""Business definitions: labels, peak categories, the alert rule and derived measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide, when

# Seed values for the dimensions of a new warehouse, in id order.
WEATHER_CONDITIONS = ("Clear", "Rain", "Snow", "Fog", "Extreme")
INCIDENT_TYPES = ("No Incident", "Minor", "Major")
CONGESTION_LEVELS = ("Low", "Medium", "High")

# Inclusive hour range of each peak category. All other hours are off peak.
PEAK_HOURS = {"Morning Peak": (7, 9), "Evening Peak": (16, 18)}
OFF_PEAK = "Off Peak"

# Speeds strictly below the limit trigger this alert.
LOW_SPEED_LIMIT = 5.0
LOW_SPEED_ALERT = "Congestion: Low Speed"

KMH_PER_MPS = 3.6


def peak_category(hour: Column) -> Column:
    """Map an hour of the day to its peak category. A null hour is off peak."""
    category = lit(OFF_PEAK)
    for name, (first_hour, last_hour) in PEAK_HOURS.items():
        category = when(hour.between(first_hour, last_hour), name).otherwise(category)
    return category


def low_speed_alert(speed_col: str, threshold: float = LOW_SPEED_LIMIT) -> Column:
    """Return the alert message where ``speed_col`` is below ``threshold``, otherwise null."""
    return when(col(speed_col) < threshold, LOW_SPEED_ALERT)


def speed_in_kmh(speed_col: str, unit_col: str) -> Column:
    """Convert ``speed_col`` to km/h where the unit is ``mps``. Other units pass through."""
    return col(speed_col) * when(col(unit_col) == "mps", KMH_PER_MPS).otherwise(1.0)


def two_places(value: Column) -> Column:
    """Round to two decimal places, with the same result as ``F.round(value, 2)``.

    ``F.round`` uses a slow string conversion, so it is only the fallback for values that are near
    a rounding tie or very large.
    """
    scaled = value * 100
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, rounded / 100 + 0.0).otherwise(F.round(value, 2))


def vehicles_per_unit_density() -> Column:
    """Return volume divided by density, rounded to two decimals, or null if density is zero."""
    return two_places(try_divide("traffic_volume", "traffic_density"))


def total_emissions() -> Column:
    """Return the total emissions of all vehicles in a reading."""
    return expr("emission_levels * traffic_volume")


def has_incident() -> Column:
    """Check whether a minor or major incident was recorded. Never returns null."""
    return expr("(incident_type IN ('Minor', 'Major')) IS TRUE")


def is_heavily_congested() -> Column:
    """Check whether the highest congestion level was recorded. Never returns null."""
    return expr("congestion_level <=> 'High'")


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0.0))
