"""Column names and schemas for every table the library reads."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven metrics of a reading, mapped from column name to CSV/JSON field name.
METRIC_FIELDS = {
    "traffic_volume": "Traffic_Volume",
    "traffic_speed": "Traffic_Speed",
    "traffic_density": "Traffic_Density",
    "travel_time": "Travel_Time",
    "delay_reduction": "Delay_Reduction",
    "emission_levels": "Emission_Levels",
    "queue_length_reduction": "Queue_Length_Reduction",
}
TIME_FIELD = "Timestamp"

METRICS = tuple(METRIC_FIELDS)
FLOW_METRICS = ("traffic_volume", "traffic_speed", "traffic_density")
# Only the two reduction metrics can legitimately be negative.
NON_NEGATIVE_METRICS = (*FLOW_METRICS, "travel_time", "emission_levels")
# Columns that uniquely identify a fact row or a message.
ROW_IDS = ("traffic_id", "message_id")


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_METRIC_COLUMNS = dict.fromkeys(METRICS, DoubleType())
_DELIVERED_COLUMNS = {
    "weather_conditions": StringType(),
    "traffic_incidents": StringType(),
    "number_of_lanes": IntegerType(),
    "population_density": DoubleType(),
    "congestion_level": StringType(),
    **_METRIC_COLUMNS,
}

TEXT_FILE_SCHEMA = _schema(file_name=StringType(), file_text=StringType())
CSV_RECORD_SCHEMA = _schema(
    file_name=StringType(), reading_ts=TimestampType(), **_DELIVERED_COLUMNS
)
MALFORMED_LINE_SCHEMA = _schema(file_name=StringType(), raw_line=StringType())
MESSAGE_SCHEMA = _schema(
    message_id=LongType(),
    topic_partition=IntegerType(),
    location_id=LongType(),
    arrived_ts=TimestampType(),
    payload=BinaryType(),
    headers=MapType(StringType(), StringType()),
)

TABLE_SCHEMAS = {
    "csv_files": TEXT_FILE_SCHEMA,
    "replay_files": TEXT_FILE_SCHEMA,
    "wide_readings": _schema(timestamp_text=StringType(), **_DELIVERED_COLUMNS),
    "dim_time": _schema(
        time_id=LongType(),
        reading_ts=TimestampType(),
        hour_of_day=IntegerType(),
        day_of_week=IntegerType(),
    ),
    "dim_weather": _schema(weather_id=LongType(), weather_condition=StringType()),
    "dim_incident": _schema(incident_id=LongType(), incident_type=StringType()),
    "dim_location": _schema(
        location_id=LongType(),
        number_of_lanes=IntegerType(),
        population_density=DoubleType(),
    ),
    "dim_congestion": _schema(congestion_id=LongType(), congestion_level=StringType()),
    "fact_traffic": _schema(
        traffic_id=LongType(),
        time_id=LongType(),
        weather_id=LongType(),
        incident_id=LongType(),
        location_id=LongType(),
        congestion_id=LongType(),
        **_METRIC_COLUMNS,
    ),
    "sensor_messages": MESSAGE_SCHEMA,
    "legacy_messages": MESSAGE_SCHEMA,
    "stream_store": _schema(reading_ts=TimestampType(), **_METRIC_COLUMNS),
}
