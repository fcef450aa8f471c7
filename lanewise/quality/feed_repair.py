"""Batch jobs that recover quarantined sensor messages and detect lost writes."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    expr,
    isnotnull,
    least,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    transform,
    translate,
    try_element_at,
    try_parse_json,
)

from lanewise.functions.json_values import object_members, parse_array, decode_utf8
from lanewise.functions.times import utc_date
from lanewise.operators.rows import with_columns_no_pushdown, union_all
from lanewise.schemas import METRIC_FIELDS, TIME_FIELD
from lanewise.sources.sensor_format import (
    READING_COLUMNS,
    get_quarantined_messages,
    valid_readings,
)
from lanewise.sources.tables import read_messages, read_table
from lanewise.storage.editions import write_tables
from lanewise.storage.scratch import materialize, resolve_output_folder

# Matches a quoted decimal number. JSON forbids leading zeros, so the capture groups exclude them.
_QUOTED_NUMBER_PATTERN = r'\A"(-?)0*(\d++(?:\.\d++)?)"\z'


def _extract_known_fields(members: Column) -> Column:
    """Return (canonical name, JSON text) for members matching a known field, ignoring ASCII case."""
    field_names = [TIME_FIELD, *METRIC_FIELDS.values()]
    canonical_names = map_from_arrays(
        lit([name.lower() for name in field_names]), lit(field_names)
    )

    def normalize_member(member: Column) -> Column:
        lowercase_key = translate(
            member["key"], string.ascii_uppercase, string.ascii_lowercase
        )
        json_text = coalesce(to_json(member["value"]), lit("null"))
        return struct(
            try_element_at(canonical_names, lowercase_key).alias("name"),
            regexp_replace(json_text, _QUOTED_NUMBER_PATTERN, "$1$2").alias("text"),
        )

    fields = transform(map_entries(members), normalize_member)
    return F.filter(fields, lambda field: isnotnull(field["name"]))


def _as_json_member(field: Column) -> Column:
    return concat(lit('"'), field["name"], lit('":'), field["text"])


def recover_readings(quarantined_df: DataFrame) -> DataFrame:
    """Recover valid readings from quarantined messages by fixing three common format errors.

    These are objects wrapped in an array, incorrectly cased field names, and quoted numbers. Each
    object is reserialized and validated like any other message. Objects with two keys that map to
    the same field are dropped.
    """
    payload_text = decode_utf8("payload")
    candidates_df = quarantined_df.select(
        "message_id",
        "location_id",
        posexplode(
            coalesce(parse_array(payload_text), array(try_parse_json(payload_text)))
        ),
    )
    repaired_df = (
        with_columns_no_pushdown(
            candidates_df, fields=_extract_known_fields(object_members("col"))
        )
        .filter("fields.name = array_distinct(fields.name)")
        .withColumn("pairs", transform("fields", _as_json_member))
        .selectExpr(
            "message_id",
            "pos + 1 AS element_no",
            "location_id",
            "binary(concat('{', array_join(pairs, ','), '}')) AS payload",
        )
    )
    return valid_readings(repaired_df)


def reconcile_readings(topic_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Count topic, store, matched, missing and surplus readings per date, including duplicates."""
    sources = {"topic": topic_df, "store": store_df}
    return (
        union_all(
            df.selectExpr(*READING_COLUMNS, f"1 AS {name}")
            for name, df in sources.items()
        )
        .groupBy(*READING_COLUMNS)
        .agg(*(count(name).alias(name) for name in sources))
        .groupBy(utc_date("reading_ts").alias("reading_date"))
        .agg(
            *(F.sum(name).alias(f"{name}_rows") for name in sources),
            F.sum(least(*sources)).alias("matched_rows"),
        )
        .withColumn("missing_rows", expr("topic_rows - matched_rows"))
        .withColumn("surplus_rows", expr("store_rows - matched_rows"))
    )


def quarantine_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover readings from quarantined messages, leaving unrecoverable ones in quarantine.

    Writes ``recovered_readings`` and ``quarantine``, and returns the former.
    """
    quarantined_df = materialize(
        get_quarantined_messages(read_messages(spark, data_dir, "sensor_messages"))
    )
    recovered_df = materialize(recover_readings(quarantined_df))
    unrecoverable_df = quarantined_df.join(
        recovered_df.select("message_id").distinct(), "message_id", "left_anti"
    )
    tables = {"recovered_readings": recovered_df, "quarantine": unrecoverable_df}
    return write_tables(resolve_output_folder(spark, output_dir), tables)[
        "recovered_readings"
    ]


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the readings table by date to detect lost and duplicate writes."""
    readings_df = valid_readings(read_messages(spark, data_dir, "sensor_messages"))
    return reconcile_readings(readings_df, read_table(spark, data_dir, "stream_store"))
