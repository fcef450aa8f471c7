"""Backfill the fact table by overwriting the dates that a delivery restates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lanewise.functions.times import utc_date
from lanewise.operators.ids import highest_id, generate_ids
from lanewise.operators.joins import lookup_join
from lanewise.session import run_concurrently
from lanewise.storage.append_table import fingerprint_of
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.storage.sliced_table import PartitionedTable
from lanewise.warehouse.deliveries import read_wide_records
from lanewise.warehouse.keys import first_ids, loadable, resolve_ids
from lanewise.warehouse.star import (
    DIMENSIONS,
    FACT_CONTENT_COLUMNS,
    FACT_TABLE,
    LOCATION,
    TIME,
    Star,
    Warehouse,
)


def facts_by_date(star: Star, folder: str) -> PartitionedTable:
    """Return a copy of the fact table partitioned by ``reading_date``, creating it on first use."""
    dated_df = star.joined([TIME], "left").select(
        *star.facts.columns, utc_date("reading_ts").alias("reading_date")
    )
    table = PartitionedTable(
        dated_df.sparkSession, folder, dated_df.schema, col("reading_date")
    )
    table.append(dated_df, "initial")
    return table


def restated_facts(star: Star, records: DataFrame) -> DataFrame:
    """Convert loadable records with a non-null timestamp to facts with a ``reading_date``.

    Each row gets a unique positive ``number`` instead of an id. The result is materialized so that
    these numbers stay stable if a downstream task is retried.
    """
    valid_df = loadable(resolve_ids(records, star)).dropna(subset="reading_ts")
    dated_df = valid_df.select(
        *FACT_CONTENT_COLUMNS, utc_date("reading_ts").alias("reading_date")
    )
    return materialize(dated_df.withColumn("number", generate_ids(after=0)))


def restate_facts(
    fact_table: PartitionedTable, star: Star, restated_df: DataFrame
) -> None:
    """Overwrite the facts for each location and date present in the :func:`restated_facts` output.

    Location ids with the same lane count and population density are treated as one location. Only
    the restated date partitions are read and rewritten, in a single commit.
    """
    fingerprint, max_id, location_dates_df = run_concurrently(
        restated_df.sparkSession,
        partial(fingerprint_of, restated_df.drop("number")),
        partial(highest_id, fact_table.read(), "traffic_id"),
        partial(
            materialize, restated_df.select(LOCATION.id, "reading_date").distinct()
        ),
    )
    dates = [
        day for (day,) in location_dates_df.select("reading_date").distinct().collect()
    ]
    location_id_map_df = first_ids(star, LOCATION, LOCATION.key)
    stored_df = lookup_join(
        fact_table.read(dates), location_id_map_df, [LOCATION.id], "left"
    )
    restated_keys_df = location_dates_df.withColumnRenamed(LOCATION.id, "first_id")
    unchanged_df = lookup_join(
        stored_df, restated_keys_df, restated_keys_df.columns, "left_anti"
    ).drop("first_id")
    inserts_df = restated_df.withColumn("traffic_id", col("number") + max_id).drop(
        "number"
    )
    fact_table.replace(dates, unchanged_df.unionByName(inserts_df), fingerprint)


def replace_restated_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Backfill a copy of the fact table with the locations and dates that a delivery restates.

    The delivery is read from ``wide_readings``. The dimensions are also copied to ``output_dir``,
    so it can serve as the ``data_dir`` of any report. Returns the full resulting fact table, where
    ``kept_id`` is the original id for unchanged facts and null for inserted ones.
    """
    star = Star.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    dimension_tables = {
        dimension.table: star.members(dimension) for dimension in DIMENSIONS
    }
    fact_table, restated_df, max_stored_id, _ = run_concurrently(
        spark,
        partial(facts_by_date, star, f"{folder}/{FACT_TABLE}"),
        partial(
            restated_facts, star, read_wide_records(spark, delivery_dir or data_dir)
        ),
        partial(highest_id, star.facts, "traffic_id"),
        partial(Warehouse(spark, folder).start_from, dimension_tables),
    )
    restate_facts(fact_table, star, restated_df)
    original_id = when(col("traffic_id") <= max_stored_id, col("traffic_id"))
    return fact_table.read().select(
        "traffic_id", original_id.alias("kept_id"), *FACT_CONTENT_COLUMNS
    )
