"""Load streaming readings into the star schema so that reports include them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, zeroifnull

from lanewise.functions.times import utc_hour, utc_weekday
from lanewise.operators.ids import highest_id, generate_ids
from lanewise.operators.joins import lookup_join
from lanewise.operators.rows import any_null
from lanewise.schemas import METRICS
from lanewise.session import run_concurrently
from lanewise.sources.sensor_format import (
    ENVELOPE_COLUMNS,
    READING_COLUMNS,
    validate_messages,
)
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.streaming.options import DEFAULT_STREAM_OPTIONS, StreamOptions
from lanewise.streaming.sinks import run_batches
from lanewise.warehouse.database_load import APPENDED_COLUMNS
from lanewise.warehouse.dimensions import GROWING_DIMENSIONS, unseen_members
from lanewise.warehouse.keys import first_members
from lanewise.warehouse.star import (
    DIMENSION_IDS,
    DIMENSIONS,
    FACT_TABLE,
    LABEL_DIMENSIONS,
    LOCATION,
    TIME,
    Dimension,
    Star,
    Warehouse,
)

_LOAD_PREFIX = "stream-"


def prepare_stream_records(messages_df: DataFrame) -> DataFrame:
    """Parse messages and add dimension attributes, with a ``reason`` on each rejected record."""
    reject_reason = coalesce(
        "reason",
        when(isnull(LOCATION.id), "no_location").when(
            any_null(METRICS), "missing_metric"
        ),
    )
    label_columns = (
        column for dimension in LABEL_DIMENSIONS for column in dimension.values
    )
    return validate_messages(messages_df).select(
        *ENVELOPE_COLUMNS,
        *READING_COLUMNS,
        utc_hour("reading_ts").alias("hour_of_day"),
        utc_weekday("reading_ts").alias("day_of_week"),
        *(lit(None).cast("string").alias(column) for column in label_columns),
        reject_reason.alias("reason"),
        when(reject_reason.isNotNull(), col("payload")).alias("payload"),
    )


class StreamingLoader:
    """Load :func:`prepare_stream_records` batches into a warehouse: dimensions first, then facts.

    The existing fact table is scanned only once, to find the maximum ids in use.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        max_id_exprs = (
            zeroifnull(F.max(name)).alias(name)
            for name in ("traffic_id", *DIMENSION_IDS)
        )
        self._last_ids = (
            warehouse.table(FACT_TABLE).read().agg(*max_id_exprs).first().asDict()
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load a batch idempotently. A retry writes only what the previous attempt did not."""
        warehouse = self._warehouse
        load_id = f"{_LOAD_PREFIX}{batch_id}"
        batch_df = materialize(batch_df)
        valid_df = batch_df.filter("reason IS NULL")
        rejected_df = batch_df.filter("reason IS NOT NULL").select(
            *ENVELOPE_COLUMNS, "reason", "payload"
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.quarantine, "unloadable_messages", rejected_df, load_id),
            *(
                partial(self._add_members, dimension, valid_df)
                for dimension in DIMENSIONS
            ),
        )
        star = Star(
            {dim.table: warehouse.table(dim.table).read() for dim in DIMENSIONS}
        )
        for dimension in (TIME, *LABEL_DIMENSIONS):
            lookup_df = first_members(star, dimension, dimension.values)
            valid_df = lookup_join(
                valid_df, lookup_df, dimension.values, match_nulls=True
            )
        max_id = self._last_ids["traffic_id"]
        facts_df = valid_df.withColumn("traffic_id", generate_ids(max_id))
        written_df = warehouse.table(FACT_TABLE).append(facts_df, load_id)
        self._last_ids["traffic_id"] = max(max_id, highest_id(written_df, "traffic_id"))

    def _add_members(self, dimension: Dimension, records_df: DataFrame) -> None:
        table = self._warehouse.table(dimension.table)
        stored_df = table.read()
        if dimension == LOCATION:
            location_ids_df = records_df.select(LOCATION.id).distinct()
            new_members_df = lookup_join(
                location_ids_df, stored_df, [LOCATION.id], "left_anti", skewed=False
            )
        else:
            max_id = max(
                self._last_ids[dimension.id], highest_id(stored_df, dimension.id)
            )
            new_members_df = unseen_members(
                dimension, stored_df, records_df, dimension.values, max_id
            )
        if not new_members_df.isEmpty():
            table.append(new_members_df.to(table.schema))


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Load streaming readings into a copy of the star schema, inserting missing dimension members.

    Messages carry no labels, so their facts reference the members with a null label. Reports can
    use ``output_dir`` as their ``data_dir`` while the stream runs. Returns all facts appended by
    the stream, joined with their time and location attributes.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.start_from(Star.read(spark, data_dir).tables)
    records_df = prepare_stream_records(options.messages(spark, data_dir))
    run_batches(
        records_df, warehouse.folder, options, StreamingLoader(warehouse).append
    )
    appended_star = warehouse.star().with_facts(
        warehouse.table(FACT_TABLE).read_loads(_LOAD_PREFIX)
    )
    return appended_star.joined(GROWING_DIMENSIONS).select(*APPENDED_COLUMNS)
