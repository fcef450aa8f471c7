"""Star schema for traffic readings: one fact table and five dimension tables."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.functions.times import utc_date
from lanewise.operators.joins import lookup_join
from lanewise.schemas import METRICS, TABLE_SCHEMAS
from lanewise.session import run_concurrently
from lanewise.sources.tables import read_table, table_path
from lanewise.storage.append_table import AppendTable


@dataclass(frozen=True)
class Dimension:
    """A dimension and the natural key columns that identify its members in incoming data."""

    name: str
    key: tuple[str, ...]

    @property
    def table(self) -> str:
        """The dimension table name."""
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        """The surrogate key column name, shared by the dimension and fact tables."""
        return f"{self.name}_id"

    @property
    def values(self) -> list[str]:
        """The attribute columns: every column except the surrogate key."""
        return [
            column for column in TABLE_SCHEMAS[self.table].names if column != self.id
        ]


TIME = Dimension("time", ("reading_ts",))
WEATHER = Dimension("weather", ("weather_condition",))
INCIDENT = Dimension("incident", ("incident_type",))
LOCATION = Dimension("location", ("number_of_lanes", "population_density"))
CONGESTION = Dimension("congestion", ("congestion_level",))

DIMENSIONS = (TIME, WEATHER, INCIDENT, LOCATION, CONGESTION)
LABEL_DIMENSIONS = (WEATHER, INCIDENT, CONGESTION)
DIMENSION_IDS = tuple(dimension.id for dimension in DIMENSIONS)
DIMENSION_VALUES = tuple(
    column for dimension in DIMENSIONS for column in dimension.values
)
FACT_TABLE = "fact_traffic"
FACT_CONTENT_COLUMNS = (*DIMENSION_IDS, *METRICS)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)


@dataclass(frozen=True)
class Star:
    """The six star schema tables, keyed by name and independent of their source."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def of(cls, reader: Callable[[str], DataFrame]) -> "Star":
        """Build a star schema by calling ``reader`` with each table name."""
        return cls({name: reader(name) for name in STAR_TABLES})

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the star schema from the Parquet tables in ``data_dir``."""
        return cls.of(partial(read_table, spark, data_dir))

    @property
    def facts(self) -> DataFrame:
        """The fact table."""
        return self.tables[FACT_TABLE]

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the table for ``dimension``."""
        return self.tables[dimension.table]

    def with_facts(self, facts_df: DataFrame) -> "Star":
        """Return a copy with the fact table replaced by ``facts_df``, which may be streaming."""
        return Star({**self.tables, FACT_TABLE: facts_df})

    def joined(
        self, dimensions: Iterable[Dimension] = DIMENSIONS, how: str = "inner"
    ) -> DataFrame:
        """Join the fact table to the given dimensions.

        Only the location join may need a shuffle, so it runs first, while rows are still narrow.
        """
        joined_df = self.facts
        for dimension in sorted(
            dimensions, key=lambda dimension: dimension != LOCATION
        ):
            joined_df = lookup_join(
                joined_df, self.members(dimension), [dimension.id], how
            )
        return joined_df

    def register_views(self) -> None:
        """Register each table as a temporary view for use in ``spark.sql``."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)


def prune_facts_by_dates(
    facts_df: DataFrame, time_df: DataFrame, dates: Iterable[str] | None
) -> DataFrame:
    """Filter facts to the time ID range covering the ISO ``dates``, or return all if None.

    The range predicate is pushed down to the scan, which skips files and row groups outside it.
    The range may include other dates, so the caller must still filter by date.
    """
    if dates is None:
        return facts_df
    matching_times_df = time_df.filter(
        utc_date("reading_ts").isin([date.fromisoformat(day) for day in dates])
    )
    min_id, max_id = matching_times_df.agg(F.min(TIME.id), F.max(TIME.id)).first()
    return facts_df.filter(col(TIME.id).between(min_id, max_id))


def read_timed_facts(
    spark: SparkSession, data_dir: str, dates: Iterable[str] | None = None
) -> DataFrame:
    """Read the facts that have a non-null timestamp, joined to the time dimension.

    Pass ``dates`` to prune the scan when only some are needed (see :func:`prune_facts_by_dates`).
    """
    time_df = read_table(spark, data_dir, TIME.table).filter("reading_ts IS NOT NULL")
    return lookup_join(
        prune_facts_by_dates(read_table(spark, data_dir, FACT_TABLE), time_df, dates),
        time_df,
        [TIME.id],
    )


@dataclass(frozen=True)
class Warehouse:
    """The target directory for loads. It uses the data directory layout, so reports can read it."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> AppendTable:
        """Return the star schema table called ``name``."""
        return AppendTable(
            self.spark, table_path(self.folder, name), TABLE_SCHEMAS[name]
        )

    def star(self) -> Star:
        """Read the current snapshot of the star schema."""
        return Star.of(lambda name: self.table(name).read())

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Seed the warehouse from ``tables``, skipping any that already exist."""
        seed_tasks = [
            partial(self.table(name).start_with, df) for name, df in tables.items()
        ]
        run_concurrently(self.spark, *seed_tasks)

    def quarantine(self, name: str, rejected_df: DataFrame, load_id: str) -> None:
        """Append the rows rejected by a load to ``quarantine/<name>``."""
        AppendTable(
            self.spark, f"{self.folder}/quarantine/{name}", rejected_df.schema
        ).append(rejected_df, load_id)
