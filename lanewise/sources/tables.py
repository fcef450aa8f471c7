"""Readers for named tables stored as Parquet in a data directory or in a relational database."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators.sizes import repartition_if_small
from lanewise.schemas import TABLE_SCHEMAS
from lanewise.sources.database import Database
from lanewise.storage.scratch import materialize
from lanewise.storage.sliced_table import is_partitioned_table, read_partitioned_table

# Alternative time dimension column names used in databases populated by other loaders.
COLUMN_ALIASES = {"timestamp": "reading_ts", "hour": "hour_of_day"}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def id_column(name: str) -> str:
    """Return the surrogate key column of a star schema table."""
    return TABLE_SCHEMAS[name].names[0]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids opening files for schema inference.

    For star schema tables, ``data_dir`` may also be a JDBC URL. A backfill stores the facts as a
    partitioned table, in a directory named after the table without the ``.parquet`` suffix.
    """
    if data_dir.startswith("jdbc:"):
        return read_database_table(Database.at(spark, data_dir), name)
    schema = TABLE_SCHEMAS[name]
    if name.startswith("fact_") and is_partitioned_table(spark, f"{data_dir}/{name}"):
        return read_partitioned_table(spark, f"{data_dir}/{name}").selectExpr(
            *schema.names
        )
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .selectExpr(*schema.names)
    )


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a topic archive with enough partitions to parse it in parallel."""
    return repartition_if_small(read_table(spark, data_dir, name), "message_id")


def read_database_table(database: Database, name: str) -> DataFrame:
    """Read a star schema table. Dimensions are materialized once, which also gives their size."""
    df = (
        database.read(name, id_column(name))
        .withColumnsRenamed(COLUMN_ALIASES)
        .to(TABLE_SCHEMAS[name])
    )
    return materialize(df) if name.startswith("dim_") else df
