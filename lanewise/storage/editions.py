"""Versioned outputs that each run replaces in full.

Each run writes the next numbered version alongside the earlier ones. All outputs of a version are
committed atomically, so readers of the latest version never see partial or mixed results.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lanewise.session import run_concurrently
from lanewise.storage import files

_log = logging.getLogger(__name__)
_PREFIX = "edition-"


def _get_latest_version_number(spark: SparkSession, folder: str) -> int:
    names = [
        name for name in files.list_names(spark, folder) if name.startswith(_PREFIX)
    ]
    return max((int(name.removeprefix(_PREFIX)) for name in names), default=0)


def _get_version_path(folder: str, version: int) -> str:
    return f"{folder}/{_PREFIX}{version:06d}"


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version in ``folder``."""
    version = _get_latest_version_number(spark, folder)
    if not version:
        raise FileNotFoundError(f"{folder} holds no edition")
    return _get_version_path(folder, version)


def write_version(
    spark: SparkSession, folder: str, outputs: Mapping[str, DataFrameWriter]
) -> str:
    """Save each output under its name in a new version of ``folder``; return the version path."""
    version_path = _get_version_path(
        folder, _get_latest_version_number(spark, folder) + 1
    )
    with files.drafting(spark, version_path) as staging_path:
        save_actions = [
            partial(writer.save, f"{staging_path}/{name}")
            for name, writer in outputs.items()
        ]
        run_concurrently(spark, *save_actions)
    _log.info("wrote %s to %s", ", ".join(outputs), version_path)
    return version_path


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table as ``<name>.parquet`` in a new version and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    writers = {
        f"{name}.parquet": df.write.format("parquet") for name, df in tables.items()
    }
    version_path = write_version(spark, folder, writers)
    return {
        name: spark.read.schema(df.schema).parquet(f"{version_path}/{name}.parquet")
        for name, df in tables.items()
    }


def write_table(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a single table as a new version and return the stored table."""
    return write_tables(folder, {name: rows})[name]
