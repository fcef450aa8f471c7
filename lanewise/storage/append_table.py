"""An append-only Parquet table made up of named loads, each written at most once."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, lower, xxhash64
from pyspark.sql.types import StructType

from lanewise.storage import files

_log = logging.getLogger(__name__)
_PREFIX = "load="


@dataclass(frozen=True)
class AppendTable:
    """A table stored under ``folder/load=<load_id>``, readable by any Parquet reader.

    Each load is committed atomically, and appending the same load again is a no-op. Only one job
    may write to a table at a time.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads."""
        names = files.list_names(self.spark, self.folder)
        unexpected_names = [name for name in names if not name.startswith(_PREFIX)]
        if unexpected_names:
            raise ValueError(
                f"{self.folder} holds {unexpected_names[0]}, which belongs to no load"
            )
        return [name.removeprefix(_PREFIX) for name in names]

    def has(self, load_id: str | int) -> bool:
        """Return whether the load has been committed."""
        return files.exists(self.spark, self._path_of(load_id))

    def read(self, load_id: str | int | None = None) -> DataFrame:
        """Read a snapshot of one load, or of the whole table if ``load_id`` is omitted."""
        path = self.folder if load_id is None else self._path_of(load_id)
        existing_paths = [path] if files.exists(self.spark, path) else []
        return read_folders(self.spark, self.schema, existing_paths)

    def read_loads(self, prefix: str) -> DataFrame:
        """Read the loads whose IDs start with ``prefix``."""
        paths = [
            self._path_of(load_id)
            for load_id in self.loads()
            if load_id.startswith(prefix)
        ]
        return read_folders(self.spark, self.schema, paths)

    def append(self, rows: DataFrame, load_id: str | int | None = None) -> DataFrame:
        """Write ``rows`` unless the load already exists, and return the stored load.

        If ``load_id`` is omitted, a sequential ID is generated and the caller must ensure that the
        rows are new.
        """
        if load_id is None:
            load_id = f"addition-{len(self.loads()):06d}"
        if self.has(load_id):
            _log.info("%s was stored by an earlier run", self._path_of(load_id))
        else:
            with files.drafting(self.spark, self._path_of(load_id)) as staging_path:
                rows.select(*self.schema.names).write.parquet(staging_path)
            _log.info("stored %s", self._path_of(load_id))
        return self.read(load_id)

    def start_with(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial load if the table has no loads yet."""
        if not self.loads():
            self.append(rows, "initial")

    def adopt(self, staging_path: str, load_id: str | int) -> None:
        """Commit a staged directory as the load, unless the load already exists.

        This lets one partitioned write feed several tables. A missing directory is committed as an
        empty load.
        """
        if not self.has(load_id):
            files.make_folder(self.spark, staging_path)
            files.promote(self.spark, staging_path, self._path_of(load_id))

    def _path_of(self, load_id: str | int) -> str:
        return f"{self.folder}/{_PREFIX}{load_id}"


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the Parquet files under ``folders`` into one DataFrame, empty if none are given."""
    if not folders:
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Build an aggregate expression for an order-independent content hash, used as a load ID."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    hash_sum = F.sum(row_hash.cast("decimal(38,0)"))
    return concat_ws("-", count("*"), lower(F.hex(xxhash64(hash_sum)))).alias(
        "fingerprint"
    )


def fingerprint_of(rows: DataFrame) -> str:
    """Compute the :func:`content_fingerprint` of an entire DataFrame."""
    return rows.agg(content_fingerprint(rows.columns)).collect()[0][0]
