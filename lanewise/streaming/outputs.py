"""Route one stream to multiple tables and log the row counts written by each batch."""

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, array_contains, count, count_if, explode, when

from lanewise.storage import files
from lanewise.storage.append_table import AppendTable
from lanewise.streaming.options import StreamOptions
from lanewise.streaming.sinks import run_batches

_log = logging.getLogger(__name__)
_LOG_SCHEMA = "batch_id bigint, rows_read bigint, rows_written map<string, bigint>, duration_ms bigint"


class Output(NamedTuple):
    """The filter condition and column selection for one output table."""

    condition: Column
    columns: Sequence[str]


class StreamOutputs:
    """Append a stream to ``folder/<name>.parquet`` tables and log batches in ``folder/batch_log``.

    Each row is routed to every output whose condition it matches. A batch is read and parsed only
    once, by a single partitioned write whose directories are then committed as each table's load.
    Row counts for the log are collected as observed metrics during that write.
    """

    def __init__(
        self, stream_df: DataFrame, folder: str, outputs: Mapping[str, Output]
    ):
        self._spark = stream_df.sparkSession
        self._folder = folder
        self._tables = {
            name: AppendTable(
                self._spark,
                f"{folder}/{name}.parquet",
                stream_df.select(*columns).schema,
            )
            for name, (_, columns) in outputs.items()
        }
        columns = dict.fromkeys(
            column for output in outputs.values() for column in output.columns
        )
        route_exprs = [when(output.condition, name) for name, output in outputs.items()]
        self._rows = stream_df.select(*columns, array(*route_exprs).alias("outputs"))

    def table(self, output: str) -> AppendTable:
        """Return the table for the given output."""
        return self._tables[output]

    def run(
        self, options: StreamOptions, **forward: Callable[[DataFrame, int], None]
    ) -> "StreamOutputs":
        """Run the stream from its last checkpoint. A failure in any output stops the query.

        ``forward`` maps output names to additional sinks, which receive each stored batch and
        its id.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._append(batch_df, batch_id)
            for output, sink in forward.items():
                sink(self._tables[output].read(batch_id), batch_id)
            if options.echo:
                self._echo(batch_id)

        run_batches(self._rows, self._folder, options, process_batch)
        return self

    def read(self, output: str) -> DataFrame:
        """Read the current contents of the given output."""
        return self._tables[output].read()

    def batch_log(self) -> DataFrame:
        """Return the id, rows read, rows written per output and duration of each finished batch."""
        files.make_folder(self._spark, f"{self._folder}/batch_log")
        return self._spark.read.schema(_LOG_SCHEMA).json(f"{self._folder}/batch_log")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        entry_path = f"{self._folder}/batch_log/{batch_id:012d}.json"
        if files.exists(self._spark, entry_path):
            return
        start_time = time.monotonic()
        rows_read, rows_written = self._write(batch_df, batch_id)
        entry = {
            "batch_id": batch_id,
            "rows_read": rows_read,
            "rows_written": rows_written,
            "duration_ms": round((time.monotonic() - start_time) * 1000),
        }
        files.write_text(self._spark, entry_path, json.dumps(entry))
        _log.info("batch %d: read %d rows, wrote %s", batch_id, rows_read, rows_written)

    def _echo(self, batch_id: int) -> None:
        for name, table in self._tables.items():
            print(f"Batch {batch_id}, {name}:")
            table.read(batch_id).show(truncate=False)

    def _write(self, batch_df: DataFrame, batch_id: int) -> tuple[int, dict[str, int]]:
        """Write a batch to each table that lacks it; return the input and per-output row counts."""
        observation = Observation()
        count_exprs = (
            count_if(array_contains("outputs", name)).alias(name)
            for name in self._tables
        )
        routed_df = (
            batch_df.observe(observation, count("*").alias("rows_read"), *count_exprs)
            .withColumn("output", explode("outputs"))
            .filter("output IS NOT NULL")
            .drop("outputs")
        )
        with files.staging(self._spark, self._folder) as staging_dir:
            routed_df.write.partitionBy("output").parquet(staging_dir)
            for name, table in self._tables.items():
                table.adopt(f"{staging_dir}/output={name}", batch_id)
        rows_written = observation.get
        return rows_written.pop("rows_read"), rows_written
