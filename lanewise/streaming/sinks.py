"""Run streaming queries and write them to their sinks.

Progress is checkpointed in ``<folder>/checkpoint``, so a job resumes where its last run stopped.
An interrupted batch is replayed with the same id, and every sink here writes it idempotently.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lanewise.storage.append_table import AppendTable
from lanewise.storage.scratch import scratch_scope
from lanewise.streaming.options import StreamOptions


def run_batches(
    stream_df: DataFrame,
    folder: str,
    options: StreamOptions,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``write_batch`` with each micro-batch and its id. The callback must be idempotent."""

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            write_batch(batch_df, batch_id)

    _run_query(stream_df.writeStream.foreachBatch(write_with_cleanup), folder, options)


def append_stream(
    stream_df: DataFrame, folder: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Append a stream to ``folder/table_name`` with Spark's file sink and read the table back."""
    path = f"{folder}/{table_name}"
    _run_query(
        stream_df.writeStream.format("parquet").option("path", path), folder, options
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def append_batches(
    stream_df: DataFrame,
    folder: str,
    table_name: str,
    options: StreamOptions,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform each batch, append it to ``folder/table_name`` and read the table back."""
    table = AppendTable(
        stream_df.sparkSession, f"{folder}/{table_name}", transform(stream_df).schema
    )
    run_batches(
        stream_df,
        folder,
        options,
        lambda batch_df, batch_id: table.append(transform(batch_df), batch_id),
    )
    return table.read()


def _run_query(writer: DataStreamWriter, folder: str, options: StreamOptions) -> None:
    """Run the query until it catches up or is stopped, propagating any batch failure."""
    query = writer.trigger(**options.trigger()).start(
        checkpointLocation=f"{folder}/checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
