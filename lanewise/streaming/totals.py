"""Incremental stream aggregates that stay exact regardless of late-arriving data.

Spark's built-in streaming aggregation must either drop rows behind a watermark or keep every group
in its state store indefinitely. Here each batch is aggregated independently and appended, so its
cost does not depend on the stored data. Partial aggregates are merged on read and on compaction.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from lanewise.storage.sliced_table import PartitionedTable, read_partitioned_table
from lanewise.streaming.options import StreamOptions
from lanewise.streaming.sinks import run_batches

# Maps each column to an aggregate function that can merge its own partial results, such as
# ``F.sum`` or ``F.max``. Express a count as the sum of a column of ones.
AggregateSpec = Mapping[str, Callable[[str], Column]]


class AggregateTable:
    """A table at ``folder/totals`` that aggregates ``totals``, grouped by all other columns."""

    def __init__(
        self,
        template_df: DataFrame,
        folder: str,
        slice_by: Column,
        totals: AggregateSpec,
    ):
        self._table = PartitionedTable(
            template_df.sparkSession, f"{folder}/totals", template_df.schema, slice_by
        )
        self._add_up = partial(_add_up, totals=totals)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch and append the result, unless the batch was already added."""
        self._table.append(self._add_up(batch_df), batch_id, fold=self._add_up)


def read_aggregates(
    spark: SparkSession, folder: str, totals: AggregateSpec
) -> DataFrame:
    """Read and merge the :class:`AggregateTable` in ``folder``, even while its stream runs."""
    return _add_up(read_partitioned_table(spark, f"{folder}/totals"), totals)


def maintain_aggregates(
    rows: DataFrame,
    folder: str,
    options: StreamOptions,
    *,
    slice_by: Column,
    totals: AggregateSpec,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Add each batch of a stream to an :class:`AggregateTable`.

    Use ``prepare`` when converting a batch to the table's schema requires a join or an aggregation.
    """
    table = AggregateTable(prepare(rows), folder, slice_by, totals)
    run_batches(
        rows,
        folder,
        options,
        lambda batch_df, batch_id: table.add(prepare(batch_df), batch_id),
    )


def _add_up(rows: DataFrame, totals: AggregateSpec) -> DataFrame:
    group_keys = [column for column in rows.columns if column not in totals]
    agg_exprs = (agg_func(column).alias(column) for column, agg_func in totals.items())
    return rows.groupBy(*group_keys).agg(*agg_exprs)
