"""Generate surrogate ids for rows that are about to be written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id


def highest_id(rows: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if there is none."""
    return rows.agg(F.max(column)).collect()[0][0] or 0


def generate_ids(after: int) -> Column:
    """Generate unique, non-consecutive ids greater than ``after`` without a shuffle.

    Add them as the last step before a write. Each task then assigns the ids for its own output
    file, so they stay unique when a task is retried.
    """
    return monotonically_increasing_id() + (after + 1)
