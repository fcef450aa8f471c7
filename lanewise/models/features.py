"""Helpers for building low-cardinality model features.

With such features, one scan aggregates any number of training rows into a weighted table of
bounded size. The estimator then iterates over that table, so no downsampling is needed.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, log2, rint, signum

from lanewise.storage.scratch import materialize

SEED = 7


def log_bin(column: str, steps_per_doubling: float) -> Column:
    """Bin a column on a signed log scale, which keeps the bin count low even with outliers."""
    return rint(signum(column) * log2(F.abs(column) + 1) * steps_per_doubling)


def one_hot_encode(column: str, categories: Iterable[object]) -> list[Column]:
    """Return one 0/1 indicator column per category. Nulls and other values encode as all zeros."""
    return [col(column).eqNullSafe(category).cast("double") for category in categories]


def feature_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble ``columns``, which must not be null, into a Spark ML ``features`` vector."""
    return array_to_vector(array(*columns)).alias("features")


def deduplicate_with_weights(df: DataFrame) -> DataFrame:
    """Materialize the distinct rows of ``df``, each with its occurrence count as ``weight``."""
    return materialize(df.groupBy(*df.columns).agg(count("*").alias("weight")))
