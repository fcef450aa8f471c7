"""Row-level helpers for batch and streaming DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a derived column's expression at every reference in a filter.
    Filters cannot be pushed past a generator, so the columns are produced by one. This also keeps
    generated methods short enough for the JVM to compile them.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_non_negative(columns: Iterable[str]) -> Column:
    """Check whether all ``columns`` are at least 0. As a filter, it also drops rows with a null."""
    return expr(" AND ".join(f"`{column}` >= 0" for column in columns))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of ``columns`` is null."""
    return expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def any_infinite(columns: Iterable[str]) -> Column:
    """Check whether any of ``columns`` is infinite, e.g. from overflow. Never returns null."""
    return expr(" OR ".join(f"abs(`{column}`) <=> double('inf')" for column in columns))
