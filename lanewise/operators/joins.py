"""Skew-aware joins against lookup tables with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from lanewise.operators.sizes import fits_broadcast
from lanewise.schemas import ROW_IDS
from lanewise.storage.scratch import materialize

MAX_HOT_KEYS = 1024
# Salts per average partition's worth of a hot key's rows. Several are used because different salts
# can hash to the same partition.
_SALTS_PER_TASK_SHARE = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    skewed: bool = True,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the columns ``on``, using an inner or any left join type.

    ``lookup_df`` is broadcast if it passes :func:`fits_broadcast`. If only ``df`` fits, its join
    keys are broadcast to prefilter the lookup table, which is then scanned but not shuffled.
    Otherwise ``df`` is scanned for hot keys. Their rows are salted, and only the matching lookup
    rows are replicated. Pass ``skewed=False`` to skip that scan when no key can be hot.

    A stream has no size or key statistics. Join each micro-batch instead, after passing it through
    :func:`materialize_for_lookup`.
    """
    join_keys = list(on)
    if not (df.isStreaming or fits_broadcast(lookup_df)):
        if fits_broadcast(df):
            keys_df = broadcast(df.select(*join_keys))
            lookup_df = materialize(
                _join(lookup_df, keys_df, join_keys, "left_semi", match_nulls)
            )
        elif skewed and (num_salts := _hot_key_salt_counts(df, join_keys)) is not None:
            df = df.withColumn("_salt", pmod(_salt_source(df), num_salts))
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
            join_keys.append("_salt")
    lookup_df = broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df
    return _join(df, lookup_df, join_keys, how, match_nulls).drop("_salt")


def materialize_for_lookup(batch_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch if a :func:`lookup_join` to ``lookup_df`` will need its size."""
    return (
        batch_df
        if batch_df.isStreaming or fits_broadcast(lookup_df)
        else materialize(batch_df)
    )


def filter_known_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi join ``df`` to ``lookup_df`` on ``key``, optimized for when nearly all keys match.

    Even if the lookup table is too large to broadcast, the set of unmatched keys rarely is. It is
    computed from the distinct keys and removed with an anti join, which avoids shuffling ``df``.
    """
    if df.isStreaming or fits_broadcast(lookup_df) or fits_broadcast(df):
        return lookup_join(df, lookup_df.select(key), [key], "left_semi")
    non_null_df = df.filter(isnotnull(key))
    unmatched_keys_df = materialize(
        non_null_df.select(key).distinct().join(lookup_df, key, "left_anti")
    )
    return lookup_join(non_null_df, unmatched_keys_df, [key], "left_anti")


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())


def _hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count, or None if no key exceeds the average partition size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed_keys = (
        f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    top_k_sql = f"approx_top_k({key_hash}, {min(num_partitions, MAX_HOT_KEYS)}, {8 * MAX_HOT_KEYS})"
    total_rows, key_counts = df.selectExpr("count(*)", top_k_sql).first()
    salt_entries = [
        f"bigint('{hash_value}'), {-(-_SALTS_PER_TASK_SHARE * count * num_partitions // total_rows)}"
        for hash_value, count in key_counts
        if count > max(total_rows / num_partitions, _SALTS_PER_TASK_SHARE)
    ]
    return (
        expr(f"coalesce(map({', '.join(salt_entries)})[{key_hash}], 1)")
        if salt_entries
        else None
    )


def _salt_source(df: DataFrame) -> Column:
    """Return a value to derive salts from that is stable across task retries.

    Filters can be pushed down past the hash of an id. Rows without an id may be exact duplicates,
    so the partition id is used instead. That blocks pushdown, so filter such rows before the join.
    """
    id_columns = [name for name in ROW_IDS if name in df.columns]
    return F.hash(*id_columns) if id_columns else spark_partition_id()
