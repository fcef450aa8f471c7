"""Handle skew by separately processing groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import materialize

GROUP_LIMIT_SETTING = "spark.lanewise.groupRowLimit"
DEFAULT_GROUP_LIMIT = 250_000


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_fn: Callable[[DataFrame], DataFrame],
    large_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply separate transforms to the small and large groups of ``df`` and union the results.

    ``small_fn`` receives the groups of at most ``spark.lanewise.groupRowLimit`` rows, so it may
    collect each into an array. ``large_fn`` receives the rest, if any, and must produce the same
    result without collecting. ``df`` is scanned more than once, so it should be cheap to read.
    """
    limit = int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))
    large_keys_df = materialize(
        df.groupBy(*keys).count().filter(f"count > {limit}").select(*keys)
    )
    if large_keys_df.isEmpty():
        return small_fn(df)
    small_groups_df = lookup_join(
        df, large_keys_df, keys, "left_anti", match_nulls=True
    )
    large_groups_df = lookup_join(
        df, large_keys_df, keys, "left_semi", match_nulls=True
    )
    return small_fn(small_groups_df).unionByName(large_fn(large_groups_df))
