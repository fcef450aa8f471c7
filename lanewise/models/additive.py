"""Additive regression model that sums one fitted effect for each group a row belongs to.

Effects are stored as DataFrames, so per-location effects scale to any number of locations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, zeroifnull

from lanewise.operators.joins import lookup_join
from lanewise.storage.scratch import materialize


class Grouping(NamedTuple):
    """A model term in which rows with equal ``keys`` share an effect.

    ``prior_rows`` is a pseudo-count that shrinks the effects of small groups toward zero.
    """

    keys: tuple[str, ...]
    prior_rows: float = 0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: the global mean, plus the keys and ``effect`` table of each grouping."""

    overall: float
    effects: tuple[tuple[tuple[str, ...], DataFrame], ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, groupings: Sequence[Grouping]
    ) -> "AdditiveModel":
        """Fit each grouping to the residuals of the previous ones, scanning ``df`` only once."""
        all_keys = dict.fromkeys(key for grouping in groupings for key in grouping.keys)
        group_stats = materialize(
            df.groupBy(*all_keys).agg(
                count("*").alias("size"), F.sum(target).alias("total")
            )
        )
        mean = try_divide(F.sum("total"), F.sum("size"))
        model = cls(group_stats.agg(mean).collect()[0][0] or 0.0)
        for keys, prior_rows in groupings:
            effect = expr("sum(total - size * estimate)") / (F.sum("size") + prior_rows)
            effect_table = materialize(
                model.estimate(group_stats).groupBy(*keys).agg(effect.alias("effect"))
            )
            model = cls(model.overall, (*model.effects, (keys, effect_table)))
        return model

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add the prediction as an ``estimate`` column. Unseen groups contribute zero effect."""
        df = df.withColumn("estimate", lit(self.overall))
        for keys, effect_table in self.effects:
            df = (
                lookup_join(df, effect_table, keys, "left", match_nulls=True)
                .withColumn("estimate", col("estimate") + zeroifnull("effect"))
                .drop("effect")
            )
        return df
