"""Tukey's fences for outlier detection based on the interquartile range (IQR)."""

from typing import TypeVar

from pyspark.sql import Column

from lanewise.operators.quantiles import OrderStatistic, discrete_quantile

# Quartile probabilities, and the IQR multiplier that sets how far beyond them the fences lie.
QUARTILES = {"q1": 0.25, "q3": 0.75}
FENCE_FACTOR = 1.5

Value = TypeVar("Value", float, Column)


def compute_fences(q1: Value, q3: Value) -> tuple[Value, Value]:
    """Return the inclusive lower and upper bounds for non-outlier values."""
    margin = FENCE_FACTOR * (q3 - q1)
    return q1 - margin, q3 + margin


def exact_quartiles(column: str, prefix: str = "") -> dict[str, OrderStatistic]:
    """Return the order statistics ``<prefix>q1`` and ``<prefix>q3`` for a column."""
    return {
        f"{prefix}{name}": discrete_quantile(column, prob)
        for name, prob in QUARTILES.items()
    }
