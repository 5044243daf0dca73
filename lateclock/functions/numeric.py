"""Numeric column expressions."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, isnan, lit, nanvl, when


@cache
def nan_to_null(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return nanvl(col(name).cast("double"), lit(None).cast("double"))


@cache
def is_known(name: str) -> Column:
    """Return true if neither null nor NaN.

    Unlike a filter on `nan_to_null`, the null check can be pushed down to the scan.
    """
    return col(name).isNotNull() & ~isnan(name)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to `[low, high]`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
