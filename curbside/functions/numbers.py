"""Expressions for floating-point columns, where both null and NaN represent missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_null_or_nan(column: str) -> Column:
    """Check whether the value is neither null nor NaN."""
    return F.isnotnull(column) & ~F.isnan(column)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(column, F.lit(None).cast("double"))
