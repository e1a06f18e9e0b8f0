"""Additive aggregates that can be updated incrementally without rescanning earlier rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
    return totals.groupBy(*keys).agg(*sums)


def merge_totals(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two tables of counts and sums by adding their values for each key."""
    return sum_by(left.unionByName(right), keys)
