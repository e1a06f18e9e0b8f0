"""Average duration and distance, computed from additive aggregates.

Averages cannot be merged across batches, but sums and counts can. The batch,
incremental and streaming vendor reports all use these two functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTALS_SCHEMA = "trip_count bigint, duration_sum bigint, duration_count bigint, distance_sum double, distance_count bigint"


def trip_totals(trips: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute the trip count and the sum and non-null count of duration and distance per group."""
    return trips.groupBy(*group_cols).agg(
        F.count("*").alias("trip_count"),
        F.sum("trip_time_in_secs").alias("duration_sum"),
        F.count("trip_time_in_secs").alias("duration_count"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_count"),
    )


def trip_means() -> dict[str, Column]:
    """Return expressions that derive averages from :func:`trip_totals`. Each is null if its count is zero."""
    return {
        "avg_duration_secs": F.try_divide("duration_sum", "duration_count"),
        "avg_distance_miles": F.try_divide("distance_sum", "distance_count"),
    }
