"""Reports on gaps and overlaps between a cab's consecutive trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import seconds_between
from curbside.functions.trips import has_trip_key
from curbside.operators.windows import apply_trailing_window
from curbside.schema import TRIP_KEY


def gaps_between_trips(trips: DataFrame) -> DataFrame:
    """Compute the seconds since the cab's previous dropoff for every trip except its first.

    Expects raw trips, because a trip rejected by cleaning still occupied the cab. Duplicate
    records of a trip count once, using the latest dropoff.
    """

    def build_lag_columns(window):
        return {
            f"previous_{event}": F.lag(f"{event}_datetime").over(window)
            for event in ("pickup", "dropoff")
        }

    times = trips.filter(has_trip_key()).select(*TRIP_KEY, "dropoff_datetime")
    lagged = apply_trailing_window(
        times,
        ["medallion"],
        ["pickup_datetime", "dropoff_datetime"],
        1,
        build_lag_columns,
    )
    # Deduplicate: only a trip's first record passes this filter, and its lag is the previous trip's last record.
    return lagged.filter("previous_pickup < pickup_datetime").select(
        *TRIP_KEY,
        "previous_pickup",
        "previous_dropoff",
        seconds_between("previous_dropoff", "pickup_datetime").alias("gap_secs"),
    )


def overlapping_trips(trips: DataFrame, tolerance_secs: int = 60) -> DataFrame:
    """Find trips that started more than ``tolerance_secs`` before the cab's previous trip ended."""
    overlaps = gaps_between_trips(trips).withColumn("overlap_secs", -F.col("gap_secs"))
    return overlaps.filter(F.col("overlap_secs") > tolerance_secs).drop("gap_secs")


def waiting_by_hour(trips: DataFrame, long_gap_secs: int = 7200) -> DataFrame:
    """Summarize how long cabs wait for their next fare, by hour of the previous dropoff.

    Gaps longer than ``long_gap_secs`` may be breaks or shift ends, so they are counted and
    averaged separately. Negative gaps are excluded; see :func:`overlapping_trips`.
    """
    gap = F.col("gap_secs")
    wait = F.when(gap <= long_gap_secs, gap)
    long_gap = F.when(gap > long_gap_secs, gap)
    by_hour = (
        gaps_between_trips(trips)
        .filter(gap >= 0)
        .groupBy(F.hour("previous_dropoff").alias("dropoff_hour"))
    )
    return by_hour.agg(
        F.count(wait).alias("waits"),
        F.avg(wait).alias("avg_wait_secs"),
        F.count(long_gap).alias("long_gaps"),
        F.avg(long_gap).alias("avg_long_gap_secs"),
    )
