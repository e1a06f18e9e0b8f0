"""Reports on drivers.

One licence can be shared by a large part of the fleet, causing data skew. Every report
therefore pre-aggregates each licence's trips before joining or ranking.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.clock import hour_start
from curbside.functions.numbers import nan_to_null
from curbside.functions.trips import is_zero_trip, pickup_date
from curbside.operators.ranking import rank_by_value
from curbside.sources.scratch import stage


def _count_exclusion_entries(exclusions: DataFrame) -> DataFrame:
    valid_entries = exclusions.dropna(subset="hack_license")
    return valid_entries.groupBy("hack_license").agg(F.count("*").alias("list_entries"))


def driver_zero_trip_rates(
    trips: DataFrame, exclusions: DataFrame, min_trips: int = 20
) -> DataFrame:
    """Rank drivers with at least ``min_trips`` trips by zero-trip rate and flag those on the exclusion list."""
    driver_stats = stage(
        trips.dropna(subset="hack_license")
        .groupBy("hack_license")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(is_zero_trip()).alias("zero_trips"),
        )
        .filter(F.col("trip_count") >= min_trips)
        .withColumn("zero_share", F.expr("zero_trips / trip_count"))
    )
    ranked = rank_by_value(driver_stats, [], "zero_share")
    joined = ranked.join(_count_exclusion_entries(exclusions), "hack_license", "left")
    return joined.select(
        *ranked.columns, F.isnotnull("list_entries").alias("is_excluded")
    )


def excluded_driver_activity(trips: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Summarize the trips omitted from driver reports per excluded licence, including licences with none."""
    activity = trips.groupBy("hack_license").agg(
        F.count("*").alias("trip_count"),
        F.sum(nan_to_null("trip_distance")).alias("total_distance"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    return (
        _count_exclusion_entries(exclusions)
        .join(activity, "hack_license", "left")
        .fillna({"trip_count": 0})
    )


def top_drivers_by_date(
    clean_trips: DataFrame, exclusions: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top drivers by distance for each date, keeping ties and omitting excluded drivers.

    Spark applies the rank limit within each task before shuffling by date.
    """
    daily_totals = clean_trips.groupBy(pickup_date(), "hack_license").agg(
        F.count("*").alias("trip_count"),
        F.round(F.sum("trip_distance"), 2).alias("total_distance"),
    )
    eligible_drivers = daily_totals.join(
        _count_exclusion_entries(exclusions), "hack_license", "left_anti"
    )
    rank = F.rank().over(
        Window.partitionBy("pickup_date").orderBy(F.desc("total_distance"))
    )
    return eligible_drivers.select(*daily_totals.columns, rank.alias("rank")).filter(
        F.col("rank") <= limit
    )


def shared_licences(trips: DataFrame, max_cabs: int = 2) -> DataFrame:
    """Find licences with pickups in more than ``max_cabs`` distinct cabs in any one clock hour.

    Such a licence is shared by multiple drivers, which distorts every driver report.
    """
    valid_trips = trips.dropna(subset=["hack_license", "medallion", "pickup_datetime"])
    hourly_counts = valid_trips.groupBy(
        "hack_license", hour_start("pickup_datetime")
    ).agg(
        F.count("*").alias("trips"),
        F.count_distinct(F.upper(F.trim("medallion"))).alias("cabs"),
    )
    licence_stats = hourly_counts.groupBy("hack_license").agg(
        F.sum("trips").alias("trip_count"),
        F.count("*").alias("active_hours"),
        F.count_if(F.col("cabs") > max_cabs).alias("crowded_hours"),
        F.max("cabs").alias("peak_cabs"),
    )
    return licence_stats.filter("crowded_hours > 0")


def driver_shifts(clean_trips: DataFrame, break_hours: int = 4) -> DataFrame:
    """Sessionize each driver's trips into shifts with at most ``break_hours`` between consecutive pickups.

    Trips are pre-aggregated into tumbling windows of ``break_hours``, which are too short to
    span two shifts. The window function that detects breaks then processes only a few rows per
    driver and day, regardless of the licence's trip count.
    """
    period = F.window("pickup_datetime", f"{break_hours} hours")["start"].alias(
        "period"
    )
    period_totals = (
        clean_trips.select("*", period)
        .groupBy("hack_license", "period")
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.max("dropoff_datetime").alias("last_dropoff"),
            F.count("*").alias("trips"),
            F.sum("trip_time_in_secs").alias("secs"),
            F.sum("trip_distance").alias("miles"),
        )
    )
    driver_window = Window.partitionBy("hack_license").orderBy("period")
    gap = F.col("first_pickup") - F.lag("last_pickup").over(driver_window)
    sessionized = period_totals.withColumn(
        "after_break", gap > F.make_dt_interval(hours=F.lit(break_hours))
    ).withColumn("shift", F.count_if("after_break").over(driver_window))
    shifts = sessionized.groupBy("hack_license", "shift").agg(
        F.min("first_pickup").alias("shift_start"),
        F.max("last_dropoff").alias("shift_end"),
        F.sum("trips").alias("trip_count"),
        F.sum("secs").alias("occupied_secs"),
        F.sum("miles").alias("total_distance"),
    )
    return shifts.drop("shift")
