"""Exploratory views of the raw trips, exposing the individual transformations used by the reports.

Each function takes ``(spark, data_dir)`` and applies one transformation in isolation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.trips import in_rush_hour, is_zero_trip, time_of_week
from curbside.operators.ordering import get_first_n_rows, sort_with_salting
from curbside.operators.ranking import get_top_n_with_ties
from curbside.reports.questions import with_moving_distance
from curbside.reports.vendors import trip_means, trip_totals
from curbside.schema import PICKUP_POINT, TRIP_KEY
from curbside.sources.tables import read_table


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each trip's licence, pickup time and distance. Only these columns are read."""
    return _read_trips(spark, data_dir).select(
        "hack_license", "pickup_datetime", "trip_distance"
    )


def trip_log_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the trip log by pickup time (nulls first), then by descending distance."""
    return sort_with_salting(
        trip_log(spark, data_dir),
        ["pickup_datetime", "trip_distance"],
        descending=["trip_distance"],
    )


def trips_with_time_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with pickup hour and day-of-week columns added."""
    return _read_trips(spark, data_dir).withColumns(time_of_week())


def trips_labelled_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with the duration column renamed to ``label``, as ML libraries expect."""
    return _read_trips(spark, data_dir).withColumnRenamed("trip_time_in_secs", "label")


def rush_hour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with a pickup between 17:00 and 19:59."""
    return _read_trips(spark, data_dir).filter(in_rush_hour())


def zero_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with zero passengers or zero distance."""
    return _read_trips(spark, data_dir).filter(is_zero_trip())


def trips_per_pickup_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per exact pickup point."""
    return _read_trips(spark, data_dir).groupBy(*PICKUP_POINT).count()


def trips_per_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup hour (0 to 23)."""
    return trips_with_time_of_week(spark, data_dir).groupBy("pickup_hour").count()


def trips_per_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of week (1 = Sunday, 7 = Saturday)."""
    return trips_with_time_of_week(spark, data_dir).groupBy("day_of_week").count()


def trips_per_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of month (1 to 31)."""
    return (
        _read_trips(spark, data_dir)
        .groupBy(F.dayofmonth("pickup_datetime").alias("day_of_month"))
        .count()
    )


def averages_per_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average duration and distance per passenger count."""
    mean_cols = [mean.alias(name) for name, mean in trip_means().items()]
    return trip_totals(_read_trips(spark, data_dir), "passenger_count").select(
        "passenger_count", *mean_cols
    )


def distance_per_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total distance per rate code, including unknown codes."""
    return (
        _read_trips(spark, data_dir)
        .groupBy("rate_code")
        .agg(F.sum("trip_distance").alias("total_distance"))
    )


def coarse_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each trip's pickup coordinates to two decimals (about 1 km), half away from zero."""
    return _read_trips(spark, data_dir).select(
        *TRIP_KEY, *(F.round(name, 2).alias(name) for name in PICKUP_POINT)
    )


def longest_trips_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's three longest trips with a known distance, including ties."""
    return get_top_n_with_ties(
        _read_trips(spark, data_dir).dropna(subset="trip_distance"),
        ["vendor_id"],
        "trip_distance",
        3,
    )


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 trips by descending distance, ignoring missing distances."""
    return get_first_n_rows(
        _read_trips(spark, data_dir).dropna(subset="trip_distance"),
        100,
        [F.desc("trip_distance")],
    )


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample: the first 1,000 trips ordered by all columns."""
    return get_first_n_rows(_read_trips(spark, data_dir), 1000)


def trips_with_moving_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with each driver's two-trip moving average distance, ignoring the exclusion list."""
    return with_moving_distance(_read_trips(spark, data_dir))
