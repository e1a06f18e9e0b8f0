"""Reports for the six core business questions. All run on raw, uncleaned trips."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.trips import in_rush_hour, is_zero_trip
from curbside.operators.joins import anti_join, lookup_join
from curbside.operators.ordering import get_first_n_rows, sort_with_salting
from curbside.operators.ranking import get_top_n_with_ties
from curbside.operators.windows import moving_average, trailing_mean
from curbside.reports.tariffs import with_rate_name
from curbside.reports.vendors import trip_means, trip_totals
from curbside.schema import PICKUP_POINT, TRIP_COLUMNS
from curbside.sources.scratch import stage

# Order each driver's trips by pickup time. The other columns break ties to keep results deterministic.
TRIP_ORDER = (
    "pickup_datetime",
    *(c for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")),
)

_DAYS_OF_MONTH_AND_NULL = 32


def rush_hour_hotspots(trips: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top exact pickup points in the evening rush hour, by descending trip count."""
    point_counts = trips.filter(in_rush_hour()).groupBy(*PICKUP_POINT).count()
    return get_first_n_rows(point_counts, limit, [F.desc("count")])


def vendor_averages(trips: DataFrame) -> DataFrame:
    """Compute the average duration and distance per vendor, rounded to two decimals."""
    rounded_means = [
        F.round(mean, 2).alias(name) for name, mean in trip_means().items()
    ]
    return trip_totals(trips, "vendor_id").select("vendor_id", *rounded_means)


def zero_trip_count(trips: DataFrame) -> DataFrame:
    """Return a single row with the count of trips that have zero passengers or zero distance."""
    return trips.agg(F.count_if(is_zero_trip()).alias("zero_trip_count"))


def zero_trip_sample(trips: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` zero trips, ordered by all columns."""
    return get_first_n_rows(trips.filter(is_zero_trip()), limit)


def zero_trip_audit(trips: DataFrame, limit: int = 1000) -> DataFrame:
    """Return a sample of zero trips with the total zero-trip count on each row."""
    return zero_trip_sample(trips, limit).withColumn(
        "zero_trip_count", zero_trip_count(trips).scalar()
    )


def distance_by_rate(trips: DataFrame) -> DataFrame:
    """Compute total distance per tariff name, rounded to two decimals and sorted descending.

    Tariff names are joined after aggregation. Unknown rate codes are dropped.
    """
    totals = with_rate_name(trip_totals(trips, "rate_code"))
    rate_distances = totals.select(
        "rate_name", F.round("distance_sum", 2).alias("total_distance")
    )
    return rate_distances.orderBy(F.desc("total_distance"), "rate_name")


def daily_longest_trips(
    trips: DataFrame, limit: int = 3, day_of: Callable[[str], Column] = F.dayofmonth
) -> DataFrame:
    """Return the longest trips per day of month, including ties, sorted by pickup time.

    Groups span months: 5 January and 5 February are ranked together unless ``day_of`` is ``to_date``.
    """
    trips_with_day = trips.select(
        "pickup_datetime", "trip_distance", day_of("pickup_datetime").alias("day")
    )
    max_groups = _DAYS_OF_MONTH_AND_NULL if day_of is F.dayofmonth else None
    top_trips = get_top_n_with_ties(
        trips_with_day, ["day"], "trip_distance", limit, max_groups=max_groups
    ).drop("day")
    # Sorting scans its input twice. Stage the top-N rows to avoid rescanning all trips.
    return sort_with_salting(stage(top_trips), ["pickup_datetime", "rank"])


def filter_excluded_drivers(trips: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the trips of drivers on the exclusion list. Trips with a null licence are kept."""
    return _move_licence_column_first(anti_join(trips, excluded, "hack_license"))


def with_moving_distance(
    trips: DataFrame, size: int = 2, excluded: DataFrame | None = None
) -> DataFrame:
    """Add ``sliding_avg_distance``, each driver's moving average over ``size`` trips, rounded to two decimals.

    Trips with a null licence are treated as belonging to one driver.
    """
    output_col = "sliding_avg_distance"
    trips_with_avg = moving_average(
        trips, ["hack_license"], TRIP_ORDER, "trip_distance", size, output_col, excluded
    )
    return trips_with_avg.withColumn(output_col, F.round(output_col, 2))


def driver_moving_average(
    trips: DataFrame, excluded: DataFrame, size: int = 2
) -> DataFrame:
    """Return the trips of non-excluded drivers with each driver's moving average distance."""
    return _move_licence_column_first(with_moving_distance(trips, size, excluded))


def driver_moving_average_sample(
    trips: DataFrame, excluded: DataFrame, size: int = 2, limit: int = 1000
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`driver_moving_average`, ordered by licence and ``TRIP_ORDER``.

    These rows span at most the first ``limit`` licences, and a trailing window does not depend
    on later rows. The limit is therefore applied before the window, which avoids shuffling the trips.
    """
    drivers, excluded_drivers = (
        df.select("hack_license").distinct() for df in (trips, excluded)
    )
    first_drivers = stage(
        get_first_n_rows(
            drivers.join(excluded_drivers, "hack_license", "left_anti"), limit
        )
    )
    candidate_trips = lookup_join(trips, first_drivers, ["hack_license"], "left_semi")
    first_trips = candidate_trips.orderBy("hack_license", *TRIP_ORDER).limit(limit)
    moving_avg = trailing_mean(
        "trip_distance", Window.partitionBy("hack_license").orderBy(*TRIP_ORDER), size
    )
    return _move_licence_column_first(
        first_trips.withColumn("sliding_avg_distance", F.round(moving_avg, 2))
    )


def _move_licence_column_first(df: DataFrame) -> DataFrame:
    return df.select(
        "hack_license", *(name for name in df.columns if name != "hack_license")
    )
