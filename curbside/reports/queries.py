"""Report entry points. Each function takes ``(spark, data_dir)`` and reads its inputs from that directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.ranking import rank_by_value
from curbside.quality.queries import clean_trips
from curbside.reports import cabs, demand, drivers, questions, sketches, tariffs
from curbside.schema import TRIP_KEY
from curbside.sources.tables import read_table


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def _read_excluded_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "excluded_drivers")


def rush_hour_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 exact pickup points between 17:00 and 19:59, by descending trip count."""
    return questions.rush_hour_hotspots(_read_trips(spark, data_dir))


def vendor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip duration and distance per meter vendor."""
    return questions.vendor_averages(_read_trips(spark, data_dir))


def zero_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of trips with zero passengers or zero distance, with up to 1,000 sample rows."""
    return questions.zero_trip_audit(_read_trips(spark, data_dir))


def distance_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total miles per tariff as a proxy for revenue."""
    return questions.distance_by_rate(_read_trips(spark, data_dir))


def daily_longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest trips per day of month, including ties, sorted by pickup time."""
    return questions.daily_longest_trips(_read_trips(spark, data_dir))


def driver_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips of non-excluded drivers with each driver's two-trip moving average distance."""
    return questions.driver_moving_average(
        _read_trips(spark, data_dir), _read_excluded_drivers(spark, data_dir)
    )


def trips_with_rate_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a known rate code, enriched with the tariff name."""
    return tariffs.with_rate_name(_read_trips(spark, data_dir))


def trips_without_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips of all drivers who are not on the exclusion list."""
    return questions.filter_excluded_drivers(
        _read_trips(spark, data_dir), _read_excluded_drivers(spark, data_dir)
    )


def daily_distance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by distance within each day of month."""
    day_of_month = F.dayofmonth("pickup_datetime").alias("day_of_month")
    trips = _read_trips(spark, data_dir).select(
        *TRIP_KEY, "trip_distance", day_of_month
    )
    return rank_by_value(trips, ["day_of_month"], "trip_distance")


def tariff_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tariff with its trip count."""
    return tariffs.tariff_usage(_read_trips(spark, data_dir))


def longest_trips_by_date_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest clean trips per calendar date and tariff, including ties."""
    return tariffs.longest_trips_by_date_and_rate(clean_trips(spark, data_dir))


def rate_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily miles per tariff with a seven-day moving average."""
    return tariffs.rate_distance_trend(clean_trips(spark, data_dir))


def driver_zero_trip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by zero-trip rate to identify candidates for the exclusion list."""
    return drivers.driver_zero_trip_rates(
        _read_trips(spark, data_dir), _read_excluded_drivers(spark, data_dir)
    )


def excluded_driver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and total miles per excluded licence, including licences with no matching trips."""
    return drivers.excluded_driver_activity(
        _read_trips(spark, data_dir), _read_excluded_drivers(spark, data_dir)
    )


def top_drivers_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three non-excluded drivers by total miles per date, including ties."""
    return drivers.top_drivers_by_date(
        clean_trips(spark, data_dir), _read_excluded_drivers(spark, data_dir)
    )


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's trips into shifts, splitting on gaps of over four hours between pickups."""
    return drivers.driver_shifts(clean_trips(spark, data_dir))


def shared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licences used in more than two cabs in the same hour, which implies multiple drivers."""
    return drivers.shared_licences(_read_trips(spark, data_dir))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips starting over a minute before the cab's previous dropoff, indicating a clock or meter fault."""
    return cabs.overlapping_trips(_read_trips(spark, data_dir))


def cab_waiting_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cab idle time between fares by hour of day to identify oversupply."""
    return cabs.waiting_by_hour(_read_trips(spark, data_dir))


def hourly_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup grid cells per hour of day."""
    return demand.hourly_hotspot_cells(clean_trips(spark, data_dir))


def rush_hour_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 busiest evening rush-hour routes with average durations in and outside rush hour."""
    return demand.rush_hour_top_routes(clean_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, active drivers and traffic speed by day of week and hour."""
    return demand.weekday_hour_demand(clean_trips(spark, data_dir))


def hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent busy pickup grid cells into demand areas."""
    return demand.hotspot_areas(clean_trips(spark, data_dir))


def approx_daily_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active drivers, cabs and pickup points per date, per month and overall."""
    return sketches.fleet_activity(_read_trips(spark, data_dir))


def approx_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup points with at least 0.2% of evening rush-hour trips, without counting every point."""
    return sketches.frequent_rush_points(_read_trips(spark, data_dir))
