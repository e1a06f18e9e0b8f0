"""Entry points for the streaming jobs. Each function takes ``(spark, data_dir)``.

Each job reads its source table as a stream, processes all available files, and returns the current
result. Rerunning with the same ``output_dir`` resumes the job and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.archive import restored_inbox
from curbside.sources.csv import stream_deliveries
from curbside.sources.scratch import scratch_folder
from curbside.sources.tables import read_table, stream_table
from curbside.streaming.deliveries import DeliveryCleaning
from curbside.streaming.feed import DurationScoring, FeedUpsert, ZeroTripMonitor
from curbside.streaming.leaders import (
    DailyLongestTrips,
    DriverRecentDistance,
    EveningHotspots,
)
from curbside.streaming.totals import DailyRateDistance, EstimateQuality, VendorWindows


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark, "stream")


def stream_csv_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming CSV trips to the clean or quarantine table and count outcomes per file."""
    job = DeliveryCleaning(spark, _resolve_output_dir(spark, output_dir))
    with restored_inbox(spark, data_dir, output_dir) as input_dir:
        return job.catch_up(stream_deliveries(spark, input_dir))


def stream_rush_hour_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top five pickup locations by trip count for each evening rush hour."""
    job = EveningHotspots(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "trips"))


def stream_vendor_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain average trip duration and distance per vendor over one-hour sliding windows."""
    job = VendorWindows(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "trips"))


def stream_distance_by_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the daily trip count and total distance in miles for each rate."""
    job = DailyRateDistance(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "trips"))


def stream_daily_longest_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top three trips by distance for each pickup date."""
    job = DailyLongestTrips(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "trips"))


def stream_driver_moving_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the average distance of the latest two trips for each non-excluded driver."""
    job = DriverRecentDistance(
        spark,
        _resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "excluded_drivers"),
    )
    return job.catch_up(stream_table(spark, data_dir, "trips"))


def stream_zero_trip_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each vendor's hourly share of zero trips over deduplicated feed messages."""
    job = ZeroTripMonitor(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "trip_feed"))


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed messages, keeping the latest version of each trip regardless of arrival order."""
    job = FeedUpsert(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "trip_feed"))


def stream_duration_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict trip duration for each valid feed message using a model trained on the trips table."""
    job = DurationScoring(spark, _resolve_output_dir(spark, output_dir))
    job.train(read_table(spark, data_dir, "trips"))
    return job.catch_up(stream_table(spark, data_dir, "trip_feed"))


def stream_estimate_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily duration RMSE and rate code accuracy for each booking tool."""
    job = EstimateQuality(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "trip_estimates"))
