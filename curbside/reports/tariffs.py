"""Reports grouped by tariff."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.trips import pickup_date
from curbside.operators.ranking import get_top_n_with_ties
from curbside.schema import TARIFFS
from curbside.sources.tables import inline_table


def tariff_table(spark: SparkSession) -> DataFrame:
    """Build the ``rate_code, rate_name`` lookup table for the six tariffs."""
    return inline_table(spark, TARIFFS.items(), "rate_code int, rate_name string")


def with_rate_name(df: DataFrame) -> DataFrame:
    """Add ``rate_name``, dropping rows whose ``rate_code`` has no matching tariff."""
    return df.join(F.broadcast(tariff_table(df.sparkSession)), "rate_code")


def tariff_usage(trips: DataFrame) -> DataFrame:
    """Count trips per tariff, including tariffs with no trips."""
    trip_counts = trips.groupBy("rate_code").agg(F.count("*").alias("trip_count"))
    return (
        tariff_table(trips.sparkSession)
        .join(trip_counts, "rate_code", "left")
        .fillna({"trip_count": 0})
    )


def rate_distance_trend(cleaned_trips: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily distance per tariff and its moving average, treating dates without trips as 0."""
    daily_totals = cleaned_trips.groupBy("rate_code", pickup_date()).agg(
        F.count("*").alias("trip_count"), F.sum("trip_distance").alias("total_distance")
    )
    window = (
        Window.partitionBy("rate_code")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return with_rate_name(daily_totals).select(
        "rate_name",
        "pickup_date",
        "trip_count",
        "total_distance",
        (F.sum("total_distance").over(window) / window_days).alias(
            "moving_avg_distance"
        ),
    )


def longest_trips_by_date_and_rate(
    cleaned_trips: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the longest trips per calendar date and tariff, including ties."""
    detail_cols = ["hack_license", "pickup_datetime", "trip_distance"]
    trips_with_date = cleaned_trips.select(pickup_date(), "rate_code", *detail_cols)
    top_trips = get_top_n_with_ties(
        trips_with_date, ["pickup_date", "rate_code"], "trip_distance", limit
    )
    return with_rate_name(top_trips).select(
        "pickup_date", "rate_name", *detail_cols, "rank"
    )
