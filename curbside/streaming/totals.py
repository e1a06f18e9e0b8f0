"""Streaming aggregations built on running counts and sums."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.numbers import nan_to_null
from curbside.functions.trips import pickup_date
from curbside.operators.totals import merge_totals, sum_by
from curbside.reports.tariffs import with_rate_name
from curbside.reports.vendors import TOTALS_SCHEMA, trip_means, trip_totals
from curbside.sources.stored import by_month
from curbside.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """Maintain totals per ``keys`` in a table with schema ``columns``, partitioned by the first key's month."""

    keys: tuple[str, ...]
    columns: str

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.totals = self._table("totals", self.columns, by_month(self.keys[0]))

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for a single micro-batch."""

    def apply(self, batch_df: DataFrame, inputs: list[str]) -> None:
        self.totals.merge(
            self.summarise(batch_df),
            lambda existing_df, new_df: merge_totals(existing_df, new_df, self.keys),
            inputs,
        )


class VendorWindows(RunningTotals):
    """Average trip duration and distance per vendor over one-hour windows sliding every 15 minutes."""

    keys = ("window_start", "vendor_id")
    columns = f"window_start timestamp_ntz, vendor_id string, {TOTALS_SCHEMA}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.dropna(subset="pickup_datetime")
        return timestamped_df.select(
            "pickup_datetime", "vendor_id", "trip_time_in_secs", "trip_distance"
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate into 15-minute buckets to avoid expanding every trip into four overlapping windows.
        bucket_start = F.window("pickup_datetime", "15 minutes")["start"]
        bucket_totals_df = trip_totals(
            batch_df.withColumn("quarter", bucket_start), "quarter", "vendor_id"
        )
        windowed_df = bucket_totals_df.withColumn(
            "window_start", F.window("quarter", "1 hour", "15 minutes")["start"]
        )
        return sum_by(windowed_df.drop("quarter"), self.keys)

    def result(self) -> DataFrame:
        mean_cols = [mean.alias(name) for name, mean in trip_means().items()]
        return self.totals.read().select(*self.keys, "trip_count", *mean_cols)


class DailyRateDistance(RunningTotals):
    """Trip count and total distance per pickup date and rate name."""

    keys = ("pickup_date", "rate_name")
    columns = (
        "pickup_date date, rate_name string, trip_count bigint, distance_sum double"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="pickup_datetime").select(
            pickup_date(), "rate_code", "trip_distance"
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        totals_df = batch_df.groupBy("pickup_date", "rate_code").agg(
            F.count("*").alias("trip_count"),
            F.sum("trip_distance").alias("distance_sum"),
        )
        return with_rate_name(totals_df).drop("rate_code")

    def result(self) -> DataFrame:
        return self.totals.read().select(
            *self.keys, "trip_count", F.round("distance_sum", 2).alias("total_distance")
        )


class EstimateQuality(RunningTotals):
    """Daily duration RMSE and rate code accuracy for each booking tool."""

    keys = ("estimate_date", "estimator")
    columns = (
        "estimate_date date, estimator string, "
        "duration_rows bigint, squared_error double, rate_rows bigint, right_rates bigint"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="estimated_at").select(
            F.to_date("estimated_at").alias("estimate_date"),
            "estimator",
            (nan_to_null("estimated_secs") - F.col("actual_secs")).alias("error"),
            F.expr("estimated_rate_code = actual_rate_code AS right_rate"),
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.keys).agg(
            F.count("error").alias("duration_rows"),
            F.expr("sum(error * error) AS squared_error"),
            F.count("right_rate").alias("rate_rows"),
            F.count_if("right_rate").alias("right_rates"),
        )

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            *self.keys,
            "duration_rows",
            "sqrt(try_divide(squared_error, duration_rows)) AS rmse",
            "rate_rows",
            "try_divide(right_rates, rate_rows) AS accuracy",
        )
