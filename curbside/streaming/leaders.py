"""Streaming top-N-per-group reports: busiest pickup points, longest trips and latest trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.trips import has_pickup_point, in_rush_hour, pickup_date
from curbside.operators.joins import lookup_join
from curbside.operators.ranking import get_top_n_per_group, get_top_n_with_ties
from curbside.operators.totals import merge_totals
from curbside.schema import PICKUP_POINT
from curbside.sources.scratch import stage
from curbside.sources.stored import by_month
from curbside.streaming.job import StreamJob


class EveningHotspots(StreamJob):
    """Ranks the busiest exact pickup points in each date's evening rush hour."""

    _KEYS = ("pickup_date", *PICKUP_POINT)
    _POINT_COLUMNS = (
        "pickup_longitude double, pickup_latitude double, trip_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, limit: int = 5):
        super().__init__(spark, folder)
        self.limit = limit
        # Keep counts for all points, since any of them could later enter the top N.
        self.counts = self._table(
            "counts", f"pickup_date date, {self._POINT_COLUMNS}", "pickup_date"
        )
        self.ranking = self._table(
            "ranking",
            f"pickup_date date, position int, {self._POINT_COLUMNS}",
            by_month("pickup_date"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(in_rush_hour() & has_pickup_point()).select(
            pickup_date(), *PICKUP_POINT
        )

    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        counts = batch.groupBy(*self._KEYS).agg(F.count("*").alias("trip_count"))
        self.counts.merge(
            counts,
            lambda existing, new: merge_totals(existing, new, self._KEYS),
            inputs,
        )

        updated_counts = self.counts.read_last_changed()
        top_points = get_top_n_per_group(
            updated_counts,
            ["pickup_date"],
            [F.desc("trip_count"), *PICKUP_POINT],
            self.limit,
        )
        self.ranking.merge(
            top_points,
            lambda existing, new: existing.join(
                new, "pickup_date", "left_anti"
            ).unionByName(new),
            inputs,
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


class DailyLongestTrips(StreamJob):
    """Maintains the top N trips by distance for each date, including ties.

    New trips can only move others down the ranking, so trips outside the top N need not be stored.
    """

    def __init__(self, spark: SparkSession, folder: str, limit: int = 3):
        super().__init__(spark, folder)
        self.limit = limit
        schema = "pickup_date date, medallion string, pickup_datetime timestamp_ntz, trip_distance double, rank int"
        self.ranking = self._table("ranking", schema, by_month("pickup_date"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_trips = stream.dropna(subset=["pickup_datetime", "trip_distance"])
        return valid_trips.select(
            pickup_date(), "medallion", "pickup_datetime", "trip_distance"
        )

    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        self.ranking.merge(
            self._longest(batch),
            lambda existing, new: self._longest(existing.unionByName(new)),
            inputs,
        )

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _longest(self, trips: DataFrame) -> DataFrame:
        return get_top_n_with_ties(
            trips.drop("rank"), ["pickup_date"], "trip_distance", self.limit
        )


class DriverRecentDistance(StreamJob):
    """Tracks each non-excluded driver's mean distance over their latest trips by pickup time.

    Each driver's row stores a trip count and those latest trips, which is enough state to handle
    out-of-order arrivals. A micro-batch upserts only the drivers it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, excluded: DataFrame, size: int = 2
    ):
        super().__init__(spark, folder)
        self.excluded = excluded
        self.size = size
        self.drivers = self._table(
            "drivers",
            "hack_license string, trip_count bigint, "
            "latest array<struct<pickup_datetime: timestamp_ntz, trip_distance: double>>",
            key=["hack_license"],
            version=["trip_count"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_trips = stream.dropna(subset=["hack_license", "pickup_datetime"])
        return valid_trips.select("hack_license", "pickup_datetime", "trip_distance")

    def apply(self, batch: DataFrame, inputs: list[str]) -> None:
        latest_first = [F.desc("pickup_datetime"), F.desc("trip_distance")]
        latest_trips = (
            get_top_n_per_group(batch, ["hack_license"], latest_first, self.size)
            .groupBy("hack_license")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(pickup_datetime, trip_distance)), false) AS latest"
                )
            )
        )
        counts = batch.groupBy("hack_license").agg(F.count("*").alias("trip_count"))
        excluded_drivers = self.excluded.select("hack_license").distinct()
        updates = stage(
            counts.join(latest_trips, "hack_license").join(
                excluded_drivers, "hack_license", "left_anti"
            )
        )
        existing = lookup_join(
            self.drivers.read(),
            updates.select("hack_license"),
            ["hack_license"],
            "left_semi",
        )
        self.drivers.upsert(self._combine(existing, updates), inputs)

    def result(self) -> DataFrame:
        drivers = self.drivers.read().withColumn(
            "distances", F.array_compact("latest.trip_distance")
        )
        return drivers.selectExpr(
            "hack_license",
            "trip_count",
            "latest[0].pickup_datetime AS last_pickup",
            "latest[0].trip_distance AS last_distance",
            "try_divide(aggregate(distances, 0D, (a, b) -> a + b), size(distances)) AS sliding_avg_distance",
        )

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Each input has one row per driver, so collect_list holds at most two short arrays.
        trips = F.sort_array(F.flatten(F.collect_list("latest")), asc=False)
        by_driver = existing.unionByName(updates).groupBy("hack_license")
        return by_driver.agg(
            F.sum("trip_count").alias("trip_count"),
            F.slice(trips, 1, self.size).alias("latest"),
        )
