"""Reports that use sketches to avoid shuffling one row per distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import format_month
from curbside.functions.trips import has_pickup_point, in_rush_hour, pickup_date
from curbside.operators.skew import key_hash
from curbside.schema import PICKUP_POINT
from curbside.sources.scratch import stage

# 2^14 registers per HyperLogLog sketch: 8 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14

_BUCKETS = 1 << 16


def fleet_activity(trips: DataFrame) -> DataFrame:
    """Estimate distinct counts of drivers, cabs and pickup points per date, per month and overall (``all``).

    Sketches are built once per date, then merged for the monthly and overall estimates.
    """

    def build_sketch(condition: Column, *columns: str) -> Column:
        # Hash first to support composite keys and empty strings, which the sketch would otherwise ignore.
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(*columns)), _REGISTER_BITS)

    def estimate_distinct_count(sketch_col: str) -> Column:
        # The estimate of an unmerged sketch depends on insertion order.
        # Union the sketch with itself so the estimate depends only on the set of values.
        merged_sketch = F.hll_union_agg(sketch_col)
        return F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            sketch_col
        )

    sketches = {
        "drivers": build_sketch(F.isnotnull("hack_license"), "hack_license"),
        "cabs": build_sketch(F.isnotnull("medallion"), "medallion"),
        "pickup_points": build_sketch(has_pickup_point(), *PICKUP_POINT),
    }
    daily_sketches = (
        trips.dropna(subset="pickup_datetime")
        .groupBy(pickup_date())
        .agg(
            F.count("*").alias("trip_count"),
            *(column.alias(name) for name, column in sketches.items())
        )
    )
    periods = F.array(
        F.col("pickup_date").cast("string"), format_month("pickup_date"), F.lit("all")
    )
    by_period = daily_sketches.withColumn("period", F.explode(periods)).groupBy(
        "period"
    )
    return by_period.agg(
        F.sum("trip_count").alias("trip_count"), *map(estimate_distinct_count, sketches)
    )


def frequent_rush_points(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find exact pickup points with at least ``min_share`` of evening rush-hour trips (heavy hitters).

    Most points occur once and are not worth shuffling. The first pass counts trips per hash bucket,
    an upper bound on each point's count. At most ``1 / min_share`` buckets reach the threshold, and
    the second pass counts only the points in those buckets, so the result is complete and exact.
    """
    points = trips.filter(in_rush_hour() & has_pickup_point()).select(
        *PICKUP_POINT, F.pmod(key_hash(PICKUP_POINT), F.lit(_BUCKETS)).alias("bucket")
    )
    bucket_counts = stage(points.groupBy("bucket").count())
    buckets_with_total = bucket_counts.withColumn(
        "rush_trips", bucket_counts.agg(F.sum("count")).scalar()
    )
    is_frequent = F.col("count") / F.col("rush_trips") >= min_share
    candidate_points = points.join(
        F.broadcast(buckets_with_total.filter(is_frequent).drop("count")), "bucket"
    )
    frequent_points = (
        candidate_points.groupBy(*PICKUP_POINT, "rush_trips")
        .count()
        .filter(is_frequent)
    )
    return frequent_points.select(
        *PICKUP_POINT, F.col("count").alias("estimated_count"), "rush_trips"
    )
