"""Forecast hourly pickups per district from historical trips.

The forecast multiplies a district's mean by three seasonal factors in order: a global hour-of-week
factor, a per-district hour-of-day factor for weekdays and weekends, and a per-district hour-of-week
factor. Each factor is shrunk towards 1 (empirical Bayes) to account for sampling noise.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.clock import hour_start
from curbside.functions.trips import DISTRICT_CELLS_PER_DEGREE, grid_cell
from curbside.sources.scratch import stage

HOURS_PER_WEEK = 168
BASELINE_HOURS = 4 * HOURS_PER_WEEK

# Dates below this fraction of the median daily trip count are treated as outliers, e.g. from a clock reset.
_MIN_DAY_SHARE = 0.1

_CELL_COLUMNS = ["cell_x", "cell_y"]


def forecast_demand(trips: DataFrame, origin: datetime) -> DataFrame:
    """Forecast hourly pickups for the week starting at ``origin``, for each district with earlier trips.

    ``origin`` must be a naive datetime on the hour. ``forecast_trips`` is based only on the full history before it.
    The result also includes ``baseline_trips`` (the hourly mean of the previous four weeks) and ``actual_trips``.
    """
    if origin != origin.replace(minute=0, second=0, microsecond=0, tzinfo=None):
        raise ValueError("The origin must be a wall-clock time on the hour")
    start = F.lit(origin.isoformat()).cast("timestamp_ntz")
    cells = (
        grid_cell(f"pickup_{axis}", DISTRICT_CELLS_PER_DEGREE)
        for axis in ("longitude", "latitude")
    )
    hour_offset = ((hour_start("pickup_datetime") - start).cast("bigint") / 3600).cast(
        "bigint"
    )
    # This is the only scan of the trips. Later steps use district-hour aggregates, which are bounded in size.
    counts = stage(
        trips.groupBy(*cells, hour_offset)
        .count()
        .toDF(*_CELL_COLUMNS, "hour", "trips")
        .filter(f"hour < {HOURS_PER_WEEK}")
    )

    history = counts.filter("hour < 0").withColumn("day", F.floor(F.col("hour") / 24))
    recent_mean = (
        F.sum(F.when(F.col("hour") >= -BASELINE_HOURS, F.col("trips")).otherwise(0))
        / BASELINE_HOURS
    )
    grid = history.groupBy(*_CELL_COLUMNS).agg(recent_mean.alias("baseline_trips"))
    grid = grid.withColumn(
        "hour", F.expr(f"explode(sequence(0L, {HOURS_PER_WEEK - 1}))")
    )
    grid = _with_hour_of_week_history(grid, history).withColumn(
        "hour_start", start + F.make_dt_interval(hours="hour")
    )

    district_mean = F.try_divide(
        *(
            F.sum(name).over(Window.partitionBy(*_CELL_COLUMNS))
            for name in ("seen", "weeks")
        )
    )
    daily_keys = [*_CELL_COLUMNS, F.weekday("hour_start") >= 5, F.hour("hour_start")]
    grid = grid.withColumn("rate", F.zeroifnull(district_mean))
    for group_keys in (["hour"], daily_keys, [*_CELL_COLUMNS, "hour"]):
        grid = _apply_posterior_factor(stage(grid), group_keys)
    return grid.join(counts, [*_CELL_COLUMNS, "hour"], "left").select(
        *_CELL_COLUMNS,
        "hour_start",
        F.col("rate").alias("forecast_trips"),
        "baseline_trips",
        F.zeroifnull("trips").alias("actual_trips"),
    )


def _with_hour_of_week_history(grid: DataFrame, history: DataFrame) -> DataFrame:
    """Add the weighted number of observed ``weeks`` and the total pickups (``seen``) for each hour of the week."""
    day_hours_expr = (
        "explode(sequence(pmod(day, 7) * 24, pmod(day, 7) * 24 + 23)) AS hour"
    )
    hour_weights = _compute_day_weights(history).selectExpr("weight", day_hours_expr)
    grouped_history = history.groupBy(
        *_CELL_COLUMNS, F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("hour")
    )
    return (
        grid.join(
            hour_weights.groupBy("hour").agg(F.sum("weight").alias("weeks")),
            "hour",
            "left",
        )
        .join(
            grouped_history.agg(F.sum("trips").alias("seen")),
            [*_CELL_COLUMNS, "hour"],
            "left",
        )
        .fillna(0, ["weeks", "seen"])
    )


def _compute_day_weights(history: DataFrame) -> DataFrame:
    """Weight each date by 1, or by its fraction of the median daily trip count if it is a low-volume outlier.

    The median is weighted by each date's number of district-hours with a pickup, so duplicate trips
    do not increase a date's influence and sparse outlier dates have little effect.
    """
    daily_counts = history.groupBy("day").agg(
        F.sum("trips").alias("trips"), F.count("*").alias("district_hours")
    )
    share = (
        F.col("trips")
        / daily_counts.agg(F.percentile("trips", 0.5, F.col("district_hours"))).scalar()
    )
    return daily_counts.select(
        "day", F.when(share < _MIN_DAY_SHARE, share).otherwise(1.0).alias("weight")
    )


def _apply_posterior_factor(
    grid: DataFrame, group_keys: list[str | Column]
) -> DataFrame:
    """Multiply ``rate`` by each group's posterior mean factor under a fitted Gamma prior."""
    observed = F.sum("seen")
    expected = F.sum(F.col("rate") * F.col("weeks"))
    totals = grid.groupBy(*group_keys).agg(
        observed.alias("seen"), expected.alias("expected")
    )
    # Estimate overdispersion: the variance in excess of Poisson noise.
    (variance,) = totals.selectExpr(
        "try_divide(sum(pow(seen - expected, 2) - seen), sum(pow(expected, 2)))"
    ).first()
    variance = max(variance or 0.0, 0.0)
    group_window = Window.partitionBy(*group_keys)
    factor = (1 + variance * observed.over(group_window)) / (
        1 + variance * expected.over(group_window)
    )
    return grid.withColumn("rate", F.col("rate") * factor)
