"""Feature drift between recent trips and the model training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.trips import DISTRICT_CELLS_PER_DEGREE, grid_cell, time_of_week
from curbside.schema import DROPOFF_POINT, PICKUP_POINT

# Higher passenger counts are too rare to bin separately.
_PASSENGER_COUNT_CAP = 7


def feature_drift(baseline_trips: DataFrame, recent_trips: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each feature and label between two sets of clean trips.

    By convention, a PSI below 0.1 indicates no drift and one above 0.25 calls for retraining.
    Bins are fixed (log2 for distance and duration, districts for coordinates), so a single pass
    suffices and results are comparable across months. Additive smoothing of 0.5 per bin keeps
    the PSI finite when a bin appears in only one dataset.
    """
    bin_exprs = {
        **{
            name: F.floor(F.log2(name))
            for name in ("trip_time_in_secs", "trip_distance")
        },
        "passenger_count": F.least("passenger_count", F.lit(_PASSENGER_COUNT_CAP)),
        "rate_code": F.col("rate_code"),
        **time_of_week(),
        **{
            name: grid_cell(name, DISTRICT_CELLS_PER_DEGREE)
            for name in (*PICKUP_POINT, *DROPOFF_POINT)
        },
    }
    trips = baseline_trips.withColumn("recent", F.lit(False)).unionByName(
        recent_trips.withColumn("recent", F.lit(True))
    )
    binned = trips.select(
        "recent", *(expr.cast("int").alias(name) for name, expr in bin_exprs.items())
    )
    bin_counts = (
        binned.unpivot("recent", list(bin_exprs), "variable", "bin")
        .groupBy("variable", "bin")
        .agg(
            F.expr("count_if(NOT recent) AS earlier"),
            F.expr("count_if(recent) AS later"),
        )
    )
    proportions = bin_counts.selectExpr(
        "*",
        "(earlier + 0.5D) / sum(earlier + 0.5D) OVER (PARTITION BY variable) AS before",
        "(later + 0.5D) / sum(later + 0.5D) OVER (PARTITION BY variable) AS after",
    )
    psi_sql = "sum((after - before) * ln(after / before))"
    return proportions.groupBy("variable").agg(
        F.sum("earlier").alias("earlier_trips"),
        F.sum("later").alias("recent_trips"),
        F.expr(
            f"if(sum(earlier) > 0 AND sum(later) > 0, {psi_sql}, NULL) AS stability_index"
        ),
    )
