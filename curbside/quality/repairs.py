"""Row-level trip repairs that use only values from the same record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import seconds_between
from curbside.functions.geo import in_service_area
from curbside.quality.cleaning import passes_rules
from curbside.schema import DROPOFF_POINT, PICKUP_POINT, TRIP_COLUMNS

UNKNOWN_FLAG = "U"
MAX_TRIP_SECS = 86_400


def repair_trips(trips: DataFrame) -> DataFrame:
    """Return all trips after repair, with ``repaired_columns``, ``outcome`` and, if changed, the ``original`` record.

    A missing flag defaults to "U". Coordinates are swapped or sign-corrected if that puts them in
    the service area. A missing or non-positive duration is derived from the timestamps if they are up to
    a day apart, and a missing dropoff time from the duration. The outcome is ``clean`` if the trip
    already passed the cleaning rules, ``repaired`` if it passes after repair, and otherwise ``rejected``.
    """
    metered_secs = F.col("trip_time_in_secs")
    elapsed_secs = seconds_between("pickup_datetime", "dropoff_datetime")
    needs_duration = (F.zeroifnull(metered_secs) <= 0) & elapsed_secs.between(
        1, MAX_TRIP_SECS
    )
    derived_dropoff = F.when(
        metered_secs > 0,
        F.col("pickup_datetime") + F.make_dt_interval(secs=metered_secs),
    )
    repairs = {
        "store_and_fwd_flag": F.coalesce("store_and_fwd_flag", F.lit(UNKNOWN_FLAG)),
        "dropoff_datetime": F.coalesce("dropoff_datetime", derived_dropoff),
        "trip_time_in_secs": F.when(needs_duration, elapsed_secs.cast("int")).otherwise(
            metered_secs
        ),
        **_repair_point(*PICKUP_POINT),
        **_repair_point(*DROPOFF_POINT),
    }
    repaired = trips.withColumns(
        {"original": F.struct(*TRIP_COLUMNS), "was_clean": passes_rules(), **repairs}
    )
    changed_cols = (
        F.when(~F.col(name).eqNullSafe(F.col("original")[name]), name)
        for name in repairs
    )
    return repaired.withColumn(
        "repaired_columns", F.concat_ws(",", *changed_cols)
    ).select(
        *TRIP_COLUMNS,
        "repaired_columns",
        F.when(F.col("was_clean"), "clean")
        .when(passes_rules(), "repaired")
        .otherwise("rejected")
        .alias("outcome"),
        F.when(F.col("repaired_columns") != "", F.col("original")).alias("original"),
    )


def _repair_point(lon_col: str, lat_col: str) -> dict[str, Column]:
    candidates = [
        (lon_col, lat_col),
        (lat_col, lon_col),
        (f"-abs({lon_col})", f"abs({lat_col})"),
    ]
    return {
        name: F.coalesce(
            *(
                F.expr(f"if({in_service_area(*point)}, {point[axis]}, NULL)")
                for point in candidates
            ),
            name,
        )
        for axis, name in enumerate((lon_col, lat_col))
    }
