"""Row-level predicates and derived columns for trips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.numbers import is_not_null_or_nan
from curbside.schema import RUSH_HOURS

# Grid cells per degree: a block is about 100 metres wide, a district about a kilometre.
BLOCK_CELLS_PER_DEGREE = 1000
DISTRICT_CELLS_PER_DEGREE = 100


def in_rush_hour() -> Column:
    """Check whether the pickup is during the evening rush hour."""
    return F.hour("pickup_datetime").between(*RUSH_HOURS)


def is_zero_trip() -> Column:
    """Check whether the passenger count or the trip distance is zero."""
    # Without abs(), the predicate would be pushed down to the Parquet reader, which treats -0.0 as nonzero.
    return F.expr("passenger_count = 0 OR abs(trip_distance) = 0")


def has_trip_key() -> Column:
    """Check whether both trip key columns are non-null."""
    return F.isnotnull("medallion") & F.isnotnull("pickup_datetime")


def has_pickup_point() -> Column:
    """Check whether both pickup coordinates are neither null nor NaN."""
    return is_not_null_or_nan("pickup_longitude") & is_not_null_or_nan(
        "pickup_latitude"
    )


def grid_cell(coordinate_col: str, cells_per_degree: int) -> Column:
    """Return the index of the grid cell that contains a coordinate."""
    return F.floor(F.col(coordinate_col) * cells_per_degree).cast("int")


def pickup_block() -> list[Column]:
    """Return ``cell_x`` and ``cell_y`` of the block in which the trip starts."""
    return [
        grid_cell("pickup_longitude", BLOCK_CELLS_PER_DEGREE).alias("cell_x"),
        grid_cell("pickup_latitude", BLOCK_CELLS_PER_DEGREE).alias("cell_y"),
    ]


def pickup_date() -> Column:
    """Return the calendar date of the pickup."""
    return F.to_date("pickup_datetime").alias("pickup_date")


def time_of_week() -> dict[str, Column]:
    """Return ``pickup_hour`` (0-23) and ``day_of_week`` (Sunday 1 to Saturday 7) for use with ``withColumns``."""
    return {
        "pickup_hour": F.hour("pickup_datetime"),
        "day_of_week": F.dayofweek("pickup_datetime"),
    }
