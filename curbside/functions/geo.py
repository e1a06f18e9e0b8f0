"""Geospatial expressions for the service area, which is small enough for a planar approximation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.schema import SERVICE_LATITUDES, SERVICE_LONGITUDES

# Miles per degree at the latitude of the service area.
MILES_PER_LONGITUDE = 52.4
MILES_PER_LATITUDE = 69.0


def straight_miles(start_cols: Sequence[str], end_cols: Sequence[str]) -> Column:
    """Return the Euclidean distance in miles between two points, each given as (longitude, latitude) columns."""
    delta_lon, delta_lat = (
        F.col(end) - F.col(start)
        for start, end in zip(start_cols, end_cols, strict=True)
    )
    return F.hypot(delta_lon * MILES_PER_LONGITUDE, delta_lat * MILES_PER_LATITUDE)


def in_service_area(longitude: str, latitude: str) -> str:
    """Build a SQL predicate that checks whether a point, given as two SQL expressions, is in the service area."""
    (south, north), (west, east) = SERVICE_LATITUDES, SERVICE_LONGITUDES
    return f"{latitude} BETWEEN {south}D AND {north}D AND {longitude} BETWEEN {west}D AND {east}D"
