"""Reports on taxi demand by location and time.

These reports expect clean trips, so grid size is bounded by the service area (about
230,000 blocks and 2,400 districts) regardless of data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.trips import (
    DISTRICT_CELLS_PER_DEGREE,
    grid_cell,
    in_rush_hour,
    pickup_block,
    time_of_week,
)
from curbside.operators.components import connected_components
from curbside.operators.ordering import get_first_n_rows
from curbside.operators.ranking import get_top_n_per_group
from curbside.schema import DROPOFF_POINT, PICKUP_POINT
from curbside.sources.scratch import stage

_ROUTE = ("from_x", "from_y", "to_x", "to_y")

# A block's node ID is cell_x * _STRIDE + cell_y, so its neighbours are at fixed offsets.
_STRIDE = 1 << 32


def hourly_hotspot_cells(clean_trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the busiest pickup blocks for each hour of the day, with their share of that hour's trips."""
    cell_counts = clean_trips.groupBy(
        F.hour("pickup_datetime").alias("pickup_hour"), *pickup_block()
    ).agg(F.count("*").alias("trip_count"))
    shares = cell_counts.withColumn(
        "share", F.expr("trip_count / sum(trip_count) OVER (PARTITION BY pickup_hour)")
    )
    top_cells = get_top_n_per_group(
        shares, ["pickup_hour"], [F.desc("trip_count"), "cell_x", "cell_y"], limit
    )
    return top_cells.select(
        "pickup_hour", "position", "cell_x", "cell_y", "trip_count", "share"
    )


def rush_hour_top_routes(clean_trips: DataFrame, limit: int = 100) -> DataFrame:
    """Return the busiest evening rush-hour routes between districts, with mean rush and non-rush durations."""
    route_coordinates = zip(_ROUTE, (*PICKUP_POINT, *DROPOFF_POINT), strict=True)
    trip_routes = clean_trips.select(
        *(
            grid_cell(coordinate, DISTRICT_CELLS_PER_DEGREE).alias(name)
            for name, coordinate in route_coordinates
        ),
        in_rush_hour().alias("rush"),
        "trip_time_in_secs",
    )
    route_stats = trip_routes.groupBy(*_ROUTE).agg(
        F.expr("count_if(rush) AS rush_trips"),
        F.expr("count_if(NOT rush) AS other_trips"),
        F.expr("avg(trip_time_in_secs) FILTER (WHERE rush) AS rush_avg_secs"),
        F.expr("avg(trip_time_in_secs) FILTER (WHERE NOT rush) AS other_avg_secs"),
    )
    return get_first_n_rows(
        route_stats.filter("rush_trips > 0"), limit, [F.desc("rush_trips")]
    )


def weekday_hour_demand(clean_trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, active drivers and traffic speed for each hour of the week."""
    by_hour = clean_trips.withColumns(time_of_week()).groupBy(
        "day_of_week", "pickup_hour"
    )
    return by_hour.agg(
        F.count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passengers"),
        F.count_distinct("hack_license").alias("drivers"),
        F.avg("trip_time_in_secs").alias("avg_duration_secs"),
        F.expr("3600 * sum(trip_distance) / sum(trip_time_in_secs) AS speed_mph"),
    )


def hotspot_areas(clean_trips: DataFrame) -> DataFrame:
    """Return blocks with above-average pickup counts, labelled with their connected component (area).

    Blocks are adjacent if they share an edge or a corner. Each area is identified by its minimum ``(cell_x, cell_y)``.
    """
    cell_counts = stage(
        clean_trips.groupBy(*pickup_block()).agg(F.count("*").alias("trip_count"))
    )
    hotspots = cell_counts.filter(
        F.col("trip_count") > cell_counts.agg(F.avg("trip_count")).scalar()
    ).withColumn("node", F.col("cell_x").cast("bigint") * _STRIDE + F.col("cell_y"))
    # Edges are undirected, so checking four of the eight neighbours finds every adjacent pair.
    neighbour_ids = F.array(
        *(F.col("node") + offset for offset in (1, _STRIDE - 1, _STRIDE, _STRIDE + 1))
    )
    edges = hotspots.select("node", F.explode(neighbour_ids).alias("neighbour")).join(
        hotspots.select(F.col("node").alias("neighbour")), "neighbour", "left_semi"
    )

    area_window = Window.partitionBy("component")
    min_cell = F.min(F.struct("cell_x", "cell_y")).over(area_window)
    return connected_components(hotspots, edges).select(
        *cell_counts.columns,
        min_cell["cell_x"].alias("area_x"),
        min_cell["cell_y"].alias("area_y"),
        F.count("*").over(area_window).alias("area_cells"),
        F.sum("trip_count").over(area_window).alias("area_trips"),
    )
