"""K-means clustering of pickup points into demand centres, with distances in miles."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbside.execution import cached, run_concurrently
from curbside.functions.geo import MILES_PER_LATITUDE, MILES_PER_LONGITUDE
from curbside.functions.trips import pickup_block
from curbside.models.features import build_assembler
from curbside.models.splits import SEED
from curbside.schema import PICKUP_POINT
from curbside.sources.scratch import scratch_block, stage
from curbside.sources.tables import inline_table

# Maximum distance between a converged centre and the mean of its assigned pickups.
CONVERGENCE_TOLERANCE_MILES = 0.05

# The service area has only about 230,000 blocks, so a small partition count is faster.
_BLOCK_PARTITIONS = 4

# K-means converges to a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4

_MAX_ITERATIONS = 200
_CLUSTER_SCHEMA = (
    "cluster_id int, centre_longitude double, centre_latitude double, "
    "trip_count bigint, squared_miles double, total_trips bigint"
)

Centre = tuple[float, float]


def cluster_pickups(
    clean_trips: DataFrame, count: int = 12, seed: int = SEED
) -> DataFrame:
    """Return ``count`` demand centres (or one per distinct point, if fewer) with per-cluster totals.

    K-means iterates over the weighted centroids of the pickup blocks, whose number does not
    grow with trip volume. The result is then validated and refined against the exact points,
    which normally takes one pass.
    """
    with scratch_block(), cached(clean_trips.select(*PICKUP_POINT)) as points:
        clusters = _refine_centres(points, _cluster_blocks(points, count, seed), count)
    total_trips = sum(cluster.trips for cluster in clusters.values())
    rows = [
        (
            cluster_id,
            *centre,
            clusters[centre].trips,
            clusters[centre].squared_miles,
            total_trips,
        )
        for cluster_id, centre in enumerate(sorted(clusters), start=1)
    ]
    return inline_table(clean_trips.sparkSession, rows, _CLUSTER_SCHEMA)


def _cluster_blocks(points: DataFrame, count: int, seed: int) -> list[Centre]:
    blocks = stage(
        points.groupBy(*pickup_block()).agg(
            (F.avg("pickup_longitude") * MILES_PER_LONGITUDE).alias("x"),
            (F.avg("pickup_latitude") * MILES_PER_LATITUDE).alias("y"),
            F.count("*").alias("trips"),
        )
    )
    block_count, mean_trips = blocks.agg(F.count("*"), F.avg("trips")).first()
    if block_count <= count or count == 1:
        centres = blocks.select("x", "y").take(count)
    else:
        centres = _fit_best_kmeans(blocks, mean_trips, count, seed)
    return [
        (float(x) / MILES_PER_LONGITUDE, float(y) / MILES_PER_LATITUDE)
        for x, y in centres
    ]


def _fit_best_kmeans(
    blocks: DataFrame, mean_trips: float, count: int, seed: int
) -> list[np.ndarray]:
    # MLlib ignores weights when sampling initial centres, which favours the many low-volume blocks.
    # Splitting high-volume blocks into multiple rows offsets this bias and at most doubles the row count.
    split_blocks = _split_weighted_rows(
        blocks.withColumnRenamed("trips", "weight"), mean_trips
    )
    # Seeded sampling is reproducible only with a deterministic row order.
    sorted_blocks = split_blocks.repartition(
        _BLOCK_PARTITIONS, "cell_x"
    ).sortWithinPartitions("cell_x", "cell_y")
    params = {
        "k": count,
        "weightCol": "weight",
        "tol": CONVERGENCE_TOLERANCE_MILES / 2,
        "maxIter": _MAX_ITERATIONS,
    }
    with cached(build_assembler(["x", "y"]).transform(sorted_blocks)) as features:
        seeds = range(seed, seed + _NUM_INITIALIZATIONS)
        models = run_concurrently(
            blocks.sparkSession,
            lambda init_seed: KMeans(seed=init_seed, **params).fit(features),
            seeds,
        )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _refine_centres(
    points: DataFrame, centres: list[Centre], count: int
) -> dict[Centre, Row]:
    """Run Lloyd iterations until convergence, reseeding empty clusters."""
    if not centres:
        return {}
    for _ in range(_MAX_ITERATIONS):
        centres = sorted(centres)
        assignments = _assign_nearest_centre(points, centres)
        cluster_stats = assignments.groupBy("centre").agg(
            F.count("*").alias("trips"),
            F.sum("squared_miles").alias("squared_miles"),
            F.struct(*map(F.avg, PICKUP_POINT)).alias("mean"),
            F.expr(
                " OR ".join(f"min({axis}) < max({axis})" for axis in PICKUP_POINT)
            ).alias("divisible"),
        )
        clusters = {centres[row.centre]: row for row in cluster_stats.collect()}
        centres = [tuple(cluster.mean) for cluster in clusters.values()]
        splittable_ids = [
            cluster.centre for cluster in clusters.values() if cluster.divisible
        ]
        if len(clusters) < count and splittable_ids:
            farthest_points = assignments.filter(
                F.col("centre").isin(splittable_ids)
            ).orderBy(F.desc("squared_miles"), *PICKUP_POINT)
            centres.append(tuple(farthest_points.select(*PICKUP_POINT).first()))
        elif all(
            _distance_miles(centre, cluster.mean) < CONVERGENCE_TOLERANCE_MILES
            for centre, cluster in clusters.items()
        ):
            return clusters
    raise RuntimeError(
        f"The demand centres did not settle within {_MAX_ITERATIONS} passes"
    )


def _assign_nearest_centre(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the index of the nearest ``centre`` and the ``squared_miles`` to it. Ties go to the lowest index."""
    distances_sql = ", ".join(
        f"pow((pickup_longitude - {longitude!r}D) * {MILES_PER_LONGITUDE}D, 2)"
        f" + pow((pickup_latitude - {latitude!r}D) * {MILES_PER_LATITUDE}D, 2)"
        for longitude, latitude in centres
    )
    return points.selectExpr("*", f"array({distances_sql}) AS distances").selectExpr(
        *PICKUP_POINT,
        "array_min(distances) AS squared_miles",
        "array_position(distances, array_min(distances)) - 1 AS centre",
    )


def _distance_miles(a: Centre, b: Centre) -> float:
    return math.hypot(
        (a[0] - b[0]) * MILES_PER_LONGITUDE, (a[1] - b[1]) * MILES_PER_LATITUDE
    )


def _split_weighted_rows(df: DataFrame, max_weight: float) -> DataFrame:
    """Split each row into the fewest equally weighted rows whose ``weight`` is at most ``max_weight``."""
    with_split_counts = df.withColumn("_pieces", F.ceil(F.col("weight") / max_weight))
    exploded = with_split_counts.withColumn(
        "_piece", F.expr("explode(sequence(1, _pieces))")
    )
    return exploded.withColumn("weight", F.expr("weight / _pieces")).drop(
        "_pieces", "_piece"
    )
