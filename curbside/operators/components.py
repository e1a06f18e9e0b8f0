"""Connected components by randomised contraction.

The algorithm is from Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Every iteration shrinks each component by a constant factor, so the number of
iterations is logarithmic in its size, even for a long chain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.sources.scratch import scratch_block, stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the representative node of each node's connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``node`` and ``neighbour`` and is
    treated as undirected. Two nodes get the same component if and only if they are connected.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    )
    labelled = nodes.withColumn("component", F.col("node"))
    with scratch_block() as stage_result:
        remaining_edges, mappings = (
            stage(symmetric_edges.filter("node != neighbour")),
            [],
        )
        while not remaining_edges.isEmpty():
            mappings.append(_leaders(remaining_edges, seed=len(mappings)))
            contracted = _relabel(
                _relabel(remaining_edges, "node", mappings[-1]),
                "neighbour",
                mappings[-1],
            )
            remaining_edges = stage(contracted.filter("node != neighbour").distinct())
        if not mappings:
            return labelled
        # Compose the mappings in reverse, starting with the smallest, so that ``nodes`` is joined only once.
        final_mapping = stage_result(
            reduce(
                lambda acc, x: _compose_component_mappings(x, acc), reversed(mappings)
            )
        )
    return _relabel(labelled, "component", final_mapping)


def _compose_component_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two node-to-representative mappings, applying ``earlier`` and then ``later``."""
    return _relabel(earlier.toDF("node", "component"), "component", later).toDF(
        "_member", "_leader"
    )


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative: the node with the lowest hash among itself and its neighbours."""

    def priority(column):
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("id")
        )

    representative = F.least(priority("node"), F.min(priority("neighbour")))
    return (
        edges.groupBy("node")
        .agg(representative["id"].alias("_leader"))
        .withColumnRenamed("node", "_member")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping, F.col(column) == F.col("_member"), "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop(
        "_member", "_leader"
    )
