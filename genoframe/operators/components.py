"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of iterations is logarithmic in path length, the number of edges never grows, and a
node's adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.operators.groups import join_group_aggregate
from genoframe.sources.folders import checkpointed


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `pairs` must hold distinct (lower, higher) edges and is read more than once. Root nodes are
    omitted from the result.
    """
    edges = pairs.toDF("low", "high")
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.selectExpr("low AS other", "explode(array(low, high)) AS node")
    min_neighbours = neighbours.groupBy(F.col("node").alias("low")).agg(
        F.min("other").alias("lowest")
    )
    return join_group_aggregate(edges, min_neighbours, ["low"]).selectExpr(
        "lowest AS low", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        join_group_aggregate(edges, min_neighbours, ["high"])
        .selectExpr("lowest", "if(low = lowest, high, low)")
        .toDF("low", "high")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, low, false, high, true) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("has_lower") & (F.count("*") > 1)).alias("is_open")
    )
    return nodes.filter("is_open").isEmpty()
