"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from isotherm.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of node ids. Root nodes have no row of their own in the output.
    """
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a neighbour with a smaller id.

    The rebalance hint makes a join reshuffle this side, so it can split the skewed partition of a
    high-degree node.
    """
    return edges.groupBy("node").agg(F.min("root").alias("lowest")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
