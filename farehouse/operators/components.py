"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the node count rather than with the graph diameter, and the
number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import skew_join_condition
from farehouse.storage.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, the minimum connected node.

    The minimum node of each component is omitted from the result.
    """
    endpoints = pairs_df.columns
    oriented_df = pairs_df.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges_df = materialize(oriented_df.where("high != low"))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum of that node and its neighbours."""
    joined_df = _with_min_neighbour(edges_df, of="low")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the minimum among them."""
    low, lowest = F.col("low"), F.col("lowest")
    high = F.when(low == lowest, F.col("high")).otherwise(low)
    joined_df = _with_min_neighbour(edges_df, of="high")
    return joined_df.select(high.alias("high"), lowest.alias("low")).distinct()


def _with_min_neighbour(edges_df: DataFrame, of: str) -> DataFrame:
    # A window would be skewed, because the centre of a large component has an edge to every member.
    min_neighbour_df = edges_df.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return edges_df.join(
        min_neighbour_df, skew_join_condition(F.col(of), F.col("node")), "left"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.bool_or("has_lower").alias("has_lower")
    )
    return nodes_df.where("has_lower AND neighbours > 1").isEmpty()
