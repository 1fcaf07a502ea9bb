"""Connected components using the alternating large-star/small-star algorithm.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step
collects a node's adjacency list, so it can handle nodes of very high degree.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from stocklens.operators.joins import lookup
from stocklens.sources.workspace import checkpointed


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.where((col("is_high") == 1) & (col("links") > 1)).count() == 0


def contract_to_stars(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = checkpointed
) -> DataFrame:
    """Rewrite edges ``(high, low)`` until each node connects only to its component's minimum node.

    ``high`` must be the larger node of every edge. The minimum nodes have no row of their own.
    ``checkpoint`` materialises each iteration to storage that survives executor loss.
    """
    edges = checkpoint(edges.select("high", "low"))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges
