"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, when

from cartlake.operators.sequences import with_group_total
from cartlake.session import checkpointed


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``a``-``b`` edges to its ``root``, its component's smallest node.

    Root nodes, including isolated nodes, are omitted from the result.
    """
    directed_edges = checkpointed(
        edges.where(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpointed(_small_star(_large_star(directed_edges)))
    return directed_edges.select(col("high").alias("node"), col("low").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_total(
            _symmetrize_edges(edges), "node", "neighbour", F.min, col("neighbour")
        )
        .where(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), least("node", "total").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("low") == col("total"), col("high")).otherwise(col("low"))
    return (
        with_group_total(edges, "high", "low", F.min, col("low"))
        .select(child_node.alias("high"), col("total").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            expr("bool_or(neighbour < node)").alias("is_child"),
        )
        .where(col("is_child") & (col("degree") > 1))
        .isEmpty()
    )
