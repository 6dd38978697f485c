"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and paths shrink geometrically instead of by one edge per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return lookup(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger = _with_lowest_neighbour(_symmetrise_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger.select("other", F.least("node", "lowest")).toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_lowest_neighbour(edges)
        .select(source, "lowest")
        .toDF("node", "other")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    nodes = _symmetrise_edges(edges).groupBy("node")
    not_converged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    return nodes.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edge_list`` has two node columns. The minimum node of each component is omitted from the result.
    """
    oriented = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF("node", "other")
    edges = materialize(oriented.filter(F.col("node") != F.col("other")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def link_by_shared_key(nodes: DataFrame, key: str) -> DataFrame:
    """Link each ``node`` to the minimum node with the same ``key``, avoiding an all-pairs join."""
    keyed = nodes.select("node", key).dropna()
    min_nodes = keyed.groupBy(key).agg(
        F.min("node").alias("other"), F.count("*").alias("sharers")
    )
    return lookup(keyed, min_nodes.filter(F.col("sharers") > 1), [key], "inner").select(
        "node", "other"
    )
