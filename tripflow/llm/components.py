"""Connected components: a distributed version, and an in-memory one for a few thousand nodes within a task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tripflow.sources.tables import stage

# Takes a node and an array of candidates, and returns a boolean mask of the candidates adjacent to that node.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable ID) for every node except the component roots.

    ``pairs`` has two ID columns and may contain self-loops and duplicates. Edges are directed from the larger ID
    to the smaller. Each iteration applies pointer jumping to a node's edge to its minimum neighbor and reattaches
    its other edges to that neighbor. The edge count never grows, and paths shrink geometrically until only stars
    remain. High-degree nodes are handled by partial aggregation and skew joins that Spark can split. Each
    iteration is staged as a table in the shared directory.
    """
    endpoints = pairs.toDF("a", "b").filter(col("a") != col("b"))
    directed_edges = endpoints.select(
        greatest("a", "b").alias("id"), least("a", "b").alias("component")
    )
    edges = stage(directed_edges.distinct(), "edges")
    while True:
        # Stage the aggregate because Spark only splits a skewed join when both inputs are plain shuffles.
        min_neighbors = stage(
            edges.groupBy("id").agg(F.min("component").alias("own")), "lowest-edges"
        )
        joined = edges.join(min_neighbors, "id").join(
            min_neighbors.toDF("component", "onward"), "component", "left"
        )
        src = when(col("component") == col("own"), col("id")).otherwise(col("own"))
        dst = coalesce("onward", "component")
        updated_edges = joined.filter(src != dst).select(
            greatest(src, dst).alias("id"),
            least(src, dst).alias("component"),
            ((src != col("id")) | col("onward").isNotNull()).alias("moved"),
        )
        edges = stage(updated_edges, "edges")
        if edges.filter("moved").count() == 0:
            return edges.select("id", "component").distinct()


def local_components(num_nodes: int, is_linked: LinkPredicate) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the smallest node index in its component.

    Each node is compared only with unvisited nodes, so a cluster of similar nodes costs about one
    comparison per node rather than one per pair.
    """
    roots = np.arange(num_nodes)
    unvisited = roots.copy()
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            node = frontier.pop()
            is_neighbor = is_linked(node, unvisited)
            roots[unvisited[is_neighbor]] = roots[node]
            frontier.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
    return roots
