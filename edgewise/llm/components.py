"""Distributed connected components, computed without collecting edges to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.runtime import materialize


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a minimal equivalent set that links each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, given (node, target) edges with ``target < node``.

    Each iteration links a node's other targets to its smallest one and applies pointer jumping, so the number of
    iterations is logarithmic in the longest path. The edge count never grows. Edges are grouped by their larger
    endpoint, which is never a component's root, and are checkpointed after each iteration.
    """
    edges = materialize(edges.select("node", "target").distinct())
    while True:
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        relinked = edges.join(parents, "node").selectExpr(
            "if(target = parent, node, target) AS node",
            "parent AS target",
            "target != parent AS moved",
        )
        target_parents = parents.selectExpr("node AS target", "parent AS onward")
        compressed = relinked.join(target_parents, "target", "left").selectExpr(
            "node",
            "coalesce(onward, target) AS target",
            "moved OR onward IS NOT NULL AS moved",
        )
        edges = materialize(
            compressed.groupBy("node", "target").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").count() == 0:
            return edges.selectExpr("node", "target AS root")
