"""Connected components, computed in memory within a task or distributed over an edge DataFrame of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from millrace.llm.runtime import store


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    Each iteration makes every node's smallest neighbor its parent, redirects its other edges to that parent, and
    applies pointer jumping, so paths shrink geometrically (Liu and Tarjan, 2019). Each iteration is materialized in the
    shared directory. A large component is never collected into one task: it only appears as a skewed join key, which
    adaptive query execution (AQE) can split.
    """
    edges = store(
        edges.where("node != root").select("node", "root").distinct(), "links"
    )
    while True:
        # Selecting the key as an expression forces a separate shuffle for each join, so AQE can split skewed keys.
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("parent"), F.min("node").alias("child"))
            .drop("node")
        )
        node_parent = col("own.parent")
        root_parent = coalesce("theirs.parent", "root")
        joined = edges.join(parents.alias("own"), col("node") == col("own.child")).join(
            parents.alias("theirs"), col("root") == col("theirs.child"), "left"
        )
        source = when(node_parent == col("root"), col("node")).otherwise(node_parent)
        updated_edges = joined.select(
            greatest(source, root_parent).alias("node"),
            least(source, root_parent).alias("root"),
            ((node_parent != col("root")) | (root_parent != col("root"))).alias(
                "moved"
            ),
        )
        result = store(
            updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            "links",
        )
        edges = result.where("node != root").drop("moved")
        if result.where("moved").isEmpty():
            return edges
