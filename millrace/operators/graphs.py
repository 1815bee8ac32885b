"""Iterative graph traversal. Both operators double the search depth on each iteration and materialize the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from millrace.session import materialize, observe_metrics, get_shuffle_partitions

# No acyclic path can be 2**64 rows long, so nodes still unresolved after this many iterations indicate a cycle.
MAX_PASSES = 64


def shortest_path_lengths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target`` in a directed graph."""
    paths_df = edges_df.selectExpr("source", "target", "1 AS hops")
    max_hops = 1
    while True:
        shortest_df = (
            paths_df.where("source != target")
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        # All shortest paths of up to `max_hops` hops are now known. A longer one has a prefix of exactly that length.
        known_df, frontier_df = _materialize_iteration(
            shortest_df, col("hops") == max_hops
        )
        if frontier_df is None:
            return known_df
        # Repartition explicitly: the join outputs far more rows than it reads, so Spark would allocate too few tasks.
        prefix_df = frontier_df.selectExpr("source", "target AS via").repartition(
            get_shuffle_partitions(edges_df.sparkSession), "source"
        )
        suffix_df = known_df.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        paths_df = known_df.unionByName(prefix_df.join(suffix_df, "via").drop("via"))
        max_hops = 2 * max_hops


def find_roots(edges_df: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Find each node's ``root`` and ``depth`` by pointer jumping, given one ``node`` to ``parent`` edge per node.

    A root is a parent with no edge of its own, and has no row in the result.
    """
    unresolved_df = edges_df.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS settled"
    )
    resolved_df = unresolved_df.limit(0)
    for _ in range(max_passes):
        ancestors_df = unresolved_df.unionByName(resolved_df).toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        updated_df = unresolved_df.join(ancestors_df, "root", "left").selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_settled, true) AS settled",
        )
        updated_df, unresolved_df = _materialize_iteration(updated_df, ~col("settled"))
        resolved_df = resolved_df.unionByName(updated_df.where("settled"))
        if unresolved_df is None:
            return resolved_df.drop("settled")
    raise ValueError("The links run in a circle.")


def _materialize_iteration(
    df: DataFrame, is_unfinished: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return the materialized result and the rows that need another iteration, or None for those once converged."""
    df, get_metrics = observe_metrics(df, unfinished=bool_or(is_unfinished))
    materialized_df = materialize(df, "links")
    return materialized_df, (
        materialized_df.where(is_unfinished)
        if get_metrics().get("unfinished")
        else None
    )
