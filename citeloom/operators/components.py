"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from citeloom.operators.relational import lookup_join
from citeloom.sources.scratch import materialize


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place on the node pairs, labeling each node with its set's minimum node."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def _star_step(edges: DataFrame) -> DataFrame:
    """Run one small-star and one large-star step, preserving ``parent < node`` on every edge."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    small_star = lookup_join(edges, min_parents, "node").selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    min_grandparents = small_star.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    large_star = lookup_join(small_star, min_grandparents, "parent", "left")
    return large_star.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("n_links"), F.min("is_parent").alias("is_root")
    )
    return node_stats.filter("n_links > 1 AND is_root = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Contract edges with ``parent < node`` until each parent is its component's minimum node.

    Star contraction (Kiveris et al., 2014) converges in few iterations even on long chains. It uses
    only partial aggregates and splittable joins, so a giant component is spread across all tasks.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_star_step(edges))
    return edges
