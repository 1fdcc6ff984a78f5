"""Group similar questions by single-linkage clustering of their embeddings."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.types import StructType

from citeloom.functions.centres import ranked_centres
from citeloom.functions.pairs import iter_distance_matrices
from citeloom.functions.vectors import fingerprint, filter_valid_vectors
from citeloom.learning.clustering import train_approximate_centroids
from citeloom.operators.block_join import BlockLimits, block_join
from citeloom.operators.components import connected_components, union_labels
from citeloom.operators.relational import first_per_group, lookup_join
from citeloom.sources.scratch import materialize


def _find_spanning_edges(
    queries: pa.Table, candidates: pa.Table, radius: float
) -> pa.Table:
    """Return an edge from each vector to the minimum qid of its component within the two blocks.

    A dense cluster therefore produces one edge per member instead of one per pair.
    """
    qids = np.concatenate([queries["qid"].to_numpy(), candidates["qid"].to_numpy()])
    nodes, node_indices = np.unique(qids, return_inverse=True)
    query_nodes, candidate_nodes = np.split(node_indices, [len(queries)])
    labels = np.arange(len(nodes))
    for rows, columns, distances in iter_distance_matrices(queries, candidates):
        i, j = np.nonzero(distances <= radius)
        union_labels(labels, query_nodes[rows[i]], candidate_nodes[columns[j]])
    has_parent = labels != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[labels[has_parent]]})


def group_similar(
    questions: DataFrame,
    dimension: int,
    radius: float,
    n_probe: int = 4,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return each distinct ``qid`` with the minimum qid and the size of its group.

    Groups are connected components, with an edge between vectors at most ``radius`` apart.
    Identical vectors are always grouped. Others are compared only within their ``n_probe`` nearest
    cells, so an edge is occasionally missed, but there are no false positives. A question without
    a valid vector forms a singleton group.
    """
    fingerprinted = questions.select(
        "qid", "embedding", fingerprint("embedding").alias("copy")
    )
    unique_vectors = materialize(
        first_per_group(
            filter_valid_vectors(fingerprinted, dimension), ["copy"], ["qid"]
        )
    )
    centroids = train_approximate_centroids(unique_vectors, dimension, passes=1)
    vectors_with_cells = centroids.rank(
        unique_vectors,
        n_probe,
        lambda _, block: partial(ranked_centres, centres=block, n=n_probe),
    )
    vectors_with_cells = materialize(
        vectors_with_cells.select("qid", "embedding", "cells")
    )
    edges = block_join(
        vectors_with_cells,
        vectors_with_cells.select("qid", "embedding", col("cells")[0].alias("cell")),
        lambda queries, candidates: _find_spanning_edges(queries, candidates, radius),
        StructType.fromDDL("node bigint, parent bigint"),
        candidate_key=["qid"],
        limits=limits,
    )
    roots = unique_vectors.select("copy", col("qid").alias("node"))
    roots = roots.join(connected_components(edges), "node", "left")
    roots = roots.select("copy", coalesce("parent", "node").alias("root"))

    valid_questions = (
        filter_valid_vectors(fingerprinted, dimension).select("qid", "copy").distinct()
    )
    question_roots = lookup_join(valid_questions, roots, "copy")
    members = questions.select("qid").distinct().join(question_roots, "qid", "left")
    members = materialize(
        members.select("qid", coalesce("root", "qid").alias("group_qid"))
    )
    group_sizes = members.groupBy("group_qid").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, "group_qid").select(
        "qid", "group_qid", "group_size"
    )
