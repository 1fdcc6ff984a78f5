"""Measure the recall and scan cost of an inverted file (IVF) index against exact search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    inline,
    lit,
    md5,
    posexplode,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from citeloom.functions.arrow import iter_slices, to_matrix
from citeloom.functions.pairs import CandidatePairs, select_top_k_candidates
from citeloom.functions.vectors import distance_matrix
from citeloom.learning.centroids import Centroids, block_sizes
from citeloom.learning.clustering import cell_count, sampling_fraction
from citeloom.operators.neighbours import DEFAULT_HITS, nearest
from citeloom.operators.relational import lookup_join
from citeloom.sources.scratch import materialize

_SLICE_ROWS = 128


def _with_nearest_cells(df: DataFrame, centres: Centroids, n: int) -> DataFrame:
    """Add the ``cells`` of the ``n`` nearest centroids, ordered by distance and then by index."""

    def find_nearest(
        points: np.ndarray, block: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for row_slice in iter_slices(len(points), _SLICE_ROWS):
            distances = distance_matrix(points[row_slice], block)
            i, j = select_top_k_candidates(distances, n)
            parts.append((row_slice.start + i, j, distances[i, j]))
        _, cells, distances = CandidatePairs.join(parts).best(n)
        return cells.reshape(len(points), -1), distances.reshape(len(points), -1)

    return centres.rank(df, n, lambda _, block: partial(find_nearest, block=block))


def _sample_centroid_blocks(
    vectors: DataFrame, n_vectors: int, dimension: int
) -> Iterator[np.ndarray]:
    """Yield the ``cell_count`` vectors whose ids have the lowest MD5, in blocks ordered by id."""
    if n_vectors == 0:
        yield np.zeros((1, dimension))
        return
    n_cells = cell_count(n_vectors)
    digest = md5(col("id").cast("string"))
    hash_fraction = conv(substring(digest, 1, 12), 16, 10).cast("double") / 16**12
    candidates = materialize(
        vectors.filter(hash_fraction < sampling_fraction(n_cells, n_vectors))
    )
    digests = candidates.select(digest.alias("digest")).orderBy("digest").limit(n_cells)
    sampled = remaining = candidates.filter(
        digest <= digests.agg(F.max("digest")).first()[0]
    )
    for size in block_sizes(n_cells, dimension):
        block = remaining.orderBy("id").limit(size).toArrow()
        yield to_matrix(block["embedding"])
        remaining = sampled.filter(col("id") > block["id"][-1].as_py())


def compute_recall_curve(
    queries: DataFrame,
    vectors: DataFrame,
    dimension: int,
    probe_counts: Sequence[int],
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Compute ``recall`` at ``k`` and the ``scanned_share`` of vectors for each ``n_probe``.

    The centroids are untrained: they are the vectors whose ids have the lowest MD5. The curve is
    therefore deterministic and tends to overestimate the number of probes needed.
    """
    n_vectors = vectors.count()
    n_queries = queries.count()
    centres = Centroids(
        vectors.sparkSession, _sample_centroid_blocks(vectors, n_vectors, dimension)
    )
    assignments = _with_nearest_cells(vectors, centres, 1).selectExpr(
        "id", "cells[0] AS cell"
    )
    assignments = materialize(assignments)
    cell_sizes = assignments.groupBy("cell").agg(count("*").alias("size"))
    true_hits = nearest(queries, vectors, k).join(assignments, "id")
    hit_counts = true_hits.groupBy("qid", "cell").agg(count("*").alias("n_found"))

    queries_with_cells = _with_nearest_cells(queries, centres, max(probe_counts))
    probed_cells = queries_with_cells.select(
        "qid", posexplode("cells").alias("place", "cell")
    )
    probes = lookup_join(probed_cells, cell_sizes, "cell")
    probes = probes.join(hit_counts, ["qid", "cell"], "left")

    def probed_fraction(count_col: str, n_probe: int, total: int) -> Column:
        probed_sum = F.sum(when(col("place") < n_probe, col(count_col)))
        return try_divide(zeroifnull(probed_sum), lit(float(total)))

    curve_points = (
        struct(
            lit(n_probe).alias("n_probe"),
            probed_fraction("n_found", n_probe, n_queries * min(k, n_vectors)).alias(
                "recall"
            ),
            probed_fraction("size", n_probe, n_queries * n_vectors).alias(
                "scanned_share"
            ),
        )
        for n_probe in probe_counts
    )
    return probes.agg(array(*curve_points).alias("curve")).select(inline("curve"))
