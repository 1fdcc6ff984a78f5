"""K-means clustering for vector index cells and product quantization codebooks.

Unlike MLlib's KMeans, this implementation loses no centroids to heavily duplicated vectors, trains
all codebooks in the same pass, supports more centroids than fit in one task, and can use the
fraction of reassigned vectors as its stopping criterion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, lit, pmod, xxhash64

from citeloom.functions.arrow import apply_to_batches, to_matrix
from citeloom.functions.centres import CoarseQuantizer, closest
from citeloom.learning.centroids import Centroids, block_sizes
from citeloom.learning.sums import sum_over_rows
from citeloom.operators.relational import cached
from citeloom.sources.scratch import materialize, scratch_scope

_HASH_RANGE = 1 << 48


def cell_count(n_vectors: int) -> int:
    """Return the default number of cells: ``ceil(sqrt(n_vectors))``, and at least 1."""
    return math.isqrt(max(n_vectors - 1, 0)) + 1


def sampling_fraction(k: int, n_rows: int) -> float:
    """Return a fraction of the hash range that contains the ``k`` lowest of ``n_rows`` hashes.

    Pre-filtering by this fraction stops ``orderBy().limit()`` from collecting ``k`` rows from every
    task. The probability that the range contains too few rows is below one in ten trillion.
    """
    return (2 * k + 64) / max(n_rows, 1)


def _sample_initial_centroids(
    vectors: DataFrame, dimension: int, k: int | None
) -> Iterator[np.ndarray]:
    """Sample up to ``k`` distinct vectors by hash, so that duplicates are sampled at most once.

    ``k`` defaults to ``cell_count``. Empty input yields a single centroid at the origin.
    """
    hashed = vectors.select(
        pmod(xxhash64("embedding"), _HASH_RANGE).alias("lot"), "embedding"
    )
    n_vectors, n_distinct = hashed.agg(
        count("*"), approx_count_distinct("lot", 0.1)
    ).first()
    if n_vectors == 0:
        yield np.zeros((1, dimension))
    min_hash = 0
    for size in block_sizes(min(k or cell_count(n_vectors), n_vectors), dimension):
        max_hash = min_hash + sampling_fraction(size, n_distinct) * _HASH_RANGE
        sampled = hashed.filter(col("lot").between(min_hash, max_hash)).dropDuplicates(
            ["lot"]
        )
        if len(seeds := sampled.orderBy("lot").limit(size).toArrow()):
            yield to_matrix(seeds["embedding"])
            min_hash = seeds["lot"][-1].as_py() + 1


def _accumulate_cell_totals(
    totals: np.ndarray, cells: np.ndarray, points: np.ndarray, reassigned: np.ndarray
) -> None:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    rows = np.column_stack([points, np.ones(len(points)), reassigned])
    totals[unique_cells] += np.add.reduceat(rows[order], starts)


def _means(totals: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return cell means and (total, reassigned) point counts. Empty cells keep their centroid."""
    sums = totals[..., :-2]
    counts = totals[..., -2:-1]
    point_counts = totals[..., -2:].reshape(-1, 2).sum(axis=0)
    return np.where(counts > 0, sums / np.maximum(counts, 1), centres), point_counts


def _lloyd_step_single_pass(
    vectors: DataFrame,
    centres: np.ndarray,
    earlier: np.ndarray | None = None,
    coarse: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign vectors to centroids and return ``_means``, counting reassignments since ``earlier``.

    ``centres`` has shape (n_subvectors, k, width): each vector is split into subvectors, which are
    clustered independently. Distances are computed in the dtype of ``centres``.
    """
    n_subvectors, k, width = centres.shape
    quantizers = [
        CoarseQuantizer(c).closest if coarse else partial(closest, centres=c)
        for c in centres
    ]

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        embeddings = to_matrix(batch["embedding"], centres.dtype)
        for subspace, points in enumerate(np.hsplit(embeddings, n_subvectors)):
            cells = quantizers[subspace](points)
            prev_cells = -1 if earlier is None else closest(points, earlier[subspace])
            _accumulate_cell_totals(
                totals[subspace], cells, points, cells != prev_cells
            )

    return _means(
        sum_over_rows(
            vectors.select("embedding"), (n_subvectors, k, width + 2), accumulate
        ),
        centres,
    )


def _lloyd_step_blockwise(
    assigned: DataFrame, centroids: Centroids
) -> tuple[Centroids, np.ndarray]:
    block_counts = []

    def update_block(first_cell: int, block: np.ndarray) -> np.ndarray:
        def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            cells = batch["cell"].to_numpy()
            prev_cells = batch["before"].to_numpy()
            points = to_matrix(batch["embedding"])
            _accumulate_cell_totals(
                totals, cells - first_cell, points, cells != prev_cells
            )

        block_df = assigned.filter(
            col("cell").between(first_cell, first_cell + len(block) - 1)
        )
        means, counts = _means(
            sum_over_rows(block_df, (len(block), block.shape[1] + 2), accumulate), block
        )
        block_counts.append(counts)
        return means

    means = Centroids(
        centroids.spark,
        (update_block(*indexed_block) for indexed_block in centroids.blocks()),
    )
    return means, np.sum(block_counts, axis=0)


def lloyd_step(
    vectors: DataFrame,
    centroids: Centroids,
    earlier: Centroids | None = None,
    coarse: bool = False,
) -> tuple[Centroids, float]:
    """Run one Lloyd iteration, updating each centroid to the mean of its assigned vectors.

    Also returns the fraction of vectors whose cell differs from that under the ``earlier``
    centroids. ``coarse`` trades accuracy for speed. A single centroid block needs only one pass.
    """
    if centroids.n_blocks == 1:
        centres = next(centroids.blocks())[1].astype(
            np.float32 if coarse else np.float64
        )
        prev_centres = None if earlier is None else next(earlier.blocks())[1][None]
        blocks, (n_vectors, n_reassigned) = _lloyd_step_single_pass(
            vectors, centres[None], prev_centres, coarse
        )
        return Centroids(centroids.spark, blocks), n_reassigned / max(n_vectors, 1)
    with scratch_scope():
        points = vectors.select("embedding")
        assigned = (
            points.withColumn("cell", lit(-1))
            if earlier is None
            else earlier.assign(points)
        )
        assigned = centroids.assign(
            assigned.withColumnRenamed("cell", "before"), coarse
        )
        means, (n_vectors, n_reassigned) = _lloyd_step_blockwise(
            materialize(assigned), centroids
        )
    return means, n_reassigned / n_vectors


def _sort_spatially(points: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively bisecting along their principal axis."""
    if len(points) <= 2:
        return points
    centred = points - points.mean(axis=0)
    projections = centred @ centred[0]
    for _ in range(3):
        projections = centred @ (centred.T @ np.sign(projections))
    halves = np.array_split(points[np.argsort(projections)], 2)
    return np.concatenate([_sort_spatially(half) for half in halves])


def train_codebooks(
    vectors: DataFrame, dimension: int, n_subvectors: int, k: int, passes: int
) -> np.ndarray:
    """Train a codebook of up to ``k`` centroids per subvector. Store or cache ``vectors`` first."""
    centres = np.stack(
        np.hsplit(
            np.vstack(list(_sample_initial_centroids(vectors, dimension, k))),
            n_subvectors,
        )
    )
    for _ in range(passes):
        centres, _ = _lloyd_step_single_pass(vectors, centres.astype(np.float32))
    return centres


def train_approximate_centroids(
    vectors: DataFrame, dimension: int, n_cells: int | None = None, passes: int = 2
) -> Centroids:
    """Train spatially sorted centroids that are accurate enough for multi-probe search.

    ``n_cells`` defaults to ``cell_count``. Store or cache ``vectors`` first.
    """
    centroids = Centroids(
        vectors.sparkSession, _sample_initial_centroids(vectors, dimension, n_cells)
    )
    for _ in range(passes):
        centroids, _ = lloyd_step(vectors, centroids, coarse=True)
    return Centroids(
        centroids.spark, (_sort_spatially(block) for _, block in centroids.blocks())
    )


def _distance_to_mean(first_cell: int, means: np.ndarray) -> Column:
    def compute_squared_distances(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        residuals = to_matrix(vectors) - means[cells.to_numpy() - first_cell]
        return pa.array(np.square(residuals).sum(axis=1))

    return apply_to_batches(compute_squared_distances, "double", "embedding", "cell")


@dataclass(frozen=True)
class Clustering:
    """A k-means result: ``centres`` determine cell assignment and ``means`` are the cell means."""

    centres: Centroids
    means: Centroids

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Replace ``embedding`` with its ``cell`` and its squared ``distance`` to the cell mean."""
        assigned = materialize(self.centres.assign(vectors))
        block_dfs = []
        for first_cell, block in self.means.blocks():
            block_df = assigned.filter(
                col("cell").between(first_cell, first_cell + len(block) - 1)
            )
            block_df = block_df.withColumn(
                "distance", _distance_to_mean(first_cell, block)
            )
            block_dfs.append(materialize(block_df.drop("embedding")))
        return reduce(DataFrame.union, block_dfs)


def cluster_until_converged(
    vectors: DataFrame,
    dimension: int,
    n_cells: int | None = None,
    tolerance: float = 0.03,
    max_passes: int = 100,
) -> Clustering:
    """Run k-means until the fraction of vectors closer to another mean is at most ``tolerance``.

    Raises ``ArithmeticError`` if it does not converge within ``max_passes``.
    """
    with cached(vectors.select("embedding")) as points:
        centres = train_approximate_centroids(points, dimension, n_cells, passes=3)
        means, _ = lloyd_step(points, centres)
        for _ in range(max_passes):
            next_means, reassigned_fraction = lloyd_step(points, means, earlier=centres)
            if reassigned_fraction <= tolerance:
                return Clustering(centres, means)
            centres, means = means, next_means
    raise ArithmeticError(f"the cells have not settled after {max_passes} passes")
