"""Dimensionality reduction with principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.arrow import apply_to_batches, to_lists, to_matrix
from citeloom.learning.sums import sum_over_rows
from citeloom.sources.model_store import load_model, save_model


@dataclass(frozen=True)
class Projection:
    """A PCA model: the ``mean`` and orthonormal ``directions`` (rows, by descending variance)."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dimension: int, n_directions: int) -> Projection:
        """Compute the top principal components of the ``embedding`` column in a single pass."""
        if not 0 < n_directions <= dimension:
            raise ValueError(f"n_directions must be from 1 to {dimension}")

        def accumulate(moments: np.ndarray, batch: pa.RecordBatch) -> None:
            points = np.column_stack(
                [to_matrix(batch["embedding"]), np.ones(len(batch))]
            )
            moments += points.T @ points

        moments = sum_over_rows(
            vectors.select("embedding"), (dimension + 1, dimension + 1), accumulate
        )
        moments /= max(moments[-1, -1], 1)
        mean = moments[-1, :-1]
        _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        return cls(mean, eigenvectors.T[::-1][:n_directions].copy())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Projection:
        """Load a model written by ``save``."""
        rows = to_matrix(load_model(spark, location).sort_by("slot")["vector"])
        return cls(rows[0], rows[1:])

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as one ``vector`` per ``slot``, with the mean in slot -1."""
        slots = np.arange(-1, len(self.directions))
        vectors = to_lists(np.vstack([self.mean, self.directions]))
        save_model(spark, location, pa.table({"slot": slots, "vector": vectors}))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace each valid ``embedding`` with its projection onto the principal components."""

        def project(embeddings: pa.Array) -> pa.Array:
            # Unlike matmul, einsum sums every row in the same order, so identical vectors get
            # exactly the same coordinates.
            centred = to_matrix(embeddings) - self.mean
            return to_lists(np.einsum("ij,kj->ik", centred, self.directions))

        projected = apply_to_batches(project, "array<double>", "embedding")
        return vectors.withColumn("embedding", projected)
