"""Vector column validation and the distance metric shared by all searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, concat_ws, expr, lit, transform, xxhash64

from citeloom.functions.arrow import apply_to_batches, to_matrix

DISTANCE_DECIMALS = 6


def diagnose_vector(dimension: int, vector_col: str = "embedding") -> Column:
    """Return the first validation error for a vector, or null if it is valid for search."""
    # Check finiteness in two passes without a lambda: NaN sorts above infinity, and array_contains
    # returns null rather than false when there is no match and an element is null.
    is_finite = f"array_max({vector_col}) < float('inf') AND NOT array_contains({vector_col}, float('-inf'))"
    return expr(f"""
        CASE WHEN {vector_col} IS NULL THEN 'null_vector'
            WHEN size({vector_col}) <> {dimension} THEN 'wrong_dimension'
            WHEN ({is_finite}) IS NOT TRUE THEN 'not_finite'
            WHEN {vector_col} = array_repeat(float(0), {dimension}) THEN 'zero_vector'
        END
    """)


def filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Keep rows whose ``embedding`` is a non-zero vector of ``dimension`` finite values."""
    return df.filter(diagnose_vector(dimension).isNull())


def vector_check(vector_col: str = "embedding") -> Column:
    """Return a checksum for comparing stored vectors: the sum of ``abs(x) * (index + 1)``."""
    weighted = transform(vector_col, lambda x, i: F.abs(x).cast("double") * (i + 1))
    return aggregate(weighted, lit(0.0), lambda acc, x: acc + x)


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash to use as a join key in place of wide values such as vectors."""
    return concat_ws(":", xxhash64(*columns), xxhash64(lit(1), *columns))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def round_distances(distances: np.ndarray) -> np.ndarray:
    """Round distances to ``DISTANCE_DECIMALS`` in place, using half-up rounding to match SQL."""
    distances *= 10**DISTANCE_DECIMALS
    distances += 0.5
    return np.divide(
        np.floor(distances, out=distances), 10**DISTANCE_DECIMALS, out=distances
    )


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices.

    Distances are rounded so that identical vectors tie exactly, wherever they are computed.
    """
    distances = (-2.0 * left) @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return round_distances(distances)


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the ``distance_matrix`` metric between two vector columns; null if either is null."""

    def squared_distance(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        not_null = np.asarray(left_batch.is_valid()) & np.asarray(
            right_batch.is_valid()
        )
        diffs = to_matrix(left_batch.filter(not_null)) - to_matrix(
            right_batch.filter(not_null)
        )
        distances = np.zeros(len(not_null))
        distances[not_null] = round_distances(np.einsum("ij,ij->i", diffs, diffs))
        return pa.array(distances, mask=~not_null)

    return apply_to_batches(squared_distance, "double", left, right)
