"""Select the top-k (query, candidate) pairs from two bounded blocks of rows, within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.functions.arrow import iter_slices, to_matrix
from citeloom.functions.vectors import distance_matrix

# Number of queries and candidates per distance matrix, sized to fit in the CPU cache.
_SLAB_QUERIES, _SLAB_CANDIDATES = 256, 2048


class CandidatePairs(NamedTuple):
    """Row indices into a query block and a candidate block, with the distance of each pair."""

    queries: np.ndarray
    candidates: np.ndarray
    distances: np.ndarray

    @classmethod
    def join(
        cls, parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> CandidatePairs:
        """Concatenate any number of pair lists."""
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def best(self, k: int) -> CandidatePairs:
        """Return each query's ``k`` nearest pairs, sorted by distance and then candidate index."""
        order = np.lexsort((self.candidates, self.distances, self.queries))
        sorted_queries = self.queries[order]
        top_k_indices = order[
            np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
        ]
        return CandidatePairs(*(column[top_k_indices] for column in self))


def kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's ``k``-th smallest value.

    The bound is the ``k``-th smallest of the minima of a few column groups, which is much cheaper
    to compute than the exact value.
    """
    n_rows, n_cols = values.shape
    if n_cols < k:
        return np.full(n_rows, np.inf)
    n_groups = min(n_cols, 8 * k)
    grouped = values[:, : n_cols - n_cols % n_groups].reshape(n_rows, -1, n_groups)
    return np.partition(grouped.min(axis=1), k - 1, axis=1)[:, k - 1]


def select_top_k_candidates(
    values: np.ndarray, k: int, bounds: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of a small superset of each row's ``k`` smallest values.

    Only finite values that do not exceed the row's bound are selected.
    """
    bounds = kth_smallest_upper_bound(values, k) if bounds is None else bounds
    mask = values <= np.minimum(bounds, np.finfo(values.dtype).max)[:, None]
    if np.count_nonzero(mask) > 4 * k * len(values):
        # Duplicate candidates can cause many ties at the bound; only the first k can be in the top k.
        for row, bound in enumerate(bounds):
            mask[row, np.flatnonzero(values[row] == bound)[k:]] = False
    return np.divmod(np.flatnonzero(mask), values.shape[1])


def _group_rows_by_cell(cells: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


def _group_queries_by_cell(
    cells: pa.ChunkedArray, candidate_cells: list[int]
) -> dict[int, np.ndarray]:
    """Group query rows by ``candidate_cells``, filtering out the many other cells before sorting."""
    flat_cells = pc.list_flatten(cells)
    positions = pc.indices_nonzero(
        pc.is_in(flat_cells, pa.array(candidate_cells, flat_cells.type))
    )
    end_offsets = (
        pc.list_value_length(cells).fill_null(0).to_numpy().cumsum(dtype=np.uint64)
    )
    rows = np.searchsorted(end_offsets, positions.to_numpy(), side="right")
    return _group_rows_by_cell(flat_cells.take(positions).to_numpy(), rows)


def iter_distance_matrices(
    queries: pa.Table, candidates: pa.Table, decode: Callable | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query rows, candidate rows and their distance matrix, covering all pairs to compare.

    Unencoded vectors are read without copying and cast to float64 one slice at a time.
    """
    query_matrix = to_matrix(queries["embedding"], None)
    stored_vectors = candidates["embedding"]
    candidate_matrix = (
        decode(stored_vectors) if decode else to_matrix(stored_vectors, None)
    )
    groups = [(np.arange(len(query_matrix)), np.arange(len(candidate_matrix)))]
    if "cells" in queries.column_names:
        candidates_by_cell = _group_rows_by_cell(
            candidates["cell"].to_numpy(), np.arange(len(candidate_matrix))
        )
        queries_by_cell = _group_queries_by_cell(
            queries["cells"], list(candidates_by_cell)
        )
        groups = [
            (rows, candidates_by_cell[cell]) for cell, rows in queries_by_cell.items()
        ]
    for query_rows, candidate_rows in groups:
        for columns in iter_slices(len(candidate_rows), _SLAB_CANDIDATES):
            block = candidate_matrix[candidate_rows[columns]].astype(
                np.float64, copy=False
            )
            for rows in iter_slices(len(query_rows), _SLAB_QUERIES):
                distances = distance_matrix(
                    query_matrix[query_rows[rows]].astype(np.float64), block
                )
                yield query_rows[rows], candidate_rows[columns], distances
