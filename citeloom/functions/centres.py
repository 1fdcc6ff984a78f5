"""Nearest-centroid search for a batch of points against one block of centroids, within a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

from citeloom.functions.arrow import iter_slices

_SLICE_VALUES = 1 << 18
_MIN_PROBED_GROUPS = 6


def _iter_partial_distances(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice's squared distances to all centroids, minus each point's squared norm."""
    scaled_centres = -2 * centres.T
    squared_norms = np.einsum("ij,ij->i", centres, centres)
    for rows in iter_slices(len(points), max(64, _SLICE_VALUES // len(centres))):
        partial_distances = points[rows] @ scaled_centres
        yield rows, np.add(partial_distances, squared_norms, out=partial_distances)


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    indices = np.empty(len(points), np.int32)
    for rows, partial_distances in _iter_partial_distances(points, centres):
        indices[rows] = partial_distances.argmin(axis=1)
    return indices


def ranked_centres(
    points: np.ndarray,
    centres: np.ndarray,
    n: int,
    get_exclusion_mask: Callable[[slice], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``n`` nearest centroids.

    Results are sorted nearest first. ``get_exclusion_mask`` takes a slice of the points and
    returns a mask of the centroids to treat as infinitely distant.
    """
    n = min(n, len(centres))
    indices = np.empty((len(points), n), np.int32)
    distances = np.empty((len(points), n))
    for rows, partial_distances in _iter_partial_distances(points, centres):
        if get_exclusion_mask is not None:
            partial_distances[get_exclusion_mask(rows)] = np.inf
        indices[rows] = np.argpartition(partial_distances, n - 1, axis=1)[:, :n]
        distances[rows] = np.take_along_axis(partial_distances, indices[rows], axis=1)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    order = distances.argsort(axis=1, kind="stable")
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )


class CoarseQuantizer:
    """Clusters k centroids around about sqrt(k) pivots, so each point probes only a few groups.

    The fraction probed decreases as k grows. The search is approximate: it almost always finds the
    nearest centroid, and otherwise a close one. A point's result is independent of its batch.
    """

    def __init__(self, centres: np.ndarray):
        self._centres = centres
        self._pivots = centres[:: math.isqrt(len(centres))]
        for _ in range(3):
            assignments = closest(centres, self._pivots)
            self._groups = [
                np.flatnonzero(assignments == pivot) for pivot in np.unique(assignments)
            ]
            self._pivots = np.array(
                [centres[group].mean(axis=0) for group in self._groups]
            )
        self._n_visited = max(_MIN_PROBED_GROUPS, 2 * math.isqrt(len(self._groups)))

    def closest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid within its probed groups."""
        probed_groups, _ = ranked_centres(points, self._pivots, self._n_visited)
        probe_mask = np.zeros((len(self._groups), len(points)), bool)
        probe_mask[probed_groups, np.arange(len(points))[:, None]] = True
        indices = np.zeros(len(points), np.int32)
        best_distances = np.full(len(points), np.inf)
        for group, point_ids in zip(self._groups, map(np.flatnonzero, probe_mask)):
            for rows, partial_distances in _iter_partial_distances(
                points[point_ids], self._centres[group]
            ):
                slice_ids = point_ids[rows]
                min_distances = partial_distances.min(axis=1)
                is_closer = min_distances < best_distances[slice_ids]
                indices[slice_ids[is_closer]] = group[
                    partial_distances[is_closer].argmin(axis=1)
                ]
                best_distances[slice_ids[is_closer]] = min_distances[is_closer]
        return indices
