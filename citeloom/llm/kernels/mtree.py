"""A bulk-loaded M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

The inner product is not a metric, so stored vectors get an extra coordinate that equalises their
norms (Bachrach et al., 2014), and queries are padded with a zero. Euclidean distance then decreases
as the inner product increases.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 32

# Bounds are widened by this fraction of the vector norms, so rounding errors never prune a match.
_PRUNING_TOLERANCE = 1e-6
# If the product of two norms is below this, every partial sum of the inner product is exact in
# float64.
_MAX_EXACT_DOUBLE = 2.0**52


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - point))


def order_by_locality(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices so aligned blocks hold nearby points, by bisecting between distant pivots."""
    if len(indices) <= PAGE_ENTRIES:
        return indices
    subset = points[indices]
    first_pivot_dists = _distances(
        subset, subset[_distances(subset, subset[0]).argmax()]
    )
    second_pivot_dists = _distances(subset, subset[first_pivot_dists.argmax()])
    ordered = indices[np.argsort(first_pivot_dists - second_pivot_dists, kind="stable")]
    halves = np.split(ordered, [1 << ((len(indices) - 1).bit_length() - 1)])
    return np.concatenate([order_by_locality(points, half) for half in halves])


class SearchResult(NamedTuple):
    """Ranked objects per query (padded with -1), their scores and the total products computed."""

    objects: np.ndarray
    scores: np.ndarray
    n_computed: int


def _select_top_k(
    objects: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the top ``k`` scores per row. Ties go to the lower object id, and -1 sorts last."""
    top = np.lexsort((objects, -scores, objects < 0))[:, :k]
    return np.take_along_axis(objects, top, axis=1), np.take_along_axis(
        scores, top, axis=1
    )


class MTree(NamedTuple):
    """Indexed vectors and tree pages, stored as one matrix row per page. The root is the last page.

    Each entry holds an object id (-1 if unused) and that object's distance to the page's routing
    object. A routing entry also holds a child page and the covering radius of its subtree.
    """

    vectors: np.ndarray
    objects: np.ndarray
    children: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> MTree:
        """Bulk-load the tree bottom-up, promoting the object nearest each subtree's centroid."""
        sq_norms = _squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        order = order_by_locality(points, np.arange(len(points)))
        pages, subtree_size = [], PAGE_ENTRIES
        entries = [(object_id, -1, 0.0) for object_id in order]
        while len(entries) > 1 or not pages:
            promoted = []
            for page_index, start in enumerate(range(0, len(entries), PAGE_ENTRIES)):
                subtree = order[page_index * subtree_size :][:subtree_size]
                centre = subtree[
                    _distances(points[subtree], points[subtree].mean(axis=0)).argmin()
                ]
                radius = _distances(points[subtree], points[centre]).max()
                promoted.append((centre, len(pages), radius))
                objects, children, radii = map(
                    list, zip(*entries[start : start + PAGE_ENTRIES])
                )
                page = np.full((4, PAGE_ENTRIES), -1.0)
                centre_dists = _distances(points[objects], points[centre])
                page[:, : len(objects)] = objects, children, radii, centre_dists
                pages.append(page)
            entries = promoted
            subtree_size = subtree_size * PAGE_ENTRIES
        objects, children, radii, parent_distances = np.stack(pages, axis=1)
        return cls(
            vectors, objects.astype(int), children.astype(int), radii, parent_distances
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray,
        min_scores: np.ndarray | float = -np.inf,
    ) -> SearchResult:
        """Return the top ``k`` objects by inner product for each query.

        Each query skips its object in ``excluded_ids``. Ties go to the lower object id.

        Pages are visited best-first, once for all queries they could match, so each page needs only
        one matrix product. Query-entry pairs are first pruned with the triangle inequality on the
        stored parent distances, and queries and entries with no remaining pair are skipped.

        ``min_scores`` holds the score each query has already reached elsewhere. Results below it
        may be omitted.
        """
        query_sq_norms = _squared_norms(queries)
        max_sq_norm = _squared_norms(self.vectors).max()
        tolerance = _PRUNING_TOLERANCE * (
            np.sqrt(query_sq_norms) + np.sqrt(max_sq_norm)
        )
        if np.sqrt(query_sq_norms.max(initial=0) * max_sq_norm) < _MAX_EXACT_DOUBLE:
            queries = queries.astype(np.float64)

        def to_distance(query_ids: np.ndarray, products: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(query_sq_norms[query_ids] + max_sq_norm - 2.0 * products, 0)
            )

        top_objects = np.full((len(queries), k), -1)
        scores = np.zeros(top_objects.shape, self.vectors.dtype)
        min_scores = np.full(len(queries), min_scores, np.float64)
        query_ids, n_computed = np.arange(len(queries)), 0
        search_radii = to_distance(query_ids, min_scores) + tolerance
        # Heap items: (lower bound, page, covering radius, query ids, distances to routing object).
        queue = [
            (
                0.0,
                len(self.objects) - 1,
                np.inf,
                query_ids,
                np.full(len(queries), np.nan),
            )
        ]
        while queue:
            _, page, radius, query_ids, routing_dists = heapq.heappop(queue)
            in_range = ~(routing_dists - radius > search_radii[query_ids])
            query_ids, routing_dists = query_ids[in_range], routing_dists[in_range]
            lower_bounds = (
                np.abs(routing_dists[:, None] - self.parent_distances[page])
                - self.radii[page]
            )
            is_candidate = (self.objects[page] >= 0) & ~(
                lower_bounds > search_radii[query_ids, None]
            )
            query_ids, entry_mask = query_ids[
                is_candidate.any(axis=1)
            ], is_candidate.any(axis=0)
            if len(query_ids) == 0:
                continue

            objects = self.objects[page, entry_mask]
            children = self.children[page, entry_mask]
            products = (
                queries[query_ids] @ self.vectors[objects].astype(queries.dtype).T
            )
            n_computed += products.size

            if children[0] >= 0:
                radii = self.radii[page, entry_mask]
                child_dists = to_distance(query_ids, products.T)
                for child, radius, routing_dists in zip(children, radii, child_dists):
                    in_range = routing_dists - radius <= search_radii[query_ids]
                    if in_range.any():
                        payload = (
                            child,
                            radius,
                            query_ids[in_range],
                            routing_dists[in_range],
                        )
                        heapq.heappush(
                            queue, (routing_dists[in_range].min() - radius, *payload)
                        )
                continue

            is_match = (products >= min_scores[query_ids, None]) & (
                objects != excluded_ids[query_ids, None]
            )
            has_match = is_match.any(axis=1)
            rows = query_ids[has_match]
            top_objects[rows], scores[rows] = _select_top_k(
                np.hstack(
                    [top_objects[rows], np.where(is_match[has_match], objects, -1)]
                ),
                np.hstack([scores[rows], products[has_match].astype(scores.dtype)]),
                k,
            )
            full_rows = rows[top_objects[rows, -1] >= 0]
            min_scores[full_rows] = scores[full_rows, -1]
            search_radii[full_rows] = (
                to_distance(full_rows, min_scores[full_rows]) + tolerance[full_rows]
            )
        return SearchResult(top_objects, scores, n_computed)
