"""Select the IVF cells to probe for each query.

A query near the centre of a cluster has a few clearly nearest cells. A query between clusters, or
in a dense region, has many nearly equidistant cells and needs to probe them all. By default, a
query therefore probes the cells within ``PROBE_DISTANCE_RATIO`` times the distance to its nearest
cell (Chen et al., 2021).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from citeloom.functions.centres import ranked_centres
from citeloom.learning.centroids import Centroids, NearestCentroidFinder

MIN_PROBES = 8
PROBE_DISTANCE_RATIO = 1.5

_OVERSIZED_CELL_FACTOR = 8


def max_probes(n_cells: int) -> int:
    """Return the default probe limit per query, which grows sublinearly with the cell count."""
    return max(MIN_PROBES, math.ceil(4 * math.sqrt(n_cells)))


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics for an IVF index, which has about sqrt(N) cells for N vectors.

    ``sizes`` holds each cell's vector count. If a ``group`` column is set, ``is_owned`` flags the
    cells that contain a single group, and ``owners`` holds the hash of that group's value.
    """

    centroids: Centroids
    sizes: np.ndarray
    group: str | None
    owners: np.ndarray
    is_owned: np.ndarray

    @classmethod
    def of(
        cls, entries: DataFrame, centroids: Centroids, group_col: str | None = None
    ) -> CellStats:
        """Aggregate index entries into a size, group hash and single-group flag per cell."""
        group_hash = xxhash64(group_col) if group_col else lit(0)
        is_single_group = (F.min(group_hash) == F.max(group_hash)) & lit(
            group_col is not None
        )
        summary = entries.groupBy("cell").agg(
            count("*"), F.min(group_hash), is_single_group
        )
        cells, *aggregates = (column.to_numpy() for column in summary.toArrow().columns)
        sizes, owners, is_owned = stats = np.zeros((3, len(centroids)), np.int64)
        stats[:, cells] = aggregates
        return cls(centroids, sizes, group_col, owners, is_owned > 0)

    @property
    def mean_size(self) -> float:
        """The mean size of the non-empty cells."""
        return self.sizes.sum() / max(np.count_nonzero(self.sizes), 1)

    def crowded_cells(self) -> list[int]:
        """Return skewed cells far above the mean size, typically caused by duplicate vectors."""
        return np.flatnonzero(
            self.sizes > _OVERSIZED_CELL_FACTOR * self.mean_size
        ).tolist()

    def with_probes(
        self, queries: DataFrame, k: int, n_probe: int | None = None
    ) -> DataFrame:
        """Add the ``cells`` to probe for each ``embedding``: ``n_probe``, or an adaptive number.

        Cells are selected independently for each query. Empty cells and cells containing only the
        query's own group are skipped. At least ``k`` of the remaining cells are selected, so a
        query returns as many hits as it would in an exact search.
        """
        if n_probe is not None and n_probe < 1:
            raise ValueError("n_probe must be at least 1")
        min_cells = max(k, n_probe or MIN_PROBES)
        max_cells = max(k, n_probe or max_probes(len(self.sizes)))

        def make_finder(first_cell: int, block: np.ndarray) -> NearestCentroidFinder:
            cells = slice(first_cell, first_cell + len(block))
            is_empty = self.sizes[cells] == 0
            is_owned = self.is_owned[cells]
            owners = self.owners[cells]

            def find_nearest(
                points: np.ndarray, groups: pa.Array
            ) -> tuple[np.ndarray, np.ndarray]:
                query_groups = groups.to_numpy()[:, None]
                return ranked_centres(
                    points,
                    block,
                    max_cells,
                    lambda rows: is_empty | is_owned & (query_groups[rows] == owners),
                )

            return find_nearest

        group_hash = xxhash64(self.group) if self.group else lit(0)
        ranked = self.centroids.rank(queries, max_cells, make_finder, group_hash)
        probe_condition = f"place < {min_cells} OR distances[place] <= {PROBE_DISTANCE_RATIO} * distances[0]"
        probed_cells = expr(f"filter(cells, (cell, place) -> {probe_condition})")
        return ranked.select(*queries.columns, probed_cells.alias("cells"))
