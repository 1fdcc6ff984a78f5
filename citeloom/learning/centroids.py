"""Store and search any number of centroids in blocks of bounded size.

The driver and each task hold at most one or two blocks in memory. Vectors are compared with one
block at a time within their partitions, keeping a running list of nearest cells, so no shuffle is
needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citeloom.functions.arrow import apply_to_slices, to_lists, to_matrix
from citeloom.functions.centres import CoarseQuantizer, closest
from citeloom.sources import storage
from citeloom.sources.model_store import load_model, save_model
from citeloom.sources.scratch import materialize, new_scratch_location

# At 128 dimensions a block holds 262,144 centroids, which is sqrt(N) for 69 billion vectors.
MAX_BLOCK_BYTES = 256 << 20

NearestCentroidFinder = Callable[..., tuple[np.ndarray, np.ndarray]]
"""Returns the indices and distances of each point's nearest centroids within a block."""

_NEAREST_CELLS_SCHEMA = "struct<cells: array<int>, distances: array<double>>"


def block_sizes(n_centroids: int, dimension: int) -> Iterator[int]:
    """Return the sizes of the blocks needed to hold ``n_centroids`` centroids."""
    capacity = MAX_BLOCK_BYTES // (8 * dimension)
    return (
        min(capacity, n_centroids - start) for start in range(0, n_centroids, capacity)
    )


def save_block(
    spark: SparkSession, location: str, block: np.ndarray, first_cell: int = 0
) -> None:
    """Save a block of centroids as a table with ``cell`` and ``centroid`` columns."""
    cells = first_cell + np.arange(len(block), dtype=np.int32)
    save_model(spark, location, pa.table({"cell": cells, "centroid": to_lists(block)}))


def load_block(spark: SparkSession, location: str) -> np.ndarray:
    """Load a block written by ``save_block``."""
    return to_matrix(load_model(spark, location).sort_by("cell")["centroid"])


def _block_location(location: str, block_index: int) -> str:
    return f"{location}/{storage.format_sequence_name('block', block_index)}"


def _make_nearest_cells_updater(
    finder: NearestCentroidFinder, first_cell: int, n: int
) -> Callable[..., pa.Array]:
    def find_cells(
        previous: pa.StructArray, vectors: pa.Array, *extra_arrays: pa.Array
    ) -> pa.Array:
        cells, distances = finder(to_matrix(vectors), *extra_arrays)
        cells = cells + first_cell
        if first_cell:
            cells = np.hstack([to_matrix(previous.field("cells"), None), cells])
            distances = np.hstack([to_matrix(previous.field("distances")), distances])
        order = distances.argsort(axis=1, kind="stable")[:, :n]
        top_n = (
            np.take_along_axis(values, order, 1)
            for values in (cells.astype(np.int32), distances)
        )
        return pa.StructArray.from_arrays(
            list(map(to_lists, top_n)), ["cells", "distances"]
        )

    return find_cells


class Centroids:
    """Centroids numbered from 0 across blocks. All blocks but the first spill to scratch space."""

    def __init__(self, spark: SparkSession, blocks: Iterable[np.ndarray]):
        self.spark = spark
        self._location = new_scratch_location(spark, "centroids")
        self._first_cells = [0]
        for block_index, block in enumerate(blocks):
            if block_index == 0:
                self._first_block = block
            else:
                save_block(spark, _block_location(self._location, block_index), block)
            self._first_cells.append(len(self) + len(block))

    @classmethod
    def load(cls, spark: SparkSession, location: str, n_blocks: int) -> Centroids:
        """Load centroids written by ``save``."""
        blocks = (
            load_block(spark, _block_location(location, i)) for i in range(n_blocks)
        )
        return cls(spark, blocks)

    def save(self, location: str) -> None:
        """Save each block as a table with ``cell`` and ``centroid`` columns."""
        for block_index, (first_cell, block) in enumerate(self.blocks()):
            save_block(
                self.spark, _block_location(location, block_index), block, first_cell
            )

    def __len__(self) -> int:
        return self._first_cells[-1]

    @property
    def n_blocks(self) -> int:
        """The number of blocks."""
        return len(self._first_cells) - 1

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(first_cell, block)`` pairs, loading one block at a time."""
        yield 0, self._first_block
        for block_index in range(1, self.n_blocks):
            block = load_block(self.spark, _block_location(self._location, block_index))
            yield self._first_cells[block_index], block

    def rank(
        self,
        rows: DataFrame,
        n: int,
        make_finder: Callable[[int, np.ndarray], NearestCentroidFinder],
        *extra_cols: Column,
    ) -> DataFrame:
        """Add each ``embedding``'s ``n`` nearest ``cells`` and their ``distances``, nearest first.

        ``make_finder`` is called with each block's first cell id and centroids. The finder it
        returns is called with the points and the values of ``extra_cols``. Ties across blocks are
        broken in favour of the earlier block.
        """
        ranked = rows.withColumn("_near", lit(None).cast(_NEAREST_CELLS_SCHEMA))
        for first_cell, block in self.blocks():
            updater = _make_nearest_cells_updater(
                make_finder(first_cell, block), first_cell, n
            )
            nearest_cells = apply_to_slices(
                updater, _NEAREST_CELLS_SCHEMA, "_near", "embedding", *extra_cols
            )
            ranked = (materialize(ranked) if first_cell else ranked).withColumn(
                "_near", nearest_cells
            )
        return ranked.select(*rows.columns, "_near.*")

    def assign(self, rows: DataFrame, coarse: bool = False) -> DataFrame:
        """Add each ``embedding``'s nearest ``cell``, using a ``CoarseQuantizer`` if ``coarse``.

        The cell is used as a shuffle key, so it is computed in double precision to stay
        deterministic across task retries.
        """

        def make_finder(_first_cell: int, block: np.ndarray) -> NearestCentroidFinder:
            quantizer = CoarseQuantizer(block) if coarse else None

            def find_nearest(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                cells = (
                    quantizer.closest(points) if quantizer else closest(points, block)
                )
                return cells[:, None], np.square(points - block[cells]).sum(
                    axis=1, keepdims=True
                )

            return find_nearest

        ranked = self.rank(rows, 1, make_finder)
        return ranked.select(*rows.columns, col("cells")[0].alias("cell"))
