"""Inverted file (IVF) index (Jegou et al., 2011): each query scans only nearby cells."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    isnotnull,
    isnull,
    percentile_approx,
    when,
)

from citeloom.functions.vectors import fingerprint
from citeloom.indexes.probing import CellStats
from citeloom.learning.centroids import Centroids
from citeloom.learning.clustering import train_approximate_centroids
from citeloom.operators.block_join import BlockLimits
from citeloom.operators.neighbours import DEFAULT_HITS, nearest, search_distinct_queries
from citeloom.operators.relational import cached, first_per_group, top_per_group
from citeloom.sources.scratch import materialize, materialize_and_count
from citeloom.sources.tables import KeyedTable

_ENTRY_SCHEMA = "id bigint, cell int, embedding array<float>"
_MIN_TUNING_QUERIES = 50
_RANKED_CELLS_PER_TASK = 1 << 22


def _entry_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, f"{location}/entries", _ENTRY_SCHEMA, key=["id"])


def _assign_cells(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign vectors to cells and range-partition by cell so that searches can skip files."""
    assigned = centroids.assign(vectors, coarse=True)
    return assigned.repartitionByRange("cell", "id").sortWithinPartitions("cell")


def _limit_duplicate_vectors(entries: DataFrame, cells: list[int], k: int) -> DataFrame:
    """Keep at most ``k`` duplicates of each vector in ``cells``.

    Ties are broken by lowest id, so this does not affect search results.
    """
    if not cells:
        return entries
    in_cells = col("cell").isin(cells)
    hashed = entries.filter(in_cells).withColumn("copy", fingerprint("embedding"))
    capped = top_per_group(hashed, ["cell", "copy"], ["id"], k).drop("copy", "rank")
    return entries.filter(~in_cells).unionByName(capped)


def _with_region_limits(limits: BlockLimits, cell_stats: CellStats) -> BlockLimits:
    """Return ``limits`` with ``cells_per_region`` sized for entries stored in cell order."""
    cells_per_region = limits.candidate_rows // max(cell_stats.mean_size, 1)
    return replace(limits, cells_per_region=max(int(cells_per_region), 1))


class CellIndex:
    """A fully built IVF index of (``id``, ``embedding``) rows, stored at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = _entry_table(spark, location)
        metadata = self.table.state().facts
        if "dimension" not in metadata:
            raise FileNotFoundError(f"there is no finished index at {location}")
        self.dimension = metadata["dimension"]
        self.centroids = Centroids.load(
            spark, f"{location}/centroids", metadata["n_blocks"]
        )
        self._cell_maps: dict[int, CellStats] = {}

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        location: str,
        dimension: int,
        centroids: Centroids | None = None,
        source_version: int = 0,
    ) -> CellIndex:
        """Index valid vectors, or open the index at ``location`` unchanged if already built.

        If ``centroids`` is omitted, about sqrt(N) centroids are trained for N vectors.
        """
        spark = vectors.sparkSession
        table = _entry_table(spark, location)
        if "dimension" not in table.state().facts:
            with cached(vectors.select("id", "embedding")) as points:
                centroids = (
                    train_approximate_centroids(points, dimension)
                    if centroids is None
                    else centroids
                )
                centroids.save(f"{location}/centroids")
                table.append(
                    _assign_cells(points, centroids),
                    dimension=dimension,
                    n_blocks=centroids.n_blocks,
                    source_version=source_version,
                )
        return cls(spark, location)

    @classmethod
    def mirror(cls, source: KeyedTable, location: str, dimension: int) -> CellIndex:
        """Index the vectors in ``source``, or incrementally apply changes since the last call."""
        version = source.state().version
        vectors = source.read().filter(isnotnull("embedding"))
        index = cls.build(vectors, location, dimension, source_version=version)
        if (synced_version := index.table.state().facts["source_version"]) < version:
            latest_changes = first_per_group(
                source.log(after=synced_version), ["id"], [desc("batch_no")]
            )
            embedding = when(~col("deleted"), col("embedding")).alias("embedding")
            index.update(
                materialize(latest_changes.select("id", embedding)),
                source_version=version,
            )
        return index

    def entries(self) -> DataFrame:
        """Return the ``id``, ``cell`` and ``embedding`` of each indexed vector."""
        return self.table.read().drop("batch_no")

    def update(self, changes: DataFrame, **metadata: int) -> int:
        """Upsert each ``id`` with its valid ``embedding``, or delete it if the embedding is null.

        Centroids are not retrained, so the result matches a fresh build with the same centroids.
        """
        is_delete = isnull("embedding")
        upserts = _assign_cells(
            changes.filter(~is_delete).select("id", "embedding"), self.centroids
        )
        rows = upserts.unionByName(
            changes.filter(is_delete).select("id"), allowMissingColumns=True
        )
        return self.table.merge(rows.withColumn("deleted", is_delete), **metadata)

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_HITS,
        n_probe: int | None = None,
        limits: BlockLimits = BlockLimits(),
    ) -> DataFrame:
        """Find the approximate top ``k`` hits for each distinct query with a valid ``embedding``.

        Distances are exact. A higher ``n_probe`` improves recall at a higher cost, and probing
        every cell makes the search exact. By default the probe count is chosen per query.
        """
        cell_stats = self._cell_map()
        entries = _limit_duplicate_vectors(
            self.entries(), cell_stats.crowded_cells(), k
        )
        limits = _with_region_limits(limits, cell_stats)
        return search_distinct_queries(
            queries.select("qid", "embedding"),
            lambda df: nearest(
                cell_stats.with_probes(df, k, n_probe), entries, k, limits=limits
            ),
        )

    def tuned_probes(
        self,
        queries: DataFrame,
        k: int = DEFAULT_HITS,
        recall: float = 0.95,
        n_samples: int = 500,
    ) -> int | None:
        """Return the smallest ``n_probe`` that reaches the target ``recall`` on ``queries``.

        Recall is measured against an exact search of up to ``n_samples`` distinct queries. The
        result is persisted so that later batches use the same value. Returns None if nothing is
        persisted and there are too few queries to measure recall.
        """
        metadata_key = f"probes for {recall} of {k}"
        if metadata_key in self.table.state().facts:
            return self.table.state().facts[metadata_key]
        distinct_queries = queries.select(
            fingerprint("embedding").alias("qid"), "embedding"
        ).distinct()
        sample, sample_size = materialize_and_count(
            distinct_queries.orderBy("qid").limit(n_samples)
        )
        if sample_size < _MIN_TUNING_QUERIES:
            return None

        n_cells = len(self.centroids)
        repartitioned = sample.repartition(
            sample_size * n_cells // _RANKED_CELLS_PER_TASK + 1, "qid"
        )
        ranked = self._cell_map().with_probes(repartitioned, k, n_cells)
        exact_hits = nearest(
            sample, self.entries().withColumnRenamed("cell", "home"), k
        )
        required_probes = percentile_approx(
            array_position("cells", col("home")), recall
        )
        (n_probe,) = exact_hits.join(ranked, "qid").agg(required_probes).first()
        if n_probe is not None:
            self.table.append(self.entries().limit(0), **{metadata_key: n_probe})
        return n_probe

    def _cell_map(self) -> CellStats:
        """Return the cell statistics, cached until the index version changes."""
        version = self.table.state().version
        if version not in self._cell_maps:
            self._cell_maps = {version: CellStats.of(self.entries(), self.centroids)}
        return self._cell_maps[version]


def find_cross_group_neighbours(
    vectors: DataFrame,
    group_col: str,
    dimension: int,
    k: int = DEFAULT_HITS,
    n_probe: int | None = None,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Find each vector's approximate ``k`` nearest neighbours with a different non-null group.

    Returns ``id``, ``rank``, ``related_id`` and ``distance``. Ties are broken by lowest id, so at
    most ``k`` duplicates of a vector per group, and ``2 * k`` overall, can appear in the results.
    """
    hashed = vectors.withColumn("copy", fingerprint("embedding"))
    capped_per_group = top_per_group(hashed, ["copy", group_col], ["id"], k)
    with cached(
        top_per_group(capped_per_group, ["copy"], ["id"], 2 * k).drop("copy", "rank")
    ) as candidates:
        centroids = train_approximate_centroids(candidates, dimension)
        entries = materialize(_assign_cells(candidates, centroids))
    queries = vectors.select(col("id").alias("qid"), group_col, "embedding")
    cell_stats = CellStats.of(entries, centroids, group_col)
    limits = _with_region_limits(limits, cell_stats)

    def search(distinct_queries: DataFrame) -> DataFrame:
        queries_with_probes = cell_stats.with_probes(distinct_queries, k, n_probe)
        return nearest(
            queries_with_probes, entries, k, differing_in=group_col, limits=limits
        )

    hits = search_distinct_queries(queries, search)
    return hits.selectExpr("qid AS id", "rank", "id AS related_id", "distance")
