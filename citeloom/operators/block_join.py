"""Block nested-loop join of queries and candidates that never materializes the cross product.

A ``match`` function receives a bounded block of each side as Arrow tables and returns only the
matching pairs. If the queries fit in one block, they are broadcast and the candidates are not
shuffled. Otherwise the join runs in tiles: both sides are hash-partitioned into blocks by their
unique key, so skewed values cannot make a tile larger.

If the candidates have a ``cell`` column and the queries a ``cells`` array, a query is sent only to
the tiles that contain its cells. Candidates already sorted by cell still avoid the shuffle: the
queries are written in the same order, and each task reads the queries that probe its cells.

This replicates a query once per region (range of cells) it probes, and a larger index has more
regions. When replication would cost more than writing the candidates, a top-k search swaps the
sides: each task holds one block of queries, reads the cells they probe, and keeps the top k pairs.
Each side is then written once, so shuffle and write volume grow at most linearly with the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from citeloom.functions.arrow import map_batches
from citeloom.operators.relational import lookup_by_index, get_shuffle_partitions
from citeloom.session import ship_package, unless_set
from citeloom.sources import task_files
from citeloom.sources.scratch import materialize, observe_metrics

MatchFunction = Callable[[pa.Table, pa.Table], pa.Table]

_MAX_LISTED_CELLS = 10_000
_MAX_BLOCKS_PER_REGION = 4
_MAX_ROWS_PER_READ = 4096
# Relative cost: a query replica is shuffled, sorted and written, while a candidate is only written.
_WRITES_PER_VISIT = 3
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}


@dataclass(frozen=True)
class BlockLimits:
    """Maximum size of a block, in rows for each side and in bytes.

    For candidates stored sorted by cell, ``cells_per_region`` is the number of cells per block.
    """

    query_rows: int = 65_536
    candidate_rows: int = 32_768
    n_bytes: int = 32 << 20
    cells_per_region: int | None = None


@dataclass(frozen=True)
class TopK:
    """Limit each query to its first ``k`` pairs, sorted ascending by the ``order`` columns."""

    k: int
    order: Sequence[str]

    def among(self, tables: Sequence[pa.Table]) -> pa.Table:
        """Return the top ``k`` pairs per query across ``tables``. ``qid`` must be numeric."""
        sort_keys = [(name, "ascending") for name in ("qid", *self.order)]
        pairs = pa.concat_tables(tables).combine_chunks().sort_by(sort_keys)
        qids = pairs["qid"].to_numpy()
        return pairs.filter(np.arange(len(qids)) - np.searchsorted(qids, qids) < self.k)


def block_join(
    queries: DataFrame,
    candidates: DataFrame,
    match: MatchFunction,
    schema: StructType,
    candidate_key: Sequence[str],
    limits: BlockLimits = BlockLimits(),
    top_k: TopK | None = None,
) -> DataFrame:
    """Apply ``match`` so that each query is compared with each candidate in its cells exactly once.

    ``queries`` must have a unique ``qid`` and is evaluated once. If the queries exceed one block,
    the candidates are scanned twice, so they should be materialized. Pairs outside ``top_k`` may
    be omitted.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def match_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if len(query_block) == 0 or len(candidate_block) == 0:
            return arrow_schema.empty_table()
        return (
            match(query_block, candidate_block)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    queries, metrics = observe_metrics(
        queries,
        n_blocks=_block_count_sql(queries, limits.query_rows, limits.n_bytes),
        n_visits=(
            f"sum(size({_regions_sql(limits)}))"
            if limits.cells_per_region
            else "count(*)"
        ),
    )
    queries = materialize(queries)
    if metrics.get["n_blocks"] <= 1:
        return _match_broadcast_queries(
            queries.toArrow(), candidates, match_blocks, schema
        )

    def match_tiles(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        ship_package(query_df.sparkSession)
        query_tiles, candidate_tiles = _group_by_tile(
            query_df, candidate_df, candidate_key, limits
        )
        return query_tiles.cogroup(candidate_tiles).applyInArrow(match_blocks, schema)

    if limits.cells_per_region is None or not task_files.is_filesystem_available(
        queries.inputFiles()[0]
    ):
        return match_tiles(queries, candidates)

    if (
        top_k is not None
        and _WRITES_PER_VISIT * metrics.get["n_visits"] > candidates.count()
    ):
        query_blocks = _partition_queries(queries, metrics.get["n_blocks"])
        return _match_by_query_partition(
            query_blocks, candidates, match, top_k, schema, limits
        )

    staged_queries, hot_regions = _stage_queries_by_region(queries, limits)
    region = expr(f"cell DIV {limits.cells_per_region}")
    unskewed_candidates = candidates.withColumn("region", region).where(
        ~col("region").isin(hot_regions)
    )
    pairs = _match_by_candidate_partition(
        staged_queries, unskewed_candidates, match_blocks, schema, limits
    )
    return (
        pairs.union(match_tiles(queries, candidates.where(region.isin(hot_regions))))
        if hot_regions
        else pairs
    )


def _block_count_sql(df: DataFrame, max_rows: int, max_bytes: int) -> str:
    """Build a SQL aggregate that estimates the block count for scalar, string and array columns."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for field in df.schema:
        is_array = isinstance(field.dataType, ArrayType)
        if isinstance(
            field.dataType.elementType if is_array else field.dataType, StringType
        ):
            size_exprs.append(f"octet_length(concat_ws('', `{field.name}`))")
        if is_array:
            size_exprs.append(f"4 * zeroifnull(array_size(`{field.name}`))")
    return (
        f"greatest(count(*) / {max_rows}, sum({' + '.join(size_exprs)}) / {max_bytes})"
    )


def _match_broadcast_queries(
    queries: pa.Table, candidates: DataFrame, match: MatchFunction, schema: StructType
) -> DataFrame:
    if "cells" in queries.column_names:
        probed_cells = pc.unique(pc.list_flatten(queries["cells"])).to_pylist()
        if 0 < len(probed_cells) <= _MAX_LISTED_CELLS:
            candidates = candidates.where(
                f"cell IN ({', '.join(map(str, probed_cells))})"
            )
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from match(
                broadcast_queries.value, pa.Table.from_batches([batch])
            ).to_batches()

    return map_batches(candidates, match_batches, schema)


def _regions_sql(limits: BlockLimits) -> str:
    """Build a SQL expression for the distinct regions that contain a query's ``cells``."""
    return f"array_distinct(transform(cells, c -> c DIV {limits.cells_per_region}))"


def _stage_queries_by_region(
    queries: DataFrame, limits: BlockLimits
) -> tuple[DataFrame, list[int]]:
    """Materialize one row per query and probed ``region``, sorted by region.

    Also return the hot regions, which have too many queries for the few tasks that hold their
    candidates.
    """
    regions = expr(_regions_sql(limits))
    staged_queries = queries.withColumn("region", explode(regions)).repartitionByRange(
        "region", "qid"
    )
    with unless_set(queries.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        staged_queries = materialize(staged_queries.sortWithinPartitions("region"))
    blocks_per_region = _count_blocks_by(
        staged_queries, "region", limits.query_rows, limits.n_bytes
    )
    return (
        staged_queries,
        np.flatnonzero(blocks_per_region > _MAX_BLOCKS_PER_REGION).tolist(),
    )


def _make_range_reader(
    sorted_df: DataFrame, key_col: str, max_rows: int
) -> Callable[[Sequence[int]], Iterator[pa.Table]]:
    """Return a function that tasks call to read rows by key from a table stored in key order.

    The reader takes sorted cell or region ids and prunes files using their min/max key ranges.
    """
    file_ranges = (
        sorted_df.groupBy("_metadata.file_path")
        .agg(F.min(key_col), F.max(key_col))
        .toArrow()
    )
    uris, min_keys, max_keys = (column.to_numpy() for column in file_ranges.columns)

    def read(keys: Sequence[int]) -> Iterator[pa.Table]:
        for uri in uris[task_files.ranges_contain_any(keys, min_keys, max_keys)]:
            yield from task_files.read_matching_rows(
                uri, key_col, keys, min(max_rows, _MAX_ROWS_PER_READ)
            )

    return read


def _match_by_candidate_partition(
    staged_queries: DataFrame,
    candidates: DataFrame,
    match: MatchFunction,
    schema: StructType,
    limits: BlockLimits,
) -> DataFrame:
    """Match each candidate partition against the ``staged_queries`` that probe its regions."""
    read_queries = _make_range_reader(staged_queries, "region", limits.query_rows)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region in pc.unique(batch["region"]).to_pylist():
                candidate_block = pa.table(batch).filter(
                    pc.equal(batch["region"], region)
                )
                for query_block in read_queries([region]):
                    yield from match(query_block, candidate_block).to_batches()

    return map_batches(candidates, match_batches, schema)


def _partition_queries(queries: DataFrame, n_blocks: float) -> DataFrame:
    """Range-partition the queries by first probed cell, with equally many partitions per core."""
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_blocks / n_cores)
    return queries.repartitionByRange(n_tasks, get("cells", 0), "qid")


def _match_by_query_partition(
    query_blocks: DataFrame,
    candidates: DataFrame,
    match: MatchFunction,
    top_k: TopK,
    schema: StructType,
    limits: BlockLimits,
) -> DataFrame:
    """Match each query partition against the candidates in its cells and keep the ``top_k``."""
    with unless_set(candidates.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        read_candidates = _make_range_reader(
            materialize(candidates), "cell", limits.candidate_rows
        )
    arrow_schema = to_arrow_schema(schema)

    def replace_qids(table: pa.Table, qids: pa.Array | pa.ChunkedArray) -> pa.Table:
        return table.set_column(table.column_names.index("qid"), "qid", qids)

    def match_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        query_block = pa.Table.from_batches(
            chain([first_batch], batches)
        ).combine_chunks()
        indexed_queries = replace_qids(
            query_block, pa.array(np.arange(len(query_block)))
        )
        matches = []
        for candidate_block in read_candidates(
            np.sort(pc.unique(pc.list_flatten(query_block["cells"])))
        ):
            matches.append(match(indexed_queries, candidate_block))
            if sum(map(len, matches)) > 2 * top_k.k * len(query_block):
                matches = [top_k.among(matches)]
        if matches:
            pairs = top_k.among(matches)
            pairs = replace_qids(pairs, query_block["qid"].take(pairs["qid"]))
            yield from pairs.select(arrow_schema.names).cast(arrow_schema).to_batches()

    return map_batches(query_blocks, match_block, schema)


def _count_blocks_by(
    df: DataFrame, key_col: str, max_rows: int, max_bytes: int
) -> np.ndarray:
    """Collect the block count per cell or region. N vectors have only about sqrt(N) cells."""
    block_count = expr(_block_count_sql(df, max_rows, max_bytes))
    keys, block_counts = df.groupBy(key_col).agg(block_count).toArrow().columns
    return np.bincount(keys.to_numpy(), block_counts.to_numpy(), minlength=1)


def _group_by_tile(
    queries: DataFrame,
    candidates: DataFrame,
    candidate_key: Sequence[str],
    limits: BlockLimits,
) -> tuple[GroupedData, GroupedData]:
    """Group both sides by ``tile``, which pairs a query block with a candidate block of a region.

    A region is a range of cell ids whose candidates fill about half a block, so a query is
    shuffled once for several small cells. Each region is a grid of tiles with one row per query
    block and one column per candidate block, so a hot region simply gets a larger grid.
    """
    if "cells" not in queries.columns:
        queries = queries.withColumn("cells", array(lit(0)))
        candidates = candidates.withColumn("cell", lit(0))

    blocks_per_cell = _count_blocks_by(
        candidates, "cell", limits.candidate_rows, limits.n_bytes
    )
    region_by_cell = (2 * (blocks_per_cell.cumsum() - blocks_per_cell)).astype(int)
    regions = array_distinct(
        transform(
            "cells", lambda cell: lookup_by_index(region_by_cell, cell).cast("int")
        )
    )
    queries = queries.withColumn("region", explode(regions)).dropna(subset="region")
    candidates = candidates.withColumn(
        "region", lookup_by_index(region_by_cell, "cell").cast("int")
    )

    heights = np.ceil(
        _count_blocks_by(queries, "region", limits.query_rows, limits.n_bytes)
    ).astype(int)
    widths = np.ceil(np.bincount(region_by_cell, blocks_per_cell)).astype(int)[
        : len(heights)
    ]
    end_offsets = np.cumsum(heights * widths)
    height = lookup_by_index(heights, "region")
    width = lookup_by_index(widths, "region")
    first_tile = lookup_by_index(end_offsets - heights * widths, "region")
    n_tasks = int(np.clip(end_offsets[-1], 1, 8 * get_shuffle_partitions(queries)))

    def explode_block_ids(n_blocks: Column) -> Column:
        return explode(when(n_blocks > 0, sequence(lit(0), n_blocks - 1)))

    def partition_by_tile(
        df: DataFrame, grid_row: Column, grid_column: Column
    ) -> GroupedData:
        tile = (first_tile + col("_row") * width + col("_column")).cast("int")
        tiled_df = df.withColumns(
            {"_row": grid_row, "_column": grid_column}
        ).withColumn("tile", tile)
        tiled_df = tiled_df.drop("region", "_row", "_column")
        return tiled_df.repartitionById(n_tasks, "tile").groupBy("tile")

    return (
        partition_by_tile(
            queries, pmod(xxhash64("qid"), height), explode_block_ids(width)
        ),
        partition_by_tile(
            candidates, explode_block_ids(height), pmod(xxhash64(*candidate_key), width)
        ),
    )
