"""Exact top-k search by integer inner product, using a forest of M-trees.

The forest is a DataFrame with one row per size-bounded tree. The first tree, the guide tree,
indexes a random sample of the vectors; every other tree indexes a cluster of nearby vectors. Each
query first searches the guide tree, whose k-th best score is a lower bound for its results. That
bound prunes distant trees at their root page. Only the top hits of each block of trees are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, floor, lit, transform, when
from pyspark.sql.types import StructType

from citeloom.functions.arrow import iter_slices
from citeloom.llm.kernels.arrays import enumerate_lists
from citeloom.llm.kernels.mtree import PAGE_ENTRIES, MTree, order_by_locality
from citeloom.llm.selection import lot
from citeloom.llm.tasks import Columns, map_arrow_columns
from citeloom.operators.block_join import BlockLimits, block_join
from citeloom.operators.relational import (
    first_per_group,
    lookup_by_index,
    get_shuffle_partitions,
    top_per_group,
)
from citeloom.sources.scratch import materialize, materialize_and_count

_GUIDE_TREE_ID = 0
_QUERIES_PER_SEARCH = 1024
_VECTORS_PER_MATMUL = 512
_MAX_SQUARED_NORM = 2.0**62
_TREE_SCHEMA = (
    "tree int, ids array<bigint>, vectors array<bigint>, objects array<bigint>, "
    "children array<bigint>, radii array<double>, parent_distances array<double>"
)
_VECTOR_SCHEMA = "vector array<bigint>"
_HIT_SCHEMA = "qid bigint, id bigint, score bigint"


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if that is non-finite or too large."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(vector, quantise_component)


def _filter_searchable_vectors(rows: DataFrame, key: str) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = rows.select(col(key).cast("bigint"), col("vector").cast("array<bigint>"))
    valid_df = typed_df.filter(
        col(key).isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return first_per_group(valid_df, [key], ["vector"])


def _stack_vectors(
    vectors: pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimension`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension or 0)), np.int64)
    matrix[enumerate_lists(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :dimension]


def _build_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    arrays = {
        "ids": rows["id"].to_numpy(),
        **MTree.build(_stack_vectors(rows["vector"]))._asdict(),
    }
    list_columns = {name: pa.array([array.ravel()]) for name, array in arrays.items()}
    return pa.table({"tree": rows["tree"][:1], **list_columns})


def _load_tree(trees: pa.Table, row_idx: int) -> tuple[np.ndarray, MTree]:
    ids, vectors, *pages = (
        trees[name][row_idx].values.to_numpy() for name in ("ids", *MTree._fields)
    )
    pages = (array.reshape(-1, PAGE_ENTRIES) for array in pages)
    return ids, MTree(vectors.reshape(len(ids), -1), *pages)


def _assign_trees(vectors: DataFrame, sample: pa.Table, tree_size: int) -> DataFrame:
    """Order vectors by their nearest pivot in ``sample`` and split that order into trees.

    Order within a pivot's cell is random, so duplicate vectors fill more trees and cause no skew.
    """
    pivots = (
        _stack_vectors(sample["vector"]).astype(np.float32)
        if len(sample)
        else np.zeros((1, 0))
    )
    pivots = pivots[order_by_locality(pivots, np.arange(len(pivots)))]
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots.T)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        half_squared_norms = np.square(pivots_bc.value).sum(axis=0) / 2
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_slices(len(batch), _VECTORS_PER_MATMUL)
            ):
                points = _stack_vectors(rows["vector"], len(pivots_bc.value)).astype(
                    np.float32
                )
                cells = (points @ pivots_bc.value - half_squared_norms).argmax(axis=1)
                yield {"id": rows["id"], "vector": rows["vector"], "cell": cells}

    assigned_df = materialize(
        map_arrow_columns(
            vectors, assign_cells, f"id bigint, {_VECTOR_SCHEMA}, cell int"
        )
    )
    cells, counts = assigned_df.groupBy("cell").count().toArrow().columns
    sizes = np.bincount(cells.to_numpy(), counts.to_numpy(), minlength=1).astype(int)
    position = lookup_by_index(sizes.cumsum() - sizes, "cell") + lot(
        "id"
    ) * lookup_by_index(sizes, "cell")
    return assigned_df.select(
        "id",
        "vector",
        (_GUIDE_TREE_ID + 1 + position / tree_size).cast("int").alias("tree"),
    )


def build_forest(vectors: DataFrame, tree_size: int = 4096) -> DataFrame:
    """Index rows of ``id`` and integer ``vector`` in M-trees of about ``tree_size`` vectors.

    A row is dropped if its id, vector or any component is null, or if its norm is large enough
    that an inner product could overflow 64 bits. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored. The result can be written to
    Parquet and searched in later sessions.
    """
    valid_df, n_vectors = materialize_and_count(
        _filter_searchable_vectors(vectors, "id")
    )
    is_sampled = lot(lit("guide"), "id") * n_vectors < tree_size
    guide_df = valid_df.filter(is_sampled).withColumn("tree", lit(_GUIDE_TREE_ID))
    clustered_df = _assign_trees(
        valid_df.filter(~is_sampled), guide_df.toArrow().sort_by("id"), tree_size
    )
    n_partitions = min(n_vectors // tree_size + 1, get_shuffle_partitions(valid_df))
    partitioned_df = guide_df.union(clustered_df).repartitionById(n_partitions, "tree")
    return materialize(
        partitioned_df.groupBy("tree").applyInArrow(_build_tree, _TREE_SCHEMA)
    )


def _search_tree(
    ids: np.ndarray,
    tree: MTree,
    queries: pa.Table | pa.RecordBatch,
    k: int,
    skip_own: bool,
) -> Iterator[np.ndarray]:
    """Yield arrays of (query row index, id, score) columns, grouped by query, best score first."""
    qids = queries["qid"].to_numpy()
    lower_bounds = queries["floor"].to_numpy()
    query_matrix = _stack_vectors(queries["vector"], tree.vectors.shape[1])
    positions = np.searchsorted(ids, qids).clip(max=len(ids) - 1)
    excluded_idx = np.where(skip_own & (ids[positions] == qids), positions, -1)
    for chunk in iter_slices(len(qids), _QUERIES_PER_SEARCH):
        vector_idx, scores, _ = tree.search(
            query_matrix[chunk], k, excluded_idx[chunk], lower_bounds[chunk]
        )
        is_hit = vector_idx >= 0
        yield np.array(
            [chunk.start + is_hit.nonzero()[0], ids[vector_idx[is_hit]], scores[is_hit]]
        )


def _add_score_lower_bounds(
    queries: DataFrame, guide_table: pa.Table, k: int, skip_own: bool
) -> DataFrame:
    """Add ``floor``: each query's ``k``-th best score in the guide tree, or -inf if it has none."""
    trees = [_load_tree(guide_table, row_idx) for row_idx in range(len(guide_table))]
    trees_bc = queries.sparkSession.sparkContext.broadcast(trees)

    def search_guide_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lower_bounds = batch["floor"].to_numpy().copy()
            for ids, tree in trees_bc.value:
                for query_idx, _, scores in _search_tree(ids, tree, batch, k, skip_own):
                    is_kth = _rank_within_groups(query_idx) == k - 1
                    lower_bounds[query_idx[is_kth]] = scores[is_kth]
            yield {
                "qid": batch["qid"],
                "vector": batch["vector"],
                "floor": lower_bounds,
            }

    unbounded_df = queries.withColumn("floor", lit(-np.inf))
    return map_arrow_columns(
        unbounded_df, search_guide_tree, f"qid bigint, {_VECTOR_SCHEMA}, floor double"
    )


def search_forest(
    forest: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, breaking ties by lowest id.

    ``queries`` must have ``qid`` and ``vector`` columns, and is filtered and deduplicated as in
    ``build_forest``. Shorter vectors are zero-padded. With ``skip_own``, the vector whose id equals
    the query's qid is excluded. The result has ``qid``, ``rank`` (1-based), ``id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_trees(query_block: pa.Table, trees: pa.Table) -> pa.Table:
        top_hits = np.empty((3, 0), np.int64)
        for row_idx in range(len(trees)):
            tree_hits = _search_tree(
                *_load_tree(trees, row_idx), query_block, k, skip_own
            )
            top_hits = _top_k_hits(np.hstack([top_hits, *tree_hits]), k)
        query_idx, ids, scores = top_hits
        return pa.table(
            {"qid": query_block["qid"].take(query_idx), "id": ids, "score": scores}
        )

    guide_table = forest.filter(col("tree") == _GUIDE_TREE_ID).toArrow()
    queries_df = _add_score_lower_bounds(
        _filter_searchable_vectors(queries, "qid"), guide_table, k, skip_own
    )
    hits_df = block_join(
        queries_df,
        forest,
        search_trees,
        StructType.fromDDL(_HIT_SCHEMA),
        ["tree"],
        limits,
    )
    ranked_df = top_per_group(hits_df, ["qid"], [desc("score"), "id"], k)
    return ranked_df.select("qid", "rank", "id", "score")


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` hits per query from an array of (query row index, id, score) columns."""
    query_idx, ids, scores = hits
    hits = hits[:, np.lexsort((ids, -scores, query_idx))]
    return hits[:, _rank_within_groups(hits[0]) < k]
