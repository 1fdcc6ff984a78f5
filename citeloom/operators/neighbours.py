"""Vector search as a join between a table of queries and a table of vectors.

Queries have a unique ``qid``; both sides have a valid ``embedding`` of the same dimension. Other
columns of the vectors are passed through to the result. Distance is squared Euclidean, and ``ties``
names the unique key of the vectors used to break ties.

The search is exact, unless the vectors have a ``cell`` and the queries list the ``cells`` to
probe, as in ``CellIndex``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from citeloom.functions.arrow import apply_to_batches, to_matrix
from citeloom.functions.pairs import (
    CandidatePairs,
    iter_distance_matrices,
    kth_smallest_upper_bound,
    select_top_k_candidates,
)
from citeloom.functions.vectors import DISTANCE_DECIMALS, fingerprint, normalize_rows
from citeloom.operators.block_join import TopK, BlockLimits, block_join
from citeloom.operators.relational import (
    selective_join,
    first_per_group,
    lookup_join,
    top_per_group,
)

DEFAULT_HITS = 4

# A radius search may match every pair in two blocks, so these limits bound the output per block.
_RADIUS_LIMITS = BlockLimits(query_rows=1024, candidate_rows=8192)


def _search_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    find_pairs: Callable[[pa.Table, pa.Table], CandidatePairs],
    ties: Sequence[str],
    limits: BlockLimits,
    top_k: TopK | None = None,
) -> DataFrame:
    """Run ``find_pairs`` per block, on candidates sorted by ``ties``, and map its pairs to rows."""
    passthrough_schema = vectors.drop("embedding", "cell").schema
    schema = StructType(
        [
            queries.schema["qid"],
            *passthrough_schema,
            StructField("distance", DoubleType()),
        ]
    )

    def match_block(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([(name, "ascending") for name in ties])
        pairs = find_pairs(query_block, candidates)
        hits = candidates.select(passthrough_schema.names).take(pairs.candidates)
        hits = hits.append_column("qid", query_block["qid"].take(pairs.queries))
        return hits.append_column("distance", pa.array(pairs.distances))

    return block_join(queries, vectors, match_block, schema, ties, limits, top_k)


def _rank_hits(hits: DataFrame, k: int, ties: Sequence[str]) -> DataFrame:
    ranked_hits = top_per_group(hits, ["qid"], ["distance", *ties], k)
    return ranked_hits.select("qid", "rank", *hits.drop("qid").columns)


def _encode_groups(values: pa.ChunkedArray, groups: pa.Array) -> np.ndarray:
    return pc.index_in(values, groups).fill_null(-1).to_numpy()


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_HITS,
    ties: Sequence[str] = ("id",),
    differing_in: str | None = None,
    decode: Callable[[pa.ChunkedArray], np.ndarray] | None = None,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query, with ``rank`` and ``distance``.

    ``differing_in`` names a column on both sides in which a hit must differ from its query.
    ``decode`` converts the stored ``embedding`` values to a matrix, for compressed vectors.
    """

    def find_pairs(query_block: pa.Table, candidates: pa.Table) -> CandidatePairs:
        if differing_in:
            groups = pc.unique(candidates[differing_in])
            query_groups = _encode_groups(query_block[differing_in], groups)
            candidate_groups = _encode_groups(candidates[differing_in], groups)
        partial_results = []
        upper_bounds = np.full(len(query_block), np.inf)
        for rows, columns, distances in iter_distance_matrices(
            query_block, candidates, decode
        ):
            if differing_in:
                distances[query_groups[rows, None] == candidate_groups[columns]] = (
                    np.inf
                )
            upper_bounds[rows] = np.minimum(
                upper_bounds[rows], kth_smallest_upper_bound(distances, k)
            )
            i, j = select_top_k_candidates(distances, k, upper_bounds[rows])
            partial_results.append((rows[i], columns[j], distances[i, j]))
        return CandidatePairs.join(partial_results).best(k)

    hits = _search_blocks(
        queries, vectors, find_pairs, ties, limits, TopK(k, ["distance", *ties])
    )
    return _rank_hits(hits, k, ties)


def within_distance(
    queries: DataFrame,
    vectors: DataFrame,
    radius: float,
    limits: BlockLimits = _RADIUS_LIMITS,
) -> DataFrame:
    """Return all vectors whose ``distance`` to a query is at most ``radius``, with no limit."""

    def find_pairs(query_block: pa.Table, candidates: pa.Table) -> CandidatePairs:
        partial_results = []
        for rows, columns, distances in iter_distance_matrices(query_block, candidates):
            i, j = np.nonzero(distances <= radius)
            partial_results.append((rows[i], columns[j], distances[i, j]))
        return CandidatePairs.join(partial_results)

    return _search_blocks(queries, vectors, find_pairs, ["id"], limits)


def nearest_groups(
    queries: DataFrame,
    vectors: DataFrame,
    group_col: str,
    k: int = DEFAULT_HITS,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return the ``k`` nearest values of ``group_col``, each represented by its nearest vector.

    A group in the global top ``k`` is also in the top ``k`` of the block that contains its nearest
    vector, so each block only needs to emit its local top ``k``.
    """

    def find_pairs(query_block: pa.Table, candidates: pa.Table) -> CandidatePairs:
        group_codes = _encode_groups(
            candidates[group_col], pc.unique(candidates[group_col])
        )
        partial_results = []
        for rows, columns, distances in iter_distance_matrices(query_block, candidates):
            for _ in range(min(k, len(np.unique(group_codes[columns])))):
                nearest_indices = columns[distances.argmin(axis=1)]
                partial_results.append((rows, nearest_indices, distances.min(axis=1)))
                distances[
                    group_codes[nearest_indices, None] == group_codes[columns]
                ] = np.inf
        return CandidatePairs.join(partial_results)

    hits = _search_blocks(queries, vectors, find_pairs, ["id"], limits)
    return _rank_hits(
        first_per_group(hits, ["qid", group_col], ["distance", "id"]), k, ["id"]
    )


def _select_by_mmr(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: Sequence[int],
    k: int,
    relevance_weight: float,
) -> list[int]:
    unit_vectors = normalize_rows(vectors)
    relevance = unit_vectors @ (query / np.linalg.norm(query))
    selected = [0]
    while len(selected) < min(k, len(ids)):
        redundancy = (unit_vectors @ unit_vectors[selected].T).max(axis=1)
        mmr_scores = relevance_weight * relevance - (1 - relevance_weight) * redundancy
        mmr_scores[selected] = -np.inf
        selected.append(int(np.lexsort((ids, -mmr_scores.round(DISTANCE_DECIMALS)))[0]))
    return selected


def nearest_diverse(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_HITS,
    n_candidates: int = 20,
    relevance_weight: float = 0.5,
) -> DataFrame:
    """Select ``k`` relevant but diverse hits per query; ``rank`` is the selection order.

    Reranks the ``n_candidates`` nearest vectors by maximal marginal relevance (MMR; Carbonell and
    Goldstein, 1998), using cosine similarity.
    """

    def rerank_batch(
        query_vectors: pa.Array, candidate_ids: pa.Array, candidate_vectors: pa.Array
    ) -> pa.Array:
        selected_indices = [
            _select_by_mmr(
                query, to_matrix(embeddings.values), ids.as_py(), k, relevance_weight
            )
            for query, ids, embeddings in zip(
                to_matrix(query_vectors), candidate_ids, candidate_vectors
            )
        ]
        return pa.array(selected_indices, pa.list_(pa.int32()))

    vector_lookup = vectors.selectExpr("id", "embedding AS vector")
    candidates = selective_join(
        nearest(queries, vectors, n_candidates), vector_lookup, "id"
    )
    sorted_hits = sort_array(collect_list(struct("rank", "id", "distance", "vector")))
    candidates_by_query = candidates.groupBy("qid").agg(sorted_hits.alias("hits"))
    selected_indices = apply_to_batches(
        rerank_batch, "array<int>", "embedding", "hits.id", "hits.vector"
    )
    return (
        candidates_by_query.join(queries, "qid")
        .select("qid", "hits", posexplode(selected_indices).alias("turn", "place"))
        .selectExpr("qid", "turn + 1 AS rank", "hits[place] AS hit")
        .select("qid", "rank", "hit.id", "hit.distance")
    )


def search_distinct_queries(
    queries: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate queries that differ only in ``qid``, search once, and join the hits back.

    A frequent question then costs no more than a rare one. Duplicate rows get their hits only once.
    """
    value_cols = queries.drop("qid").columns
    fingerprinted = queries.withColumn("_copy", fingerprint(*value_cols))
    distinct_queries = fingerprinted.groupBy(col("_copy").alias("qid")).agg(
        *(first(name).alias(name) for name in value_cols)
    )
    hits = search_fn(distinct_queries).withColumnRenamed("qid", "_copy")
    return lookup_join(
        fingerprinted.select("qid", "_copy").distinct(), hits, "_copy"
    ).drop("_copy")
