"""BM25 keyword search and reciprocal rank fusion."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    collect_list,
    count,
    desc,
    explode,
    expr,
    log1p,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from citeloom.functions.arrow import iter_slices
from citeloom.functions.pairs import CandidatePairs, select_top_k_candidates
from citeloom.functions.text import terms
from citeloom.operators.block_join import BlockLimits, block_join
from citeloom.operators.neighbours import DEFAULT_HITS
from citeloom.operators.relational import top_per_group
from citeloom.sources.scratch import materialize, observe_metrics

SCORE_DECIMALS = 6
FUSED_SCORE_DECIMALS = 9
MAX_LISTED_TERMS = 20_000

_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (``k1``) and length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75

    def saturate(
        self, term_freqs: np.ndarray, relative_length: np.ndarray
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequency that scales a term's IDF."""
        length_norm = self.k1 * (1 - self.b + self.b * relative_length)
        return (self.k1 + 1) * term_freqs / (term_freqs + length_norm)


def _top_k_in_block(
    questions: pa.Table, chunks: pa.Table, k: int, bm25: Bm25Params, mean_length: float
) -> pa.Table:
    """Score a block of chunks with an inverted index and return each question's top ``k``."""
    chunks = chunks.sort_by("id")
    query_terms = questions["terms"].combine_chunks()
    chunk_terms = chunks["terms"].combine_chunks()
    vocabulary = pc.unique(query_terms.flatten())
    term_ids = pc.index_in(chunk_terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    keys = (
        term_ids.astype(np.int64) * len(chunks)
        + chunk_terms.value_parent_indices().to_numpy()
    )
    keys, term_freqs = np.unique(keys[term_ids >= 0], return_counts=True)
    posting_terms, posting_chunks = np.divmod(keys, len(chunks))
    lengths = chunks["length"].to_numpy()
    tf_factors = bm25.saturate(term_freqs, lengths[posting_chunks] / mean_length)
    offsets = np.searchsorted(posting_terms, np.arange(len(vocabulary) + 1))
    postings = dict(zip(vocabulary.to_pylist(), map(slice, offsets[:-1], offsets[1:])))

    weighted_queries = list(
        zip(query_terms.to_pylist(), questions["weights"].to_pylist())
    )
    batch_results = []
    for batch_slice in iter_slices(len(weighted_queries), _QUERIES_PER_BATCH):
        scores = np.zeros((len(weighted_queries[batch_slice]), len(chunks)))
        for query_scores, (question_terms, weights) in zip(
            scores, weighted_queries[batch_slice]
        ):
            for term, weight in zip(question_terms, weights):
                query_scores[posting_chunks[postings[term]]] += (
                    weight * tf_factors[postings[term]]
                )
        neg_scores = np.where(scores > 0, -scores.round(SCORE_DECIMALS), np.inf)
        i, j = select_top_k_candidates(neg_scores, k)
        batch_results.append((batch_slice.start + i, j, neg_scores[i, j]))
    i, j, neg_scores = CandidatePairs.join(batch_results).best(k)
    return pa.table(
        {
            "qid": questions["qid"].take(i),
            "id": chunks["id"].take(j),
            "score": -neg_scores,
        }
    )


def _filter_to_query_terms(query_terms: DataFrame) -> Column:
    """Filter the ``terms`` column to ``query_terms``, unless there are too many for an IN list."""
    distinct_terms = (
        query_terms.select("term")
        .distinct()
        .limit(MAX_LISTED_TERMS + 1)
        .toArrow()["term"]
    )
    if len(distinct_terms) > MAX_LISTED_TERMS:
        return F.col("terms")
    in_list = ", ".join(f"'{term}'" for term in ["", *distinct_terms.to_pylist()])
    return expr(f"filter(terms, term -> term IN ({in_list})) AS terms")


def keyword_search(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = DEFAULT_HITS,
    bm25: Bm25Params = Bm25Params(),
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return each question's top ``k`` chunks by BM25 ``score``, among those sharing a term.

    Stop words are not removed, so a join on terms would be close to a cross join. Instead, IDF
    weights are attached to the questions first, which are then scored block by block. Chunks are
    tokenized once, keeping only their lengths and the terms that occur in a question.
    """
    query_terms = questions.select(
        "qid", explode(array_distinct(terms("question"))).alias("term")
    )
    tokenized = chunks.select("id", explode(array(terms("content"))).alias("terms"))
    chunk_terms = tokenized.select(
        "id", array_size("terms").alias("length"), _filter_to_query_terms(query_terms)
    )
    chunk_terms, observation = observe_metrics(
        chunk_terms.filter("length > 0"), n_chunks="count(*)", length="avg(length)"
    )
    chunk_terms = materialize(chunk_terms)
    n_chunks = observation.get["n_chunks"]

    postings = chunk_terms.select(explode(array_distinct("terms")).alias("term"))
    doc_freqs = postings.groupBy("term").agg(count("*").alias("n_chunks"))
    idf = log1p((n_chunks - F.col("n_chunks") + 0.5) / (F.col("n_chunks") + 0.5))
    weighted_terms = sort_array(collect_list(struct("term", idf.alias("weight"))))
    queries = (
        query_terms.join(doc_freqs, "term")
        .groupBy("qid")
        .agg(
            weighted_terms["term"].alias("terms"),
            weighted_terms["weight"].alias("weights"),
        )
    )
    scored_hits = block_join(
        queries,
        chunk_terms,
        partial(_top_k_in_block, k=k, bm25=bm25, mean_length=observation.get["length"]),
        StructType.fromDDL("qid bigint, id bigint, score double"),
        candidate_key=["id"],
        limits=limits,
    )
    ranked_hits = top_per_group(scored_hits, ["qid"], [desc("score"), "id"], k)
    return ranked_hits.select("qid", "rank", "id", "score")


def fuse_rankings(
    k: int = DEFAULT_HITS, rank_constant: int = 60, **rankings: DataFrame
) -> DataFrame:
    """Merge named rankings of (``qid``, ``id``, ``rank``) by reciprocal rank fusion.

    A hit scores 1 / (``rank_constant`` + rank) in each ranking that contains it (Cormack et al.,
    2009). Its rank in the ranking ``name`` is kept as ``<name>_rank``.
    """
    named_rankings = (
        hits.select("qid", "id", "rank", F.col("rank").alias(f"{name}_rank"))
        for name, hits in rankings.items()
    )
    all_hits = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), named_rankings
    )
    rank_cols = [f"{name}_rank" for name in rankings]
    score = F.round(
        F.sum(1 / (rank_constant + F.col("rank"))), FUSED_SCORE_DECIMALS
    ).alias("score")
    fused_hits = all_hits.groupBy("qid", "id").agg(
        score, *(F.min(col).alias(col) for col in rank_cols)
    )
    ranked_hits = top_per_group(fused_hits, ["qid"], [desc("score"), "id"], k)
    return ranked_hits.select("qid", "rank", "id", "score", *rank_cols)
