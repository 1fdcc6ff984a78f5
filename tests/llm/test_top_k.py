"""Tests for M-tree top-k search against brute-force inner products."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm import queries, queries_sql, top_k
from citeloom.llm.kernels.mtree import MTree
from citeloom.llm.top_k import build_forest, search_forest
from citeloom.operators.block_join import BlockLimits
from tests.support.comparing import assert_matches_sql, collect_sorted_rows


def best(scores, k, excluded=-1):
    return [
        i
        for i in np.lexsort((np.arange(len(scores)), -scores)).tolist()
        if i != excluded
    ][:k]


def make_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 6))
    points = centroids[rng.integers(0, 30, 4000)] + 0.05 * rng.normal(size=(4000, 6))
    return (9999 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)


@pytest.mark.parametrize(
    ("n_vectors", "dimension", "extent"), [(1, 3, 9), (33, 2, 2), (2500, 8, 99)]
)
def test_search_returns_top_k_and_breaks_ties_by_lowest_index(
    n_vectors, dimension, extent
):
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        rng.integers(-extent, extent, (n, dimension)) for n in (n_vectors, 40)
    )
    hits = MTree.build(vectors).search(query_vectors, 5, np.arange(40))
    for query_index, (objects, scores) in enumerate(zip(hits.objects, hits.scores)):
        products = vectors @ query_vectors[query_index]
        is_hit = objects >= 0
        assert objects[is_hit].tolist() == best(products, 5, query_index)
        assert scores[is_hit].tolist() == products[objects[is_hit]].tolist()


def test_min_score_threshold_is_inclusive():
    vectors = np.random.default_rng(3).integers(-2, 3, (2000, 3))
    tree = MTree.build(vectors)
    query_vectors = vectors[:60]
    excluded = np.full(60, -1)
    hits = tree.search(query_vectors, 5, excluded)
    assert (
        tree.search(query_vectors, 5, excluded, hits.scores[:, -1]).objects
        == hits.objects
    ).all()


def test_stored_bounds_prune_most_inner_products_on_clustered_vectors():
    vectors = make_clustered_vectors()
    tree = MTree.build(vectors)
    query_vectors = vectors[:50]
    excluded = np.full(50, -1)
    tree_without_distances = tree._replace(
        parent_distances=tree.parent_distances * np.nan
    )
    baseline_hits = tree_without_distances.search(query_vectors, 5, excluded)
    assert (
        tree.search(query_vectors, 5, excluded).n_computed
        < baseline_hits.n_computed
        < 0.25 * 50 * 4000
    )


def test_search_does_not_copy_queries_per_page_entry():
    vectors = np.random.default_rng(4).integers(-99, 99, (500, 256))
    tree = MTree.build(vectors)
    query_vectors = vectors[:200]
    tracemalloc.start()
    try:
        tree.search(query_vectors, 5, np.arange(200))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * query_vectors.nbytes


@pytest.mark.parametrize("length", [2**26 - 1, 2**26, 2**30])
def test_large_inner_products_keep_integer_precision(length):
    vectors = np.column_stack([np.full(100, length), np.arange(100) // 2])
    hits = MTree.build(vectors).search(np.array([[length, 1]]), 3, np.array([-1]))
    assert hits.objects.tolist() == [[98, 99, 96]]
    assert hits.scores.tolist() == [[length**2 + 49, length**2 + 49, length**2 + 48]]


def test_search_handles_zero_vectors_and_empty_query_batch():
    vectors = np.zeros((100, 4), int)
    tree = MTree.build(vectors)
    excluded = np.arange(2)
    assert tree.search(vectors[:2], 2, excluded).objects.tolist() == [[1, 2], [0, 2]]
    assert tree.search(vectors[:0], 2, excluded[:0]).objects.shape == (0, 2)


def test_largest_inner_products_matches_sql(spark, sample_data):
    hits_df = queries.largest_inner_products(spark, sample_data)
    assert_matches_sql(hits_df, queries_sql.LARGEST_INNER_PRODUCTS, sample_data)


def test_invalid_vectors_are_skipped_and_short_vectors_are_zero_padded(
    spark, odd_corpus
):
    actual = collect_sorted_rows(queries.largest_inner_products(spark, odd_corpus))
    assert actual == [
        (0, 1, 8, 32768),
        *((0, rank, 8 + rank, 24576) for rank in range(2, 6)),
        (50, 1, 0, 24576),
        *(
            (50, rank, vector_id, 8192)
            for rank, vector_id in enumerate((8, 10, 11, 12), 2)
        ),
    ]


def test_multiple_trees_and_query_blocks_match_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-3, 3, (300, 3))
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(300), "vector": vectors.tolist()})
    )
    forest = build_forest(vectors_df, tree_size=50)
    queries_df = vectors_df.toDF("qid", "vector")
    hits_df = search_forest(
        forest, queries_df, 3, limits=BlockLimits(query_rows=120, candidate_rows=4)
    )
    assert collect_sorted_rows(hits_df, "qid", "rank", "id") == [
        (qid, *hit)
        for qid in range(300)
        for hit in enumerate(best(vectors @ vectors[qid], 3), 1)
    ]


def test_duplicates_do_not_skew_tree_sizes_and_most_trees_are_pruned_at_root(spark):
    vectors = np.vstack(
        [make_clustered_vectors(), np.tile(make_clustered_vectors()[-1], (2000, 1))]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(6000), "vector": vectors.tolist()})
    )
    forest = build_forest(vectors_df, tree_size=400)
    queries_df = vectors_df.filter("id < 50").toDF("qid", "vector")
    assert collect_sorted_rows(
        search_forest(forest, queries_df, 3, skip_own=True), "qid", "rank", "id"
    ) == [
        (qid, *hit)
        for qid in range(50)
        for hit in enumerate(best(vectors @ vectors[qid], 3, qid), 1)
    ]

    forest_table = forest.toArrow().sort_by("tree")
    excluded = np.full(50, -1)
    pilot_tree, *other_trees = (
        top_k._load_tree(forest_table, row)[1] for row in range(len(forest_table))
    )
    assert max(len(tree.vectors) for tree in (pilot_tree, *other_trees)) < 500
    min_scores = pilot_tree.search(vectors[:50], 3, excluded).scores[:, -1]
    pruned_at_root = [
        tree.search(query[None], 3, excluded[:1], min_score).n_computed
        == (tree.objects[-1] >= 0).sum()
        for tree in other_trees
        for query, min_score in zip(vectors, min_scores)
    ]
    assert np.mean(pruned_at_root) > 0.5


def test_empty_vectors_score_zero(spark):
    vectors_df = spark.range(6).selectExpr(
        "id", "CAST(array() AS array<bigint>) AS vector"
    )
    hits_df = search_forest(
        build_forest(vectors_df, tree_size=1), vectors_df.toDF("qid", "vector"), 1
    )
    assert collect_sorted_rows(hits_df) == [(qid, 1, 0, 0) for qid in range(6)]
