"""Tests for the quality of trained models and for their save/load round trips."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, cos, expr, lit, sin, when

from citeloom.indexes.cell_index import CellIndex
from citeloom.indexes.text_index import TextIndex
from citeloom.learning import centroids
from citeloom.learning.centroids import Centroids
from citeloom.learning.clustering import cell_count, lloyd_step, cluster_until_converged
from citeloom.learning.projection import Projection
from citeloom.learning.reranking import FEATURES, Reranker
from citeloom.learning.sums import MAX_COLLECTED_BYTES, sum_over_rows
from citeloom.learning.topic_embedder import TopicEmbedder
from citeloom.queries import quality, quality_sql, search_sql, training
from citeloom.queries.inputs import Dataset
from tests.support import brute_force
from tests.support.comparing import (
    assert_matches_sql,
    group_rows_by_key,
    collect_sorted_rows,
)
from tests.support.datasets import read_rows


def chunk_vectors(data_dir):
    return brute_force.get_valid_vectors(read_rows(data_dir, "chunk_vectors"), "id")


def load_relevance_labels(data_dir):
    labels = defaultdict(bool)
    for row in read_rows(data_dir, "relevance_labels"):
        if row["grade"] is not None:
            labels[row["qid"], row["id"]] |= row["grade"] >= 1
    return dict(labels)


@pytest.mark.parametrize("max_collected_bytes", [MAX_COLLECTED_BYTES, 0])
def test_sums_matrix_across_partitions(spark, max_collected_bytes):
    def accumulate(acc, batch):
        acc[0, 0] += len(batch)
        acc[-1, -1] += batch["id"].to_numpy().sum()

    total = sum_over_rows(
        spark.range(100, numPartitions=20), (300, 300), accumulate, max_collected_bytes
    )
    assert (total[0, 0], total[-1, -1], total.sum()) == (100, 4950, 5050)


def test_trained_cells_are_nearly_converged_and_mostly_non_empty(spark, data_dir):
    vectors = chunk_vectors(data_dir)
    ids, cells, distances = zip(
        *collect_sorted_rows(training.train_index_centroids(spark, data_dir))
    )
    assert list(ids) == sorted(vectors)
    points = np.array([vectors[key] for key in ids])
    k = math.ceil(math.sqrt(len(ids)))
    used_cells, assignments = np.unique(cells, return_inverse=True)
    means = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(used_cells))]
    )
    distances_to_means = np.square(points[:, None] - means).sum(axis=2)
    assigned_distances = distances_to_means[np.arange(len(ids)), assignments]

    np.testing.assert_allclose(distances, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances_to_means.min(axis=1)) >= 0.95
    n_distinct = len(np.unique(points, axis=0))
    assert len(np.unique(np.column_stack([points, cells]), axis=0)) == n_distinct
    assert set(used_cells) <= set(range(k)) and len(used_cells) >= 0.8 * min(
        k, n_distinct
    )


def test_cell_count_is_ceiling_of_square_root_at_any_size():
    assert list(map(cell_count, (0, 1, 9, 10, 10**18 + 1))) == [1, 1, 3, 4, 10**9 + 1]


def test_multi_block_centroids_match_single_block(
    spark, sample_data, monkeypatch, tmp_path
):
    dataset = Dataset(spark, sample_data)
    vectors_df = dataset.chunk_vectors()
    initial_centroids = np.array([*chunk_vectors(sample_data).values()][:9])
    steps = [
        lloyd_step(vectors_df, Centroids(spark, np.array_split(initial_centroids, n)))
        for n in (1, 2)
    ]
    np.testing.assert_allclose(
        *(np.vstack([b for _, b in means.blocks()]) for means, _ in steps)
    )

    monkeypatch.setattr(centroids, "MAX_BLOCK_BYTES", 20 * 128 * 8)
    recall_curve_df = quality.index_recall_curve(spark, sample_data)
    assert_matches_sql(recall_curve_df, quality_sql.RECALL_CURVE, sample_data)
    index = CellIndex.build(vectors_df, str(tmp_path), 128)
    assert (index.centroids.n_blocks, len(index.centroids)) == (
        2,
        cell_count(vectors_df.count()),
    )
    exact_hits_df = index.search(dataset.test_vectors(), n_probe=len(index.centroids))
    assert_matches_sql(exact_hits_df, search_sql.NEAREST_VECTORS_SQL, sample_data)


def test_fit_raises_when_not_converged(spark, odd_data):
    with pytest.raises(ArithmeticError, match="not settled"):
        cluster_until_converged(
            Dataset(spark, odd_data).chunk_vectors(), 128, tolerance=-1, max_passes=1
        )
    features_df = spark.range(50).selectExpr(
        "id AS qid", "id", *(f"id / 9 AS {n}" for n in FEATURES)
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        Reranker.fit(
            features_df, features_df.withColumn("grade", expr("id DIV 25")), max_steps=1
        )


def test_out_of_vocabulary_terms_contribute_to_training(spark):
    topics = ["the of leave holiday", "the of salary wage", "the of badge door"]
    chunks_df = spark.createDataFrame(
        [(text,) for text in topics * 5], "content string"
    )
    embedder = TopicEmbedder.fit(chunks_df, n_topics=8, own_rows=2, shared_rows=999)
    leave, holiday, wage = embedder.embed(["leave", "holiday", "wage"])[:, :8]
    assert embedder.vocabulary.to_pylist() == ["of", "the"]
    assert leave @ holiday == pytest.approx(0.5, abs=0.01) and abs(leave @ wage) < 0.1


def test_dimensionality_reduction_retains_maximum_variance(spark, data_dir):
    vectors = chunk_vectors(data_dir)
    result = collect_sorted_rows(training.reduce_vector_dimensions(spark, data_dir))
    assert [row[:2] for row in result] == [
        (key, n) for key in sorted(vectors) for n in range(32)
    ]
    reduced = np.array([value for *_, value in result]).reshape(-1, 32)
    points = np.array([vectors[key] for key in sorted(vectors)])
    eigenvalues = (
        np.linalg.svd(points - points.mean(axis=0), compute_uv=False)[:32] ** 2
    )

    np.testing.assert_allclose(np.square(reduced).sum(axis=0), eigenvalues, rtol=1e-6)
    np.testing.assert_allclose(reduced.mean(axis=0), 0, atol=1e-9)
    assert len(np.unique(reduced, axis=0)) == len(np.unique(points, axis=0))
    adjacent_distances = [
        np.linalg.norm(np.diff(matrix, axis=0), axis=1) for matrix in (reduced, points)
    ]
    assert (adjacent_distances[0] <= adjacent_distances[1] + 1e-9).all()


def test_loaded_projection_matches_fitted_projection(spark, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    fitted = Projection.fit(dataset.chunk_vectors(), 128, 3)
    fitted.save(spark, str(tmp_path))
    loaded = Projection.load(spark, str(tmp_path))
    queries_df = dataset.test_vectors()
    assert collect_sorted_rows(loaded.apply(queries_df)) == collect_sorted_rows(
        fitted.apply(queries_df)
    )


def test_reranker_ranks_all_scored_hits_and_outperforms_distance_baseline(
    spark, data_dir
):
    hits = {
        (r["qid"], r["id"]): r["distance"] for r in read_rows(data_dir, "search_hits")
    }
    hits = {pair: d for pair, d in hits.items() if d is not None and math.isfinite(d)}
    ranked_by_qid = group_rows_by_key(
        training.train_reranker(spark, data_dir), "qid", "rank"
    )
    scores = {
        (row.qid, row.id): row.score for rows in ranked_by_qid.values() for row in rows
    }
    assert set(scores) == set(hits) and all(map(math.isfinite, scores.values()))
    for rows in ranked_by_qid.values():
        assert [row.rank for row in rows] == list(
            range(1, len({row.id for row in rows}) + 1)
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.id))

    labels = {
        pair: relevant
        for pair, relevant in load_relevance_labels(data_dir).items()
        if pair in hits
    }
    if len(labels) >= 500:
        reranker_auc = brute_force.roc_auc(
            [scores[pair] for pair in labels], [*labels.values()]
        )
        baseline_auc = brute_force.roc_auc(
            [-hits[pair] for pair in labels], [*labels.values()]
        )
        assert reranker_auc >= baseline_auc + 0.05


def test_reranker_scores_questions_without_label_leakage(spark, tmp_path):
    feature_names = ["distance", *FEATURES]
    feature_cols = [
        sin(col("id") * (n + 1)).alias(name) for n, name in enumerate(feature_names)
    ]
    features_df = spark.range(200).select(
        (col("id") % 20).alias("qid"), "id", *feature_cols
    )
    grade = (col("shared_terms") + cos("id") > 0).cast("int")
    flipped_grade = when(col("qid") == 0, 1 - grade).otherwise(grade)

    def fit(grade_col):
        return Reranker.fit(
            features_df, features_df.select("qid", "id", grade_col.alias("grade"))
        )

    fit(grade).save(spark, str(tmp_path))
    original_ranking = group_rows_by_key(
        Reranker.load(spark, str(tmp_path)).rank(features_df), "qid", "id"
    )
    flipped_ranking = group_rows_by_key(
        fit(flipped_grade).rank(features_df), "qid", "id"
    )
    assert [row.score for row in flipped_ranking[0]] == pytest.approx(
        [row.score for row in original_ranking[0]]
    )
    assert flipped_ranking != original_ranking

    single_class_df = fit(lit(1)).rank(features_df).join(features_df, ["qid", "id"])
    assert single_class_df.filter("score <> -distance").isEmpty()


def test_trained_embedder_outperforms_hashing_baseline(spark, data_dir):
    questions = {
        row["qid"]: row["question"] for row in read_rows(data_dir, "questions")
    }
    contents = {row["id"]: row["content"] for row in read_rows(data_dir, "doc_chunks")}
    labelled_pairs = sorted(
        (qid, chunk_id, relevant)
        for (qid, chunk_id), relevant in load_relevance_labels(data_dir).items()
        if all(
            brute_force.terms(text or "")
            for text in (questions.get(qid), contents.get(chunk_id))
        )
    )
    result = collect_sorted_rows(training.train_text_embedder(spark, data_dir))
    assert [row[:3] for row in result] == labelled_pairs
    assert all(0 <= row[3] <= 4 for row in result)
    text_pairs = [
        (questions[qid], contents[chunk_id]) for qid, chunk_id, _ in labelled_pairs
    ]
    assert len({(*pair, row[3]) for pair, row in zip(text_pairs, result)}) == len(
        set(text_pairs)
    )

    if len(labelled_pairs) >= 500:
        relevant = [row[2] for row in labelled_pairs]
        hashing_scores = [
            -brute_force.distance(*map(brute_force.hashed_vector, pair))
            for pair in text_pairs
        ]
        trained_auc = brute_force.roc_auc([-row[3] for row in result], relevant)
        assert trained_auc >= brute_force.roc_auc(hashing_scores, relevant) + 0.03


def test_loaded_embedder_searches_index_built_by_fitted_embedder(
    spark, odd_data, tmp_path
):
    chunks_df = Dataset(spark, odd_data).table("doc_chunks")
    fitted = TopicEmbedder.fit(chunks_df, n_topics=16)
    fitted.save(spark, str(tmp_path / "embedder"))
    TextIndex.build(chunks_df, str(tmp_path / "index"), fitted)

    loaded = TopicEmbedder.load(spark, str(tmp_path / "embedder"))
    question_df = spark.createDataFrame(
        [(0, "is leave 25 days?")], "qid bigint, question string"
    )
    hit = (
        TextIndex(spark, str(tmp_path / "index"), loaded)
        .search(question_df, k=1)
        .first()
    )
    assert (hit.content, hit.distance) == ("Leave is 25 days.", 0)


@pytest.mark.parametrize(
    "query",
    [
        training.train_index_centroids,
        training.reduce_vector_dimensions,
        training.train_reranker,
        training.train_text_embedder,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []
