"""Tests for approximate search with cell and compressed indexes, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from citeloom.functions.centres import CoarseQuantizer, closest
from citeloom.indexes.cell_index import CellIndex, find_cross_group_neighbours
from citeloom.indexes.compressed_index import CompressedIndex
from citeloom.indexes.probing import CellStats
from citeloom.learning.centroids import Centroids
from citeloom.learning.topic_embedder import TopicEmbedder
from citeloom.operators.block_join import BlockLimits
from citeloom.operators.components import connected_components
from citeloom.operators.grouping import group_similar
from citeloom.queries import changes, search, search_sql
from citeloom.queries.inputs import Dataset
from citeloom.session import unless_set
from tests.support import brute_force
from tests.support.comparing import (
    assert_matches_sql,
    group_rows_by_key,
    collect_sorted_rows,
)
from tests.support.datasets import read_rows

VECTOR_SCHEMA = "id bigint, embedding array<float>"


def load_valid_vectors(data_dir, table_name, key_col):
    return brute_force.get_valid_vectors(read_rows(data_dir, table_name), key_col)


def assert_accurate_hits(hits_df, queries, get_candidates):
    """Assert that each query has four ranked hits with exact distances and overall recall >= 90%."""
    hits_by_qid = group_rows_by_key(
        hits_df.toDF("qid", "rank", "id", "distance"), "qid", "rank"
    )
    in_top_k = []
    assert set(hits_by_qid) == set(queries)
    for qid, rows in hits_by_qid.items():
        ranking = brute_force.rank_by_distance(queries[qid], get_candidates(qid))
        exact_distances, exact_hits = {
            chunk_id: distance for distance, chunk_id in ranking
        }, ranking[:4]
        actual_hits = [(row.distance, row.id) for row in rows]
        assert [row.rank for row in rows] == list(range(1, len(exact_hits) + 1))
        assert actual_hits == sorted(set(actual_hits))
        assert all(
            abs(distance - exact_distances[chunk_id]) < 2e-6
            for distance, chunk_id in actual_hits
        )
        in_top_k += [
            exact_distances[chunk_id] <= exact_hits[-1][0]
            for _, chunk_id in actual_hits
        ]
    assert np.mean(in_top_k) >= 0.9


def test_cell_index_has_high_recall(spark, data_dir):
    vectors = load_valid_vectors(data_dir, "chunk_vectors", "id")
    queries = load_valid_vectors(data_dir, "questions", "qid")
    assert_accurate_hits(
        search.knn_indexed(spark, data_dir), queries, lambda _: vectors
    )


def test_compressed_index_has_high_recall(spark, data_dir):
    vectors = load_valid_vectors(data_dir, "chunk_vectors", "id")
    queries = load_valid_vectors(data_dir, "test_questions", "qid")
    assert_accurate_hits(
        search.knn_compressed(spark, data_dir), queries, lambda _: vectors
    )


def test_text_search_has_high_recall_after_chunk_changes(spark, sample_data):
    def embed_texts(texts):
        valid_texts = {
            key: text for key, text in texts.items() if text and brute_force.terms(text)
        }
        return dict(zip(valid_texts, embedder.embed(list(valid_texts.values()))))

    dataset = Dataset(spark, sample_data)
    embedder = TopicEmbedder.fit(dataset.spread("doc_chunks"))
    current_df = changes.chunk_history(spark, sample_data).filter("to_version IS NULL")
    vectors = embed_texts(dict(collect_sorted_rows(current_df, "id", "content")))
    hits_df = search.retrieve_indexed(spark, sample_data).drop("url", "content")
    assert_accurate_hits(
        hits_df,
        embed_texts(dict(collect_sorted_rows(dataset.questions()))),
        lambda _: vectors,
    )


def test_related_chunks_has_high_recall_across_documents(spark, data_dir):
    urls = {row["id"]: row["url"] for row in read_rows(data_dir, "doc_chunks")}
    vectors = load_valid_vectors(data_dir, "chunk_vectors", "id")
    vectors = {
        chunk_id: vector
        for chunk_id, vector in vectors.items()
        if urls.get(chunk_id) is not None
    }

    def get_other_document_vectors(query_id):
        return {
            chunk_id: vector
            for chunk_id, vector in vectors.items()
            if urls[chunk_id] != urls[query_id]
        }

    assert_accurate_hits(
        search.related_chunks(spark, data_dir), vectors, get_other_document_vectors
    )


def test_finds_cross_document_neighbours_when_one_document_dominates_cells(spark):
    rows = [(chunk_id, "long", [1 + chunk_id / 1000, 0.0]) for chunk_id in range(400)]
    rows += [(1000 + i, "short", [0.0, 1.0 + i]) for i in range(3)]
    vectors_df = spark.createDataFrame(
        rows, "id bigint, url string, embedding array<float>"
    )
    neighbours = group_rows_by_key(
        find_cross_group_neighbours(vectors_df, "url", 2, n_probe=1), "id", "rank"
    )
    for chunk_id in range(400):
        assert [row.related_id for row in neighbours[chunk_id]] == [1000, 1001, 1002]


def test_probing_all_cells_of_reopened_index_matches_exact_search(
    spark, sample_data, tmp_path
):
    dataset = Dataset(spark, sample_data)
    with pytest.raises(FileNotFoundError):
        CellIndex(spark, str(tmp_path))
    CellIndex.build(dataset.chunk_vectors(), str(tmp_path), 128)
    index = CellIndex(spark, str(tmp_path))
    exact_df = index.search(dataset.test_vectors(), n_probe=len(index.centroids))
    assert_matches_sql(exact_df, search_sql.NEAREST_VECTORS_SQL, sample_data)

    approx_hits = collect_sorted_rows(index.search(dataset.test_vectors(), n_probe=1))
    exact_hits = collect_sorted_rows(exact_df)
    assert len(approx_hits) == len(exact_hits) and approx_hits != exact_hits


def test_probe_count_adapts_to_query_difficulty_and_is_capped(spark):
    centres = np.eye(400)
    cell_stats = CellStats.of(
        spark.range(400).toDF("cell"), Centroids(spark, np.split(centres, 2))
    )
    rows = [("easy", centres[207].tolist()), ("hard", [0.05] * 400)]
    queries_df = spark.createDataFrame(rows, "kind string, embedding array<float>")
    probed_cells = dict(
        collect_sorted_rows(cell_stats.with_probes(queries_df, 4), "kind", "cells")
    )
    assert [len(probed_cells[kind]) for kind in ("easy", "hard")] == [8, 80]
    assert probed_cells["easy"][0] == 207


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory):
    """Return an index and queries over unclustered vectors, so every probe affects some hits."""
    points = np.random.default_rng(0).normal(size=(3060, 6)).astype(np.float32)
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(len(points)), "embedding": list(points)})
    )
    index_path = str(tmp_path_factory.mktemp("scattered"))
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index = CellIndex.build(vectors_df.filter("id >= 60"), index_path, 6)
    return index, vectors_df.filter("id < 60").toDF("qid", "embedding")


def test_hits_are_unaffected_by_duplicate_rows_and_other_queries(scattered):
    index, queries_df = scattered
    duplicated_df = queries_df.withColumn("copy", explode(sequence(lit(1), lit(10))))
    assert (
        collect_sorted_rows(index.search(duplicated_df.filter("qid < 50")))
        == collect_sorted_rows(index.search(queries_df))[:200]
    )


def test_tuned_probes_meet_target_recall_and_are_reused_for_later_batches(scattered):
    index, queries_df = scattered
    assert index.tuned_probes(queries_df.filter("qid < 9"), recall=0.98) is None
    n_probe = index.tuned_probes(queries_df, recall=0.98)
    approx_hits, exact_hits = (
        set(collect_sorted_rows(index.search(queries_df, 4, n), "qid", "id"))
        for n in (n_probe, 999)
    )
    assert (
        len(approx_hits & exact_hits) >= 0.98 * len(exact_hits)
        and n_probe < len(index.centroids) / 2
    )
    assert index.tuned_probes(queries_df.filter("qid < 9"), recall=0.98) == n_probe


def test_index_files_are_range_partitioned_by_cell(spark, scattered):
    grouped_by_file = spark.read.parquet(*scattered[0].entries().inputFiles()).groupBy(
        "_metadata.file_path"
    )
    cell_ranges = sorted(
        row[1:] for row in grouped_by_file.agg(F.min("cell"), F.max("cell")).collect()
    )
    assert len(cell_ranges) == 4 and all(
        a[1] <= b[0] for a, b in zip(cell_ranges, cell_ranges[1:])
    )


@pytest.mark.parametrize(("query_rows", "moves_vectors"), [(20, False), (7, True)])
def test_large_query_batch_shuffles_vectors_only_for_hot_regions(
    scattered, capsys, query_rows, moves_vectors
):
    index, queries_df = scattered
    hits_df = index.search(
        queries_df, limits=BlockLimits(query_rows, candidate_rows=400)
    )
    hits_df.explain()
    assert ("FlatMapCoGroups" in capsys.readouterr().out) == moves_vectors
    assert collect_sorted_rows(hits_df) == collect_sorted_rows(index.search(queries_df))


def test_coarse_quantizer_finds_nearest_centroid_with_high_accuracy():
    rng = np.random.default_rng(0)
    topics = rng.normal(size=(300, 32))
    centres, points = topics[rng.integers(0, 300, (2, 4000))] + rng.normal(
        0, 0.3, (2, 4000, 32)
    )
    assert (
        np.mean(CoarseQuantizer(centres).closest(points) == closest(points, centres))
        > 0.98
    )


def test_duplicate_vectors_tie_break_by_lowest_id_before_and_after_delete(
    spark, tmp_path
):
    def get_hit_ids():
        return [
            chunk_id
            for _, chunk_id in collect_sorted_rows(index.search(query_df), "rank", "id")
        ]

    rows = [
        (chunk_id, [1.0, float(chunk_id % 2 * chunk_id)])
        for chunk_id in range(100, 1000)
    ]
    index = CellIndex.build(
        spark.createDataFrame(rows, VECTOR_SCHEMA), str(tmp_path), 2
    )
    query_df = spark.createDataFrame(
        [(0, [1.0, 0.5])], "qid bigint, embedding array<float>"
    )
    assert len(CellStats.of(index.entries(), index.centroids).crowded_cells()) == 1
    assert get_hit_ids() == [100, 102, 104, 106]
    index.update(spark.createDataFrame([(102, None)], VECTOR_SCHEMA))
    assert get_hit_ids() == [100, 104, 106, 108]


def test_incremental_update_matches_full_rebuild(spark, tmp_path):
    def build_index(name, rows):
        vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
        return CellIndex.build(
            vectors_df, str(tmp_path / name), 2, Centroids(spark, [np.eye(2)])
        )

    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    index = build_index("updated", [(1, unit_x), (2, unit_x), (3, unit_y)])
    index.update(
        spark.createDataFrame([(1, unit_y), (2, None), (4, unit_x)], VECTOR_SCHEMA)
    )
    rebuilt_index = build_index("fresh", [(1, unit_y), (3, unit_y), (4, unit_x)])
    assert collect_sorted_rows(index.entries()) == collect_sorted_rows(
        rebuilt_index.entries()
    )


def test_compressed_index_stores_32_bytes_per_vector(spark, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    with pytest.raises(ValueError, match="divide"):
        CompressedIndex.build(dataset.chunk_vectors(), str(tmp_path), 128, n_bytes=30)
    CompressedIndex.build(dataset.chunk_vectors(), str(tmp_path), 128)
    codes = dict(
        collect_sorted_rows(
            CompressedIndex(spark, str(tmp_path)).table.read(), "id", "code"
        )
    )
    assert set(codes) == set(load_valid_vectors(odd_data, "chunk_vectors", "id"))
    assert set(map(len, codes.values())) == {32}


def test_groups_similar_questions_without_false_positives(spark, data_dir):
    qids = {row["qid"] for row in read_rows(data_dir, "questions")}
    vectors = load_valid_vectors(data_dir, "questions", "qid")
    similar_pairs = [
        (distance, a, b)
        for a in vectors
        for distance, b in brute_force.rank_by_distance(vectors[a], vectors)
        if a < b and distance <= 0.1
    ]
    expected_groups = brute_force.components(
        qids, [(a, b) for _, a, b in similar_pairs]
    )

    result = collect_sorted_rows(search.group_similar_questions(spark, data_dir))
    actual_groups = {qid: group_qid for qid, group_qid, _ in result}
    assert [qid for qid, *_ in result] == sorted(qids)
    for qid, group_qid, group_size in result:
        members = [
            other_qid for other_qid in qids if actual_groups[other_qid] == group_qid
        ]
        assert (group_qid, group_size) == (min(members), len(members))
        assert expected_groups[qid] == expected_groups[group_qid]
    assert all(
        actual_groups[a] == actual_groups[b]
        for distance, a, b in similar_pairs
        if distance == 0
    )
    assert (
        np.mean(
            [
                actual_groups[a] == actual_groups[b]
                for distance, a, b in similar_pairs
                if distance > 0
            ]
        )
        >= 0.95
    )


def test_grouping_is_transitive_across_tiles(spark):
    positions = np.random.default_rng(0).permutation(60).tolist()
    rows = [(qid, [1.0, 0.3 * position]) for qid, position in enumerate(positions)] + [
        (99, [9.0, 0.0])
    ]
    questions_df = spark.createDataFrame(rows, "qid bigint, embedding array<float>")
    groups_df = group_similar(
        questions_df, 2, 0.1, limits=BlockLimits(query_rows=10, candidate_rows=10)
    )
    assert collect_sorted_rows(groups_df) == [(qid, 0, 60) for qid in range(60)] + [
        (99, 99, 1)
    ]


def test_connected_components_match_brute_force_on_random_graph(spark):
    node_pairs = np.random.default_rng(1).integers(0, 80, (70, 2)).tolist()
    edges = [(max(pair), min(pair)) for pair in node_pairs if pair[0] != pair[1]]
    expected_roots = brute_force.components(range(80), edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root in expected_roots.items() if node != root
    ]


@pytest.mark.parametrize(
    "query",
    [
        search.knn_indexed,
        search.knn_compressed,
        search.related_chunks,
        search.group_similar_questions,
    ],
)
def test_empty_tables_return_no_hits(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []
