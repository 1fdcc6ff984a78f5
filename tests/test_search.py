"""Tests that exact search returns the same hits with broadcast queries and tiled block joins."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import array, col
from pyspark.sql.types import StructType

from citeloom.evaluation.passages import find_quoted_questions
from citeloom.functions.pairs import CandidatePairs, select_top_k_candidates
from citeloom.operators.block_join import BlockLimits, block_join
from citeloom.operators.keywords import keyword_search
from citeloom.operators.neighbours import nearest, nearest_groups, within_distance
from citeloom.queries import search_sql
from citeloom.queries.inputs import Dataset
from tests.support.comparing import assert_matches_sql, collect_sorted_rows
from tests.support.datasets import read_rows

ROW_LIMITED_BLOCKS = BlockLimits(query_rows=5, candidate_rows=16)
BYTE_LIMITED_BLOCKS = BlockLimits(n_bytes=4000)


@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=60),
        elements=st.sampled_from([0, 1, 2, 3, np.inf]) | st.floats(0, 4),
    ),
    st.integers(1, 5),
)
def test_top_k_selects_smallest_values_and_breaks_ties_by_column_index(values, k):
    i, j = select_top_k_candidates(values, k)
    top_k = CandidatePairs(i, j, values[i, j]).best(k)
    expected = [
        (row, column)
        for row, row_values in enumerate(values)
        for column in np.argsort(row_values, kind="stable")[:k]
        if np.isfinite(row_values[column])
    ]
    assert list(zip(top_k.queries, top_k.candidates)) == expected


def test_block_join_splits_skewed_cell_into_small_tiles_and_emits_each_pair_once(spark):
    def list_pairs(queries, candidates):
        block_size = max(len(queries), len(candidates))
        pairs = [
            {"qid": query["qid"], "id": candidate["id"], "block_size": block_size}
            for query in queries.to_pylist()
            for candidate in candidates.to_pylist()
            if candidate["cell"] in query["cells"]
        ]
        columns = ("qid", "id", "block_size")
        return pa.Table.from_pylist(
            pairs, pa.schema((name, pa.int64()) for name in columns)
        )

    candidate_cells = [(key, 3 if key % 2 else key % 40) for key in range(240)]
    probes = [(qid, sorted({3, qid % 50})) for qid in range(60)]
    pairs_df = block_join(
        spark.createDataFrame(probes, "qid bigint, cells array<int>"),
        spark.createDataFrame(candidate_cells, "id bigint, cell int"),
        list_pairs,
        StructType.fromDDL("qid bigint, id bigint, block_size bigint"),
        candidate_key=["id"],
        limits=BlockLimits(query_rows=20, candidate_rows=20),
    )
    actual = collect_sorted_rows(pairs_df)
    expected = [
        (qid, key)
        for qid, probed_cells in probes
        for key, cell in candidate_cells
        if cell in probed_cells
    ]
    assert [row[:2] for row in actual] == expected
    assert max(block_size for *_, block_size in actual) < 40


@pytest.mark.parametrize("limits", [ROW_LIMITED_BLOCKS, BYTE_LIMITED_BLOCKS])
def test_tiled_knn_search_matches_sql(spark, odd_data, limits):
    dataset = Dataset(spark, odd_data)
    hits_df = nearest(dataset.test_vectors(), dataset.chunk_vectors(), limits=limits)
    assert_matches_sql(hits_df, search_sql.NEAREST_VECTORS_SQL, odd_data)


def test_tiled_range_search_matches_sql(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    hits_df = within_distance(
        dataset.test_vectors(), dataset.chunk_vectors(), 0.5, ROW_LIMITED_BLOCKS
    )
    assert_matches_sql(hits_df, search_sql.RANGE_SEARCH_SQL, odd_data)


def test_tiled_document_search_matches_sql(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    hits_df = nearest_groups(
        dataset.test_vectors(),
        dataset.sourced_vectors(),
        "url",
        limits=ROW_LIMITED_BLOCKS,
    )
    hits_df = hits_df.select("qid", "rank", "url", "id", "distance")
    assert_matches_sql(hits_df, search_sql.NEAREST_DOCUMENTS_SQL, odd_data)


def test_tiled_keyword_search_matches_sql(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    hits_df = keyword_search(
        dataset.table("test_questions"),
        dataset.table("doc_chunks"),
        limits=ROW_LIMITED_BLOCKS,
    )
    assert_matches_sql(hits_df, search_sql.KEYWORD_HITS_SQL, odd_data)


def test_tiled_quoted_passage_search_matches_brute_force(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    texts = [row["text"] or "" for row in read_rows(odd_data, "documents")]
    expected = [
        row
        for row in collect_sorted_rows(dataset.passages())
        if any(row[1] in text for text in texts)
    ]
    assert (
        collect_sorted_rows(
            find_quoted_questions(
                dataset.passages(), dataset.table("documents"), ROW_LIMITED_BLOCKS
            )
        )
        == expected
    )


@pytest.mark.parametrize("n_vectors", [0, 2])
def test_knn_returns_all_vectors_when_fewer_than_k(spark, n_vectors):
    embedding = array(col("id").cast("float")).alias("embedding")
    queries_df = spark.range(8).select(col("id").alias("qid"), embedding)
    hits_df = nearest(
        queries_df,
        spark.range(n_vectors).select("id", embedding),
        limits=ROW_LIMITED_BLOCKS,
    )
    assert hits_df.count() == 8 * n_vectors
