"""Tests for the end-to-end pipeline, empty corpora and physical query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from citeloom.llm import queries
from citeloom.sources.scratch import materialize
from tests.llm.corpora import CLEAN_IDS, TOXIC_IDS
from tests.support.comparing import collect_sorted_rows


def test_each_stage_removes_expected_rows_and_leaves_others_unchanged(
    spark, odd_corpus
):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    removed_ids_by_stage = {
        "toxicity": TOXIC_IDS,
        "language_id": [1, 2, 3, 4],
        "near_dedup": [9, 10, CLEAN_IDS[-1]],
        "decontamination": [11],
    }
    assert [name for name, _ in filter_stages] == list(removed_ids_by_stage)
    docs_df = queries.read_table(spark, odd_corpus, "documents")
    expected_dtypes = docs_df.dtypes
    expected_rows = collect_sorted_rows(docs_df)
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        for doc_id in removed_ids_by_stage[name]:
            expected_rows.remove(next(row for row in expected_rows if row[0] == doc_id))
        assert (docs_df.dtypes, collect_sorted_rows(docs_df)) == (
            expected_dtypes,
            expected_rows,
        )
    first_chunks_df = pack_stage(spark, docs_df, odd_corpus).where("start = 0")
    assert collect_sorted_rows(first_chunks_df, "doc_id") == [
        row[:1] for row in expected_rows
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.stated_licenses,
        queries.largest_inner_products,
        queries.near_duplicate_classes,
        queries.predicted_languages,
        queries.language_model_scores,
        queries.shard_assignments,
        queries.contaminated_documents,
        queries.stored_token_ids,
        queries.packed_sequences,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", [queries.stated_licenses, queries.shard_assignments])
def test_license_scan_and_sharding_plans_have_no_udfs_or_cross_joins(
    spark, odd_corpus, query, monkeypatch, capsys
):
    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, odd_corpus).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
