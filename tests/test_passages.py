"""Tests for evaluating chunk configs by passage retrieval hit rate, using synthetic data."""

from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from citeloom.evaluation.passages import (
    compare_chunk_rules,
    hit_rate,
    find_quoted_questions,
)
from citeloom.functions.arrow import map_batches
from citeloom.models.embedders import HashingEmbedder
from citeloom.models.tokenizers import WordTokenizer
from citeloom.operators.chunking import ChunkConfig
from citeloom.sources.scratch import materialize, observe_metrics_before_shuffle
from tests.support.comparing import collect_sorted_rows
from tests.support.fakes import CallLog

DOCUMENTS = "doc_id bigint, text string"
QUESTIONS = "qid bigint, question string"
CHUNK_RULES = [ChunkConfig(WordTokenizer(), 2, 0), ChunkConfig(WordTokenizer(), 9, 1)]
EMBEDDER = HashingEmbedder()


@pytest.fixture
def odd_documents(spark):
    rows = [
        (1, "red fox. blue hen."),
        (1, "green owl"),
        (None, "lone wolf"),
        (2, None),
        (3, ""),
    ]
    return spark.createDataFrame(
        [*rows, (4, "?!"), (5, "old cat"), (5, "old cat")], DOCUMENTS
    )


def test_sweep_reads_each_document_twice_and_tokenizes_it_once(spark, tmp_path):
    read_log = CallLog(tmp_path / "reads")
    tokenize_log = CallLog(tmp_path / "cuts")

    @dataclass(frozen=True)
    class LoggingTokenizer:
        def count(self, texts):
            tokenize_log.add("".join(texts))
            return WordTokenizer().count(texts)

    def log_reads(batches):
        for batch in batches:
            for doc_id in batch["doc_id"].to_pylist():
                read_log.add(doc_id)
            yield batch

    source_df = spark.createDataFrame(
        [(1, "red fox. blue hen."), (2, "old cat")], DOCUMENTS
    )
    documents_df = map_batches(source_df, log_reads, DOCUMENTS)
    questions_df = spark.createDataFrame([(1, "blue hen")], QUESTIONS)
    configs = [
        ChunkConfig(LoggingTokenizer(), config.size, config.overlap)
        for config in CHUNK_RULES
    ]
    scores_df = compare_chunk_rules(questions_df, documents_df, configs, EMBEDDER)
    assert collect_sorted_rows(scores_df) == [(2, 0, 3, 6, 1.0), (9, 1, 2, 6, 1.0)]
    assert read_log.take() == [1, 1, 2, 2]
    assert tokenize_log.take() == ["old cat", "red fox. blue hen."]


@pytest.mark.parametrize(
    ("asked", "rate"),
    [
        (
            [
                (1, "blue hen"),
                (1, "blue hen"),
                (2, "blue hen"),
                (3, "green owl"),
                (4, ""),
            ],
            0.75,
        ),
        (
            [(1, "lone wolf"), (2, None), (None, "old cat"), (3, "?!"), (4, "old cat")],
            0.5,
        ),
        ([(1, "nowhere")], None),
    ],
)
def test_hit_rate_handles_null_empty_and_duplicate_rows(
    spark, odd_documents, asked, rate
):
    questions_df = spark.createDataFrame(asked, QUESTIONS)
    scores_df = compare_chunk_rules(
        questions_df, odd_documents, CHUNK_RULES, EMBEDDER, k=1
    )
    assert collect_sorted_rows(scores_df) == [(2, 0, 7, 13, rate), (9, 1, 6, 13, rate)]
    rates_df = hit_rate(questions_df, odd_documents, CHUNK_RULES[0], EMBEDDER, max_k=1)
    assert collect_sorted_rows(rates_df, "hit_rate") == [(rate,)]


def test_source_documents_are_listed_once_for_duplicate_questions(spark):
    documents_df = spark.range(300).selectExpr(
        "id AS doc_id", "concat(id % 7, ' old cat') AS text"
    )
    questions_df = spark.createDataFrame(
        pa.table({"qid": range(50), "question": ["cat"] * 50})
    )
    matched_df = materialize(
        find_quoted_questions(questions_df, documents_df, with_sources=True)
    )
    assert matched_df.select("qid").distinct().count() == 50
    assert collect_sorted_rows(
        matched_df.select(explode("doc_ids"))
    ) == collect_sorted_rows(documents_df, "doc_id")


def test_observed_metrics_are_exact_or_none(spark):
    def get_metrics_after(transform):
        observed_df, get_metrics = observe_metrics_before_shuffle(
            spark.range(100, numPartitions=3), n_rows="count(*)"
        )
        materialize(transform(observed_df).repartition(2, "id"))
        return get_metrics()

    # In the cross join, each of these two partitions recomputes every partition of the other side.
    two_partition_df = (
        spark.range(2, numPartitions=2).toDF("copy").hint("shuffle_replicate_nl")
    )
    assert get_metrics_after(lambda df: df) == {"n_rows": 100}
    assert get_metrics_after(lambda df: df.crossJoin(two_partition_df)) is None
    assert get_metrics_after(lambda df: df.filter("xxhash64(id) = 0")) in (
        None,
        {"n_rows": 100},
    )
