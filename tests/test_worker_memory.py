"""Tests for Python worker memory usage beyond the input batch. All rows are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from citeloom.evaluation.passages import compare_chunk_rules
from citeloom.functions import arrow
from citeloom.functions.pairs import iter_distance_matrices
from citeloom.indexes import text_index
from citeloom.models import embedders, tokenizers
from citeloom.models.calls import RetryPolicy
from citeloom.operators.chunking import ChunkConfig
from citeloom.operators.embedding import _embed_batch
from citeloom.plans.knowledge_base import KnowledgeBase, Locations
from citeloom.sources.datasets import read_folder_stream
from citeloom.streaming.chunking import chunk_file_stream
from citeloom.streaming.index_sync import apply_change_feed
from tests.support.comparing import collect_sorted_rows

N_ROWS = 4000
MAX_RESULT_BYTES = 2 << 20
CHUNK_RULE = ChunkConfig(tokenizers.WordTokenizer())
WIDE_EMBEDDER = embedders.HashingEmbedder(dimension=2048, batch_size=64)
ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def largest_result(monkeypatch, tmp_path_factory):
    """Return a callable that reports the size in bytes of the largest Arrow UDF output batch."""
    sizes_dir = tmp_path_factory.mktemp("results")
    original_arrow_udf = arrow_udf

    def instrumented_arrow_udf(func, return_type):
        def record_result_size(*arrays: pa.Array) -> pa.Array:
            result = func(*arrays)
            (sizes_dir / str(result.nbytes)).touch()
            return result

        return original_arrow_udf(record_result_size, return_type)

    monkeypatch.setattr(F, "arrow_udf", instrumented_arrow_udf)
    return lambda: max(int(size_file.name) for size_file in sizes_dir.iterdir())


@pytest.fixture
def texts(spark):
    return spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id", "string(10000 + id) AS content"
    )


@pytest.fixture
def files(texts):
    metadata_exprs = (
        "timestamp(0) AS modification_time",
        "bigint(length(content)) AS length",
    )
    return texts.selectExpr(
        "concat(id, '.txt') AS path", *metadata_exprs, "binary(content) AS content"
    )


@pytest.fixture
def base(spark, tmp_path):
    """Return a knowledge base whose parser expands each file to 1,000 times its size."""
    parsers = {"text": lambda content: [content.decode() * 1000]}
    return KnowledgeBase(
        spark, Locations.under(str(tmp_path / "base")), rule=CHUNK_RULE, parsers=parsers
    )


def test_changed_files_are_parsed_in_small_batches(base, files, largest_result):
    base.raw.append(files.withColumn("content", lit(b"x")))
    assert base.replace_changed_files(files) == N_ROWS
    assert base.chunks.read().filter("length(content) = 5000").count() == N_ROWS
    assert largest_result() < MAX_RESULT_BYTES


@pytest.mark.parametrize("chosen", [None, "77"])
def test_limit_batch_rows_respects_explicit_setting_and_restores_config(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_ROWS_KEY, chosen)
    with arrow.limit_batch_rows(session.range(1), 5):
        assert session.conf.get(ARROW_BATCH_ROWS_KEY) == (chosen or "5")
    assert session.conf.get(ARROW_BATCH_ROWS_KEY, None) == chosen


def test_files_for_catalog_views_are_parsed_in_small_batches(
    spark, base, files, largest_result
):
    base.name_tables("packed_files", "unpacked_chunks")
    base.raw.append(files)
    base.update_chunks()
    join_sql = "packed_files JOIN unpacked_chunks c ON path = url"
    assert collect_sorted_rows(
        spark.sql(f"SELECT sum(length(c.content)) FROM {join_sql}")
    ) == [(5000 * N_ROWS,)]
    assert largest_result() < MAX_RESULT_BYTES
    for name in ("packed_files", "unpacked_chunks"):
        spark.sql(f"DROP VIEW {name}")


@pytest.fixture
def traced_peak():
    """Yield a callable that reports peak bytes used by Python objects and NumPy arrays in the test process."""
    tracemalloc.start()
    yield lambda: tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()


def test_searched_vectors_are_upcast_in_small_batches(traced_peak):
    vectors = pa.table(
        {"embedding": arrow.to_lists(np.ones((30_000, 256), np.float32))}
    )
    query = pa.table({"embedding": arrow.to_lists(np.zeros((1, 256), np.float32))})
    assert (
        sum(
            (distances == 256).sum()
            for _, _, distances in iter_distance_matrices(query, vectors)
        )
        == 30_000
    )
    assert traced_peak() < 1.5 * vectors.nbytes


def test_streamed_files_are_parsed_in_small_batches(
    spark, base, files, tmp_path, largest_result
):
    files.write.parquet(input_dir := str(tmp_path / "inbox"))
    stream = read_folder_stream(spark, input_dir, "raw_files")
    chunk_file_stream(
        stream,
        base.chunks,
        base.failures,
        str(tmp_path / "done"),
        CHUNK_RULE,
        base.parsers,
    )
    assert base.chunks.read().filter("length(content) = 5000").count() == N_ROWS
    assert largest_result() < MAX_RESULT_BYTES


def test_embed_batch_holds_one_copy_of_vectors_with_duplicate_and_rejected_texts(
    traced_peak,
):
    values = [*map(str, range(N_ROWS)), None, "7", "too long", "", "too long", None]
    embedder = embedders.LengthLimitedEmbedder(WIDE_EMBEDDER, CHUNK_RULE.tokenizer, 1)
    baseline_bytes = pa.total_allocated_bytes()
    embedded = _embed_batch(pa.array(values), embedder, RetryPolicy(), "refusals")
    assert (
        traced_peak() + pa.total_allocated_bytes() - baseline_bytes
        < 1.5 * embedded.nbytes
    )

    vectors, errors = (column.to_pylist() for column in embedded[N_ROWS:].flatten())
    assert vectors == [
        None,
        WIDE_EMBEDDER.embed(["7"])[0].tolist(),
        None,
        None,
        None,
        None,
    ]
    assert [error is not None for error in errors] == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]


def test_apply_change_feed_embeds_in_small_batches(
    spark, texts, tmp_path, largest_result
):
    index = text_index.TextIndex.build(
        texts.limit(0), str(tmp_path / "index"), WIDE_EMBEDDER
    )
    feed_df = texts.selectExpr("*", "'insert' AS change_type", "1L AS commit_version")
    feed_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    apply_change_feed(
        index,
        read_folder_stream(spark, input_dir, "chunk_changes"),
        str(tmp_path / "done"),
    )
    assert index.entries().count() == N_ROWS
    assert largest_result() < MAX_RESULT_BYTES


def test_resumed_build_embeds_in_small_batches(texts, tmp_path, largest_result):
    settings = text_index.BuildSettings(chunks_per_commit=N_ROWS // 2)
    text_index.resume_build(
        texts, str(tmp_path), WIDE_EMBEDDER, pacing=settings, max_commits=1
    )
    index = text_index.TextIndex.build(texts, str(tmp_path), WIDE_EMBEDDER)
    assert index.entries().count() == N_ROWS
    assert largest_result() < MAX_RESULT_BYTES


def test_raw_table_is_parsed_in_small_batches(base, files, largest_result):
    base.raw.append(files)
    base.update_chunks()
    assert base.chunks.read().filter("length(content) = 5000").count() == N_ROWS
    assert largest_result() < MAX_RESULT_BYTES


def test_result_size_stays_bounded_with_multiple_chunk_configs(texts, largest_result):
    documents_df = texts.selectExpr(
        "id AS doc_id", "concat(repeat(content, 200), ' end') AS text"
    )
    questions_df = documents_df.limit(1).toDF("qid", "question")
    configs = [ChunkConfig(CHUNK_RULE.tokenizer, size, 0) for size in range(1, 6)]
    scores_df = compare_chunk_rules(
        questions_df, documents_df, configs, embedders.HashingEmbedder(16)
    )
    expected = [(1, 2 * N_ROWS), *((size, N_ROWS) for size in range(2, 6))]
    actual = collect_sorted_rows(scores_df, "chunk_size", "n_chunks", "hit_rate")
    assert actual == [(*counts, 1.0) for counts in expected]
    assert largest_result() < 1.25 * arrow.BATCH_BYTES
