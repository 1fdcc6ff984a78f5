"""Tests that memory and scratch space stay bounded as inputs grow. All test data is synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit

from citeloom.evaluation import passages
from citeloom.functions import arrow
from citeloom.indexes import cell_index, text_index
from citeloom.learning.centroids import Centroids
from citeloom.learning.topic_embedder import TopicEmbedder
from citeloom.models import embedders
from citeloom.models.chat import EchoModel
from citeloom.models.tokenizers import WordTokenizer
from citeloom.operators.block_join import BlockLimits
from citeloom.operators.chunking import ChunkConfig
from citeloom.operators.embedding import embed
from citeloom.operators.extraction import extract_html_sections
from citeloom.operators.replies import generate
from citeloom.plans.knowledge_base import KnowledgeBase, Locations
from citeloom.sources import task_files
from citeloom.sources.datasets import read_folder_stream
from citeloom.streaming.chunking import chunk_file_stream
from citeloom.streaming.drain import run_foreach_batch
from citeloom.streaming.index_sync import apply_change_feed
from tests.support.comparing import collect_sorted_rows

N_TEXTS = 1600
MAX_PEAK_BYTES = 6 << 20
CHUNK_RULE = ChunkConfig(WordTokenizer())
EMBEDDER = embedders.HashingEmbedder()
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def python_peak(monkeypatch, tmp_path_factory):
    """Return a callable that reports the peak Python and NumPy bytes of any Arrow UDF batch."""
    peaks_dir = tmp_path_factory.mktemp("peaks")
    original_arrow_udf = arrow_udf

    def traced_udf(func, return_type):
        def traced(*arrays: pa.Array) -> pa.Array:
            # Warm up first so that module imports are excluded from the measurement.
            func(*(array[:1] for array in arrays))
            tracemalloc.start()
            result = func(*arrays)
            (peaks_dir / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()
            return result

        return original_arrow_udf(traced, return_type)

    monkeypatch.setattr(F, "arrow_udf", traced_udf)
    return lambda: max(int(peak_file.name) for peak_file in peaks_dir.iterdir())


@pytest.fixture
def texts(spark):
    """Return a single-partition DataFrame with 32 MB of distinct 101-word texts."""
    content_expr = "concat(id, repeat(concat(' ', repeat('x', 199)), 100)) AS content"
    return spark.range(N_TEXTS, numPartitions=1).selectExpr("id", content_expr)


def test_document_search_uses_bounded_memory(texts, python_peak):
    questions_df = texts.limit(1).toDF("qid", "question")
    documents_df = texts.toDF("doc_id", "text")
    hits_df = passages.search_documents(
        questions_df, documents_df, CHUNK_RULE, EMBEDDER, k=1
    )
    assert collect_sorted_rows(hits_df, "doc_id", "distance") == [(0, 0.0)]
    assert python_peak() < MAX_PEAK_BYTES


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 8), ("16MB", 16)])
def test_arrow_batch_size_defaults_to_8mb_unless_configured(spark, chosen, megabytes):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    if chosen:
        session.conf.set(ARROW_BATCH_BYTES_KEY, chosen)
    df = session.range(N_TEXTS, numPartitions=1).selectExpr("repeat('x', 20000)")
    assert (
        max(
            collect_sorted_rows(
                arrow.map_batches(df, measure_batch_sizes, "size bigint")
            )
        )[0]
        >> 20
        == megabytes
    )


def test_slices_cover_all_rows_without_splitting_values():
    values = pa.array(["a", "b" * 2 * arrow.SLICE_BYTES, None, *[""] * 5000])
    slices = [values[row_slice] for row_slice in arrow.iter_slices_by_bytes(values)]
    assert pa.concat_arrays(slices) == values
    assert len(slices[0]) == 2 and max(map(len, slices)) == arrow.MAX_SLICE_ROWS
    assert list(arrow.iter_slices_by_bytes(values[:0])) == []


def test_answer_generation_uses_bounded_memory(texts, python_peak):
    replies_df = generate(texts.toDF("qid", "prompt"), EchoModel(), max_tokens=1)
    assert collect_sorted_rows(replies_df, "qid", "error") == [
        (qid, None) for qid in range(N_TEXTS)
    ]
    assert python_peak() < MAX_PEAK_BYTES


def test_stream_starts_with_8mb_arrow_batch_size(spark, tmp_path):
    def record_batch_size(batch_df):
        batch_sizes.append(batch_df.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None))

    batch_sizes = []
    input_dir = str(tmp_path / "inbox")
    spark.range(1).write.parquet(input_dir)
    run_foreach_batch(
        read_folder_stream(spark.newSession(), input_dir, "doc_chunks"),
        str(tmp_path / "done"),
        record_batch_size,
    )
    assert batch_sizes == [str(8 << 20)]


@pytest.fixture
def base(spark, tmp_path):
    return KnowledgeBase(
        spark, Locations.under(str(tmp_path / "base")), EMBEDDER, CHUNK_RULE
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


def test_replacing_files_uses_bounded_memory(base, files, python_peak):
    base.raw.append(files.withColumn("content", lit(b"An old version.")))
    assert base.replace_changed_files(files) == N_TEXTS
    assert base.chunks.read().filter("length(content) > 20000").count() == N_TEXTS
    assert python_peak() < MAX_PEAK_BYTES


def test_indexing_folder_uses_bounded_memory(base, tmp_path, python_peak):
    (tmp_path / "folder").mkdir()
    for i in range(320):
        (tmp_path / "folder" / f"{i}.txt").write_text(str(i) + f" {'x' * 249}" * 400)
    assert base.refresh(str(tmp_path / "folder"), "*.txt").table.read().count() == 320
    assert python_peak() < MAX_PEAK_BYTES


def test_read_matching_rows_filters_without_prefetching(tmp_path):
    vectors = arrow.to_lists(np.ones((40_000, 256), np.float32))
    table = pa.table(
        {"embedding": vectors, "cell": np.arange(40_000, dtype=np.int32) // 1000}
    )
    pq.write_table(table, tmp_path / "cells", row_group_size=15_000)
    requested_cells = [3, 14, *range(30, 50)]
    actual_cells = []
    baseline_bytes = pa.total_allocated_bytes()
    for batch in task_files.read_matching_rows(
        (tmp_path / "cells").as_uri(), "cell", requested_cells, 500
    ):
        assert pa.total_allocated_bytes() - baseline_bytes < MAX_PEAK_BYTES
        actual_cells += batch["cell"].to_pylist()
    assert actual_cells == np.repeat(requested_cells[:12], 1000).tolist()


@pytest.fixture
def grid_points(spark):
    """Return small-integer vectors with many tied distances, spread over seven documents."""
    points = np.random.default_rng(0).integers(1, 5, (1500, 6)).astype(np.float32)
    df = spark.createDataFrame(
        pa.table({"id": range(len(points)), "embedding": list(points)})
    )
    return df.withColumn("url", expr("string(id % 7)"))


@pytest.fixture
def written_rows(spark, monkeypatch):
    """Record the row count of each Parquet table written during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, location):
        original_write(writer, location)
        row_counts.append(spark.read.parquet(location).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_large_query_set_is_not_replicated_per_region(
    grid_points, tmp_path, written_rows
):
    index = cell_index.CellIndex.build(grid_points, str(tmp_path), 6)
    update_expr = "if(id % 2 = 0, NULL, reverse(embedding)) AS embedding"
    index.update(grid_points.filter("id < 200").selectExpr("id", update_expr))
    queries_df = grid_points.withColumnRenamed("id", "qid")
    hits_df = index.search(
        queries_df, limits=BlockLimits(query_rows=200, candidate_rows=100)
    )
    assert collect_sorted_rows(hits_df) == collect_sorted_rows(index.search(queries_df))
    assert max(written_rows) <= 1500


def test_fitted_embedder_is_independent_of_batch_size(spark):
    def fit_and_get_name(batch_size):
        session = spark.newSession()
        session.conf.set(ARROW_BATCH_BYTES_KEY, batch_size)
        content_expr = "concat_ws(' ', id % 7, id % 11, id % 31, id % 53) AS content"
        chunks_df = session.range(1500, numPartitions=1).selectExpr(content_expr)
        return TopicEmbedder.fit(chunks_df, n_topics=4, passes=1).name

    assert fit_and_get_name("1KB") == fit_and_get_name("64MB")


def test_stream_chunking_uses_bounded_memory(spark, base, files, tmp_path, python_peak):
    files.write.parquet(str(tmp_path / "inbox"))
    stream_df = read_folder_stream(spark, str(tmp_path / "inbox"), "raw_files")
    chunk_file_stream(
        stream_df, base.chunks, base.failures, str(tmp_path / "done"), CHUNK_RULE
    )
    assert base.chunks.read().count() == N_TEXTS
    assert python_peak() < MAX_PEAK_BYTES


def test_embedding_uses_bounded_memory_and_keeps_vectors_aligned_with_rows(
    texts, python_peak
):
    embedded = embed(texts, "content", EMBEDDER).toArrow()
    vectors = EMBEDDER.embed(embedded["content"].to_pylist()).astype(np.float32)
    expected = [vector.tolist() if vector.any() else None for vector in vectors]
    assert embedded["embedding"].to_pylist() == expected
    assert python_peak() < MAX_PEAK_BYTES


def test_applying_change_feed_uses_bounded_memory(spark, texts, tmp_path, python_peak):
    index = text_index.TextIndex.build(
        texts.limit(0), str(tmp_path / "index"), EMBEDDER
    )
    feed_df = texts.selectExpr("*", "'insert' AS change_type", "1L AS commit_version")
    feed_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    apply_change_feed(
        index,
        read_folder_stream(spark, input_dir, "chunk_changes"),
        str(tmp_path / "done"),
    )
    assert index.table.read().count() == N_TEXTS
    assert python_peak() < MAX_PEAK_BYTES


def test_resumed_build_with_rejected_texts_uses_bounded_memory(
    texts, tmp_path, python_peak
):
    chunks_df = texts.withColumn(
        "content", expr("concat(content, if(id % 700 = 9, ' more', ''))")
    )
    embedder = embedders.LengthLimitedEmbedder(EMBEDDER, WordTokenizer(), 101)
    two_commit_settings = text_index.BuildSettings(chunks_per_commit=N_TEXTS // 2)
    text_index.resume_build(
        chunks_df, str(tmp_path), embedder, pacing=two_commit_settings, max_commits=1
    )
    statuses_df = text_index.TextIndex.build(
        chunks_df, str(tmp_path), embedder
    ).statuses()
    assert collect_sorted_rows(statuses_df.filter("status = 'refused'"), "id") == [
        (9,),
        (709,),
        (1409,),
    ]
    assert python_peak() < MAX_PEAK_BYTES


def test_cell_ranking_processes_vectors_in_bounded_batches(spark):
    def count_points(points):
        return np.zeros((len(points), 1), int), np.full(
            (len(points), 1), float(len(points))
        )

    vectors_df = spark.range(6000, numPartitions=1).selectExpr(
        "array_repeat(1F, 256) AS embedding"
    )
    ranked_df = Centroids(spark, [np.ones((1, 256))]).rank(
        vectors_df, 1, lambda *_: count_points
    )
    batch_sizes = collect_sorted_rows(ranked_df.selectExpr("distances[0] AS n_points"))
    assert len(batch_sizes) == 6000 and max(batch_sizes) <= (1024,)


def test_cross_group_neighbour_search_avoids_cogroup_replication(grid_points, capsys):
    limits = BlockLimits(query_rows=200, candidate_rows=100)
    neighbours_df = cell_index.find_cross_group_neighbours(
        grid_points, "url", 6, n_probe=99, limits=limits
    )
    neighbours_df.explain()
    assert "FlatMapCoGroups" not in capsys.readouterr().out

    points = arrow.to_matrix(grid_points.toArrow()["embedding"])
    ids = np.arange(1500)
    distances = np.square(points[:, None] - points).sum(axis=2)
    distances[ids[:, None] % 7 == ids % 7] = np.inf
    expected = distances.argsort(axis=1, kind="stable")[:, :4].ravel().tolist()
    assert [
        row[2] for row in collect_sorted_rows(neighbours_df, "id", "rank", "related_id")
    ] == expected


def test_raw_table_chunking_uses_bounded_memory(base, files, python_peak):
    base.raw.append(files)
    base.update_chunks()
    assert base.chunks.read().count() == N_TEXTS
    assert python_peak() < MAX_PEAK_BYTES


def test_html_section_extraction_uses_bounded_memory(texts, python_peak):
    pages_df = texts.selectExpr("content", "concat('<p>', content, '</p>') AS html")
    assert extract_html_sections(pages_df).filter("text = content").count() == N_TEXTS
    assert python_peak() < MAX_PEAK_BYTES


def test_comparing_chunk_configs_uses_bounded_memory(texts, python_peak):
    questions_df = texts.limit(1).selectExpr("id AS qid", "'0' AS question")
    configs = [CHUNK_RULE, ChunkConfig(CHUNK_RULE.tokenizer, 60, 0)]
    scores_df = passages.compare_chunk_rules(
        questions_df, texts.toDF("doc_id", "text"), configs, EMBEDDER
    )
    assert collect_sorted_rows(scores_df, "chunk_size", "n_chunks") == [
        (60, 2 * N_TEXTS),
        (500, N_TEXTS),
    ]
    assert python_peak() < MAX_PEAK_BYTES
