"""Tests for the initial index build from the chunk table and incremental sync from the change feed."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from citeloom.indexes.text_index import BuildSettings, TextIndex, resume_build
from citeloom.models.embedders import HashingEmbedder
from citeloom.queries import changes, upkeep
from citeloom.sources.datasets import CHUNK_SCHEMA
from tests.support import brute_force
from tests.support.comparing import collect_sorted_rows
from tests.support.datasets import read_rows
from tests.support.fakes import NO_BACKOFF_RETRIES, CallLog, RecordingEmbedder

CHUNKS = [(1, "a", 0, "leave days"), (2, "a", 1, "travel pay"), (3, None, None, "?!")]
FEED_SCHEMA = f"{CHUNK_SCHEMA}, change_type string, commit_version bigint"


@pytest.fixture
def log(tmp_path):
    return CallLog(tmp_path / "calls")


@pytest.fixture
def build(spark, tmp_path):
    def build_index(embedder, rows=CHUNKS):
        chunks_df = spark.createDataFrame(rows, CHUNK_SCHEMA)
        return TextIndex.build(
            chunks_df,
            str(tmp_path / "index"),
            embedder,
            pacing=BuildSettings(NO_BACKOFF_RETRIES),
        )

    return build_index


@pytest.mark.parametrize("key", [None, 1])
def test_build_rejects_null_or_duplicate_id(build, key):
    with pytest.raises(ValueError, match="unique"):
        build(HashingEmbedder(), [*CHUNKS, (key, "b", 0, "badge")])


@pytest.mark.parametrize(
    "other", [HashingEmbedder(name="other"), HashingEmbedder(dimension=8)]
)
def test_open_rejects_embedder_mismatch(spark, build, other):
    with pytest.raises(ValueError, match="built with"):
        TextIndex(spark, build(HashingEmbedder()).table.location, other)


def test_failed_build_cannot_be_opened_and_completed_build_is_reused(
    spark, build, log, tmp_path
):
    failing_embedder = RecordingEmbedder(CallLog(tmp_path / "failing"), is_down=True)
    with pytest.raises(PythonException):
        build(failing_embedder)
    with pytest.raises(FileNotFoundError):
        TextIndex(spark, str(tmp_path / "index"), failing_embedder)

    build(RecordingEmbedder(log))
    assert log.take() == ["?!", "leave days", "travel pay"]
    reused_index = build(RecordingEmbedder(log), [(9, "b", 0, "badge")])
    assert log.take() == []
    assert collect_sorted_rows(reused_index.entries(), "id") == [(1,), (2,)]


def test_build_and_sync_without_chunk_no_column(spark, tmp_path):
    chunks_df = spark.createDataFrame(CHUNKS, CHUNK_SCHEMA).drop("chunk_no")
    index = TextIndex.build(chunks_df, str(tmp_path), HashingEmbedder())
    feed_df = spark.createDataFrame([(9, "b", 0, "badge", "insert", 1)], FEED_SCHEMA)
    index.sync(feed_df.drop("chunk_no"))
    assert collect_sorted_rows(index.entries(), "id", "chunk_no") == [
        (1, None),
        (2, None),
        (9, None),
    ]


def test_duplicate_content_in_batch_is_embedded_once_and_indexed_separately(
    spark, log, tmp_path
):
    duplicates_df = spark.createDataFrame(
        [(chunk_id, "a", 0, "footer") for chunk_id in range(9)], CHUNK_SCHEMA
    )
    index = TextIndex.build(
        duplicates_df.coalesce(1), str(tmp_path / "index"), RecordingEmbedder(log)
    )
    assert (log.take(), index.entries().count()) == (["footer"], 9)


def test_sync_embeds_only_latest_changes_and_is_idempotent(spark, build, log):
    index = build(RecordingEmbedder(log))
    change_rows = [
        (1, "a", 0, "superseded", "update_postimage", 4),
        (1, "a", 0, "superseded", "update_preimage", 7),
        (1, "b", 0, "badge colour", "update_postimage", 7),
        (5, "c", 0, "short-lived", "insert", 5),
        (5, "c", 0, "short-lived", "delete", 6),
    ]
    feed_df = spark.createDataFrame(change_rows * 2, FEED_SCHEMA)
    log.take()
    assert index.sync(feed_df) == 2
    assert index.sync(feed_df) == 0
    assert log.take() == ["badge colour"]
    assert index.synced_version() == 7
    assert collect_sorted_rows(index.entries(), "id", "url") == [(1, "b"), (2, "a")]


def test_failed_sync_leaves_previous_index_searchable(spark, build, log):
    def get_top_hit_content(index):
        question_df = spark.createDataFrame(
            [(0, "leave")], "qid bigint, question string"
        )
        return index.search(question_df, k=1).first().content

    feed_df = spark.createDataFrame(
        [(1, "a", 0, "leave weeks", "insert", 1)], FEED_SCHEMA
    )
    healthy_index = build(RecordingEmbedder(log))
    failing_index = build(RecordingEmbedder(log, is_down=True))
    with pytest.raises(PythonException):
        failing_index.sync(feed_df)
    assert get_top_hit_content(healthy_index) == "leave days"
    healthy_index.sync(feed_df)
    assert get_top_hit_content(healthy_index) == "leave weeks"


def test_resumed_build_embeds_each_chunk_once(spark, log, tmp_path):
    chunks_df = spark.range(30).selectExpr("id", "string(id) AS content")
    location = str(tmp_path / "index")
    embedder = RecordingEmbedder(log)
    settings = BuildSettings(chunks_per_commit=10)
    assert not resume_build(
        chunks_df, location, embedder, pacing=settings, max_commits=1
    )
    with pytest.raises(FileNotFoundError):
        TextIndex(spark, location, embedder)
    first_run_texts = log.take()
    assert TextIndex.build(chunks_df, location, embedder).entries().count() == 30
    assert first_run_texts and sorted(map(int, first_run_texts + log.take())) == list(
        range(30)
    )


def test_rejections_are_recorded_and_unchanged_content_is_not_reembedded(
    spark, build, log
):
    index = build(
        RecordingEmbedder(log, refuses="travel pay"), [*CHUNKS, (4, "a", 2, "badge")]
    )
    change_rows = [
        (1, "moved", 0, "leave days", "insert", 1),
        (4, "a", 2, "travel pay", "insert", 1),
    ]
    assert log.take() == ["?!", "badge", "leave days"]
    assert (
        index.sync(spark.createDataFrame(change_rows, FEED_SCHEMA)),
        log.take(),
    ) == (2, [])
    assert collect_sorted_rows(index.entries(), "id", "url") == [(1, "moved")]
    assert collect_sorted_rows(index.statuses(), "id", "status", "phase", "error") == [
        (1, "indexed", "build", None),
        (2, "refused", "build", "RejectedRequest: refused"),
        (3, "no_vector", "build", None),
        (4, "refused", "sync", "RejectedRequest: refused"),
    ]
    assert build(RecordingEmbedder(log)).retry_refused() == 2
    assert collect_sorted_rows(index.entries(), "id") == [(1,), (2,), (4,)]


def test_text_that_crashes_healthy_embedder_is_marked_refused(spark, tmp_path):
    class CrashingEmbedder(HashingEmbedder):
        def embed(self, texts):
            assert "travel pay" not in texts
            return super().embed(texts)

    chunks_df = spark.createDataFrame(CHUNKS[:2], CHUNK_SCHEMA).coalesce(1)
    index = TextIndex.build(
        chunks_df,
        str(tmp_path),
        CrashingEmbedder(),
        pacing=BuildSettings(NO_BACKOFF_RETRIES),
    )
    assert collect_sorted_rows(index.statuses(), "id", "status") == [
        (1, "indexed"),
        (2, "refused"),
    ]


def test_resumed_build_and_sync_report_status_for_every_current_chunk(spark, data_dir):
    original_content_by_id = {
        row["id"]: row["content"] for row in read_rows(data_dir, "doc_chunks")
    }
    current_df = changes.chunk_history(spark, data_dir).filter("to_version IS NULL")
    expected = []
    for chunk_id, url, content in collect_sorted_rows(
        current_df, "id", "url", "content"
    ):
        is_refused = brute_force.count_pieces(content or "") > 512
        checksum = (
            0
            if is_refused
            else np.arange(1, 257) @ abs(brute_force.hashed_vector(content or ""))
        )
        status = "refused" if is_refused else "indexed" if checksum else "no_vector"
        phase = (
            None
            if content is None
            else "build" if original_content_by_id.get(chunk_id) == content else "sync"
        )
        expected.append((chunk_id, url, status, pytest.approx(checksum or None), phase))
    assert collect_sorted_rows(upkeep.resume_index_build(spark, data_dir)) == expected
