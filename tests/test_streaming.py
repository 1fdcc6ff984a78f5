"""Tests for streaming jobs with restarts, late data and duplicates. All rows are synthetic."""

import shutil
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_diff

from citeloom.indexes.text_index import TextIndex
from citeloom.models.embedders import HashingEmbedder
from citeloom.plans.answering import Assistant, open_answer_table
from citeloom.plans.knowledge_base import KnowledgeBase, Locations
from citeloom.queries import indexing_sql
from citeloom.queries.inputs import Dataset
from citeloom.sources.datasets import CHUNK_SCHEMA, RAW_SCHEMA, read_folder_stream
from citeloom.streaming.answers import answer_question_stream
from citeloom.streaming.chunking import BATCH_BYTES_PER_CORE, chunk_new_files
from citeloom.streaming.drain import run_foreach_batch
from citeloom.streaming.index_sync import apply_change_feed
from citeloom.streaming.latency import open_latency_table, track_latency
from citeloom.streaming.usage import track_usage, open_usage_table
from tests.support.comparing import assert_matches_sql, collect_sorted_rows
from tests.support.datasets import (
    START_TIME,
    read_rows,
    make_response_body,
    write_table,
)
from tests.support.fakes import CallLog, RecordingModel


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a table's source directory and opens a stream on it."""
    file_counter = count()

    def write_and_open_stream(table_name, rows):
        write_table(
            tmp_path / table_name / f"{next(file_counter)}.parquet", table_name, rows
        )
        return read_folder_stream(spark, str(tmp_path / table_name), table_name)

    return write_and_open_stream


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def time_after_start(**offset):
    return START_TIME + timedelta(**offset)


def test_failed_batch_is_reprocessed_after_restart(deliver, checkpoint):
    def fail(batch_df):
        raise OSError("stopped")

    processed_rows = []
    with pytest.raises(StreamingQueryException):
        run_foreach_batch(deliver("benchmark", [(1, "a")]), checkpoint, fail)
    for rows in ([(2, "b")], []):
        run_foreach_batch(
            deliver("benchmark", rows),
            checkpoint,
            lambda batch_df: processed_rows.extend(collect_sorted_rows(batch_df)),
        )
    assert processed_rows == [(1, "a"), (2, "b")]


def test_stream_with_trigger_interval_processes_newly_arrived_files(
    deliver, checkpoint
):
    def process_batch(batch_df):
        processed_rows.extend(collect_sorted_rows(batch_df))
        if len(processed_rows) == 2:
            raise InterruptedError("enough")
        deliver("benchmark", [(2, "b")])

    processed_rows = []
    with pytest.raises(StreamingQueryException, match="enough"):
        run_foreach_batch(
            deliver("benchmark", [(1, "a")]),
            checkpoint,
            process_batch,
            every="100 milliseconds",
        )
    assert processed_rows == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("batch_bytes_per_core", [1, BATCH_BYTES_PER_CORE])
def test_keeps_chunks_for_latest_file_version_only(
    spark, tmp_path, batch_bytes_per_core
):
    def make_files_df(**text_by_path):
        rows = [
            (path, START_TIME, len(text), text.encode())
            for path, text in text_by_path.items()
        ]
        return spark.createDataFrame(rows, RAW_SCHEMA)

    kb = KnowledgeBase(spark, Locations.under(str(tmp_path)))
    kb.raw.append(make_files_df(a="old", b="other"))
    kb.raw.merge(make_files_df(a="new"))
    stream_args = (kb.raw, kb.chunks, kb.failures, kb.locations.checkpoint)
    chunk_new_files(*stream_args, kb.rule, batch_bytes_per_core=batch_bytes_per_core)
    assert collect_sorted_rows(kb.chunks.read(), "url", "content") == [
        ("a", "new"),
        ("b", "other"),
    ]


def test_out_of_order_changes_produce_same_index_as_single_sync(
    spark, odd_data, deliver, checkpoint
):
    index = Dataset(spark, odd_data).build_text_index()
    changes = [tuple(row.values()) for row in read_rows(odd_data, "chunk_changes")]
    changes.sort(key=lambda row: (row[5], row[4]), reverse=True)
    for batch in (changes[:40], changes[30:90], changes[90:]):
        apply_change_feed(index, deliver("chunk_changes", batch), checkpoint)
    entries_df = index.checked_entries().drop("batch_no")
    assert_matches_sql(entries_df, indexing_sql.SYNCED_ENTRIES, odd_data)

    state = index.table.state()
    apply_change_feed(index, deliver("chunk_changes", []), f"{checkpoint}-lost")
    assert index.table.state() == state


def test_duplicate_question_does_not_call_model_again(
    spark, deliver, checkpoint, tmp_path
):
    chunks_df = spark.createDataFrame(
        [(1, "a", 0, "leave"), (2, "b", 0, "pay")], CHUNK_SCHEMA
    )
    index = TextIndex.build(chunks_df, str(tmp_path / "index"), HashingEmbedder())
    call_log = CallLog(tmp_path / "calls")
    answer_table = open_answer_table(spark, str(tmp_path / "answers"))
    assistant = Assistant(
        index.search, RecordingModel(call_log), k=1, template="{question}"
    )

    first_question = (1, START_TIME, "leave?", None)
    late_question = (2, time_after_start(days=-400), "pay?", None)
    for rows in ([first_question], [first_question, late_question], [late_question]):
        answer_question_stream(
            assistant, deliver("questions", rows), answer_table, checkpoint
        )
    assert call_log.take() == ["leave?", "pay?"]
    assert collect_sorted_rows(answer_table.read(), "qid", "sources") == [
        (1, "a-0"),
        (2, "b-0"),
    ]


def test_usage_counts_late_and_duplicate_calls_exactly_once(
    spark, deliver, checkpoint, tmp_path
):
    usage = {"prompt_tokens": 10, "completion_tokens": 2}
    truncated_call = (
        1,
        1,
        time_after_start(minutes=59),
        200,
        make_response_body("a", "length", model="m", usage=usage),
    )
    late_call = (
        2,
        1,
        START_TIME,
        200,
        make_response_body(None, model="m", usage=usage),
    )
    timed_out_call = (1, 2, time_after_start(days=30), None, None)
    usage_table = open_usage_table(spark, str(tmp_path / "usage"))
    track_usage(
        deliver("chat_replies", [truncated_call, truncated_call, timed_out_call]),
        usage_table,
        checkpoint,
    )
    # Resuming from this checkpoint copy replays the next batch, simulating a crash just before commit.
    shutil.copytree(checkpoint, f"{checkpoint}-behind")
    track_usage(
        deliver("chat_replies", [late_call, truncated_call]), usage_table, checkpoint
    )
    track_usage(deliver("chat_replies", []), usage_table, f"{checkpoint}-behind")

    hour_offset = timestamp_diff("HOUR", lit(START_TIME), "hour_start")
    assert collect_sorted_rows(
        usage_table.read().withColumn("hour_start", hour_offset).drop("batch_no")
    ) == [
        (0, "m", 2, 1, 1, 20, 4),
        (720, "unknown", 1, 1, 0, 0, 0),
    ]


def test_max_lateness_drops_only_calls_older_than_watermark(
    spark, deliver, checkpoint, tmp_path
):
    usage_table = open_usage_table(spark, str(tmp_path / "usage"))
    for days in ([30], [1, 29]):
        calls = [(day, 1, time_after_start(days=day), None, None) for day in days]
        track_usage(
            deliver("chat_replies", calls),
            usage_table,
            checkpoint,
            max_lateness="7 days",
        )
    assert collect_sorted_rows(
        usage_table.read().select(F.day("hour_start"), "n_calls")
    ) == [(30, 1), (31, 1)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_latency_uses_earliest_valid_reply_regardless_of_arrival_order(
    spark, deliver, checkpoint, tmp_path
):
    def run_latency_job(qids, replies):
        questions_df = deliver(
            "questions", [(qid, START_TIME, "?", None) for qid in qids]
        )
        track_latency(
            questions_df, deliver("chat_replies", replies), latency_table, checkpoint
        )
        return dict(collect_sorted_rows(latency_table.read(), "qid", "latency_ms"))

    def make_reply(qid, attempt, status=200, **offset):
        return (
            qid,
            attempt,
            time_after_start(**offset),
            status,
            make_response_body("text"),
        )

    latency_table = open_latency_table(spark, str(tmp_path / "latencies"))
    early_replies = [
        make_reply(1, 2, seconds=9),
        make_reply(3, 1, microseconds=1999),
        make_reply(99, 1, days=50),
    ]
    assert run_latency_job([1, 2], early_replies) == {1: 9000, 2: None}
    invalid_replies = [
        make_reply(4, 1, seconds=-1),
        make_reply(4, 2, 500),
        make_reply(4, 3, minutes=10, microseconds=1),
    ]
    assert run_latency_job([1, 3, 4], invalid_replies) == {
        1: 9000,
        2: None,
        3: 1,
        4: None,
    }
    assert (
        run_latency_job(
            [], [make_reply(2, 1, minutes=10), make_reply(1, 3, minutes=10)]
        )[2]
        == 600_000
    )
    assert run_latency_job([], [make_reply(1, 1, seconds=0)]) == {
        1: 0,
        2: 600_000,
        3: 1,
        4: None,
    }
    assert latency_table.read().count() == 4
