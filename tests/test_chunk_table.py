"""Tests for id generation and for merging new document versions into the chunk table."""

from collections import Counter

import pytest

from citeloom.operators.identity import assign_ids
from citeloom.queries import changes, chunks
from citeloom.sources.chunk_table import ChunkTable
from citeloom.sources.datasets import CHUNK_SCHEMA
from tests.support.comparing import collect_sorted_rows
from tests.support.datasets import read_rows

STAGED_SCHEMA = "url string, chunk_no int, content string"


@pytest.mark.parametrize("taken", [[], [-5], [2**63 - 1], [-(2**63), 0, 2**63 - 3]])
def test_generated_ids_do_not_collide_at_bigint_bounds(spark, taken):
    supplied_ids = [None] * 30 + [2, 2, 9]
    input_df = spark.createDataFrame(
        list(enumerate(supplied_ids)), "place int, id bigint"
    )
    existing_df = spark.createDataFrame([(value,) for value in taken], "id bigint")
    assigned_df = assign_ids(input_df, existing_df)
    ids = [value for _, value in collect_sorted_rows(assigned_df)]
    assert ids[30:] == [2, 2, 9]
    assert len(set(ids[:30]) - {None, 2, 9, *taken}) == 30
    assert [
        value for _, value in collect_sorted_rows(assigned_df.repartition(3))
    ] == ids


def test_staged_chunks_keep_supplied_id_or_get_unused_id(spark, data_dir):
    staged = {
        (r["url"], r["chunk_no"], r["id"]) for r in read_rows(data_dir, "staged_chunks")
    }
    used_ids = {row["id"] for row in read_rows(data_dir, "doc_chunks")} | {
        row[2] for row in staged
    }
    result = collect_sorted_rows(chunks.assign_chunk_ids(spark, data_dir))
    assert Counter(row[:3] for row in result) == Counter(staged)
    assert all(
        assigned == supplied
        for *_, supplied, assigned in result
        if supplied is not None
    )
    generated_ids = [assigned for *_, supplied, assigned in result if supplied is None]
    assert len(set(generated_ids) - used_ids) == len(generated_ids)


def test_merge_replaces_whole_documents_and_keeps_lowest_ids(spark, data_dir):
    existing = sorted(read_rows(data_dir, "doc_chunks"), key=lambda row: -row["id"])
    min_id_by_key = {(row["url"], row["chunk_no"]): row["id"] for row in existing}
    staged = {
        (r["url"], r["chunk_no"]): r["content"]
        for r in read_rows(data_dir, "staged_chunks")
    }
    staged_urls = {url for url, _ in staged}
    expected = [
        tuple(row.values()) for row in existing if row["url"] not in staged_urls
    ]
    expected += [
        (min_id_by_key.get(key), *key, content) for key, content in staged.items()
    ]

    merged = collect_sorted_rows(changes.merge_staged_chunks(spark, data_dir))
    assert Counter(row[1:] for row in merged) == Counter(expected)
    assert all(new_id == old_id for new_id, old_id, *_ in merged if old_id is not None)
    inserted_ids = [new_id for new_id, old_id, *_ in merged if old_id is None]
    assert len(set(inserted_ids) - {None, *(row["id"] for row in existing)}) == len(
        inserted_ids
    )


def test_merge_is_idempotent_and_never_reuses_deleted_ids(spark, tmp_path):
    def merge(*contents):
        staged = [("a", chunk_no, content) for chunk_no, content in enumerate(contents)]
        table = ChunkTable(spark, str(tmp_path))
        return table.merge_documents(spark.createDataFrame(staged, STAGED_SCHEMA))

    table = ChunkTable(spark, str(tmp_path))
    table.append(
        spark.createDataFrame([(1, "a", 0, "one"), (50, "a", 1, "two")], CHUNK_SCHEMA)
    )
    assert merge("ONE") == 2
    assert merge("ONE") == 0
    feed = collect_sorted_rows(
        table.change_feed(after=1), "id", "content", "change_type", "commit_version"
    )
    assert feed == [(1, "ONE", "update_postimage", 2), (50, None, "delete", 2)]

    assert merge("ONE", "two") == 1
    unchanged_row, inserted_row = collect_sorted_rows(table.chunks())
    assert unchanged_row == (1, "a", 0, "ONE") and inserted_row[0] > 50


def test_rechunks_only_readable_changed_files(spark, odd_data):
    original_rows = collect_sorted_rows(chunks.project_chunks(spark, odd_data))
    rechunked_df = changes.rechunk_changed_files(spark, odd_data)
    assert collect_sorted_rows(
        rechunked_df.filter("replaced"), "url", "chunk_no", "content"
    ) == [
        ("a.pdf", 0, "Leave is 30 days."),
        ("hr/cut.pdf", 0, "Found again."),
    ]
    unchanged_rows = collect_sorted_rows(
        rechunked_df.filter("NOT replaced"), "url", "chunk_no", "content"
    )
    assert unchanged_rows == [row for row in original_rows if row[0] != "a.pdf"]
    assert (
        rechunked_df.select("id").dropna().distinct().count() == len(unchanged_rows) + 2
    )
