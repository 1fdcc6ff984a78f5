"""Tests for folder scanning and exactly-once file ingestion."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, unix_seconds

from citeloom.operators.relational import preview
from citeloom.sources.files import (
    FILES_PER_COMMIT,
    RawTable,
    ingest_new_files,
    scan_files,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.files import write_files

MATCHING_FILES = ["a b#1%20 (é)+[x].pdf", "a.pdf"]
NESTED_FILES = ["sub/d.pdf", "year=2024/e.pdf"]
IGNORED_FILES = [
    "B.PDF",
    "c.pdf.bak",
    "_h.pdf",
    "_k=v.pdf",
    ".h.pdf",
    "_tmp/f.pdf",
    ".git/g.pdf",
]


def test_scan_finds_non_hidden_files_matching_glob(spark, tmp_path):
    files = {
        path: path.encode() for path in MATCHING_FILES + NESTED_FILES + IGNORED_FILES
    }
    folder = write_files(tmp_path / "my files", {**files, "empty.pdf": b""})
    os.utime(f"{folder}/a.pdf", (86_400, 86_400))

    scanned_df = scan_files(spark, folder + "/")
    expected = [
        (path, len(files[path]), files[path]) for path in MATCHING_FILES + NESTED_FILES
    ]
    assert collect_sorted_rows(scanned_df, "path", "length", "content") == expected
    assert scanned_df.agg(F.min(unix_seconds("modification_time"))).first()[0] == 86_400
    assert collect_sorted_rows(scan_files(spark, folder, recursive=False), "path") == [
        (p,) for p in MATCHING_FILES
    ]
    assert collect_sorted_rows(scan_files(spark, folder, "*.bak"), "path") == [
        ("c.pdf.bak",)
    ]


@pytest.mark.parametrize("files_per_commit", [FILES_PER_COMMIT, 1])
def test_each_path_is_ingested_once(spark, tmp_path, files_per_commit):
    def ingest(files):
        folder = write_files(tmp_path / "files", files)
        for path in files:
            os.utime(f"{folder}/{path}", (0, 0))
        raw_table = RawTable(spark, str(tmp_path / "raw"))
        return ingest_new_files(raw_table, folder, files_per_commit=files_per_commit)

    assert ingest({}) == 0
    assert ingest({"a.pdf": b"first", "b.pdf": b""}) == 1
    assert (
        ingest(
            {"a.pdf": b"changed", "b.pdf": b"filled", "it's.pdf": b"c", "x/d.pdf": b"d"}
        )
        == 2
    )
    assert ingest({}) == 0
    raw_df = RawTable(spark, str(tmp_path / "raw")).read()
    ingested = collect_sorted_rows(
        raw_df.selectExpr("path", "content", "least(batch_no, 2)")
    )
    assert ingested == [
        ("a.pdf", b"first", 1),
        ("b.pdf", b"filled", 2),
        ("it's.pdf", b"c", 2),
    ]
    assert [row.path for row in preview(raw_df, 2, [desc("length")]).collect()] == [
        "b.pdf",
        "a.pdf",
    ]


@pytest.mark.parametrize("files_per_commit", [FILES_PER_COMMIT, 1])
def test_incremental_ingest_reads_only_new_files(spark, tmp_path, files_per_commit):
    raw_table = RawTable(spark, str(tmp_path / "raw"))
    folder = write_files(tmp_path / "files", {"old.pdf": b"old"})
    ingest_new_files(raw_table, folder)
    # Write a deliberately invalid checksum so that any further read of the old file fails.
    write_files(
        tmp_path / "files",
        {".old.pdf.crc": b"crc\0\0\0\2\0\0\0\0\0", "new.pdf": b"new"},
    )
    write_files(tmp_path / "files", {"newer.pdf": b"newer"})
    assert ingest_new_files(raw_table, folder, files_per_commit=files_per_commit) == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_files(spark, folder).collect()
