"""Scan a directory for document files and ingest each one into the raw table exactly once."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, md5, substr

from citeloom.operators.instalments import split_into_batches
from citeloom.operators.relational import first_per_group
from citeloom.sources import storage
from citeloom.sources.datasets import RAW_SCHEMA
from citeloom.sources.scratch import materialize, materialize_and_count, scratch_scope
from citeloom.sources.tables import KeyedTable

PDF_GLOB = "*.pdf"
FILES_PER_COMMIT = 100_000

_BYTES_PER_TASK = 128 << 20
_SPLITS_PER_LISTING_TASK = 1_000

# Spark pushes file metadata predicates down to the file listing, before opening any file.
_FILE_KEY_EXPR = "md5(_metadata.file_path)"


class RawTable(KeyedTable):
    """One row per ingested file, with a content hash so comparisons don't read the content."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, f"{RAW_SCHEMA}, content_md5 string", key=["path"]
        )

    def withdrawals(self) -> DataFrame:
        """Materialize each deleted ``path`` with its latest deletion batch as ``withdrawn_in``."""
        tombstones_by_path = self.log().filter("deleted").groupBy("path")
        return materialize(
            tombstones_by_path.agg(F.max("batch_no").alias("withdrawn_in"))
        )

    def without_withdrawn(self, versions_df: DataFrame) -> DataFrame:
        """Drop the rows whose ``path`` was deleted after their ``raw_batch_no``."""
        joined_df = versions_df.join(self.withdrawals(), "path", "left")
        return joined_df.filter("raw_batch_no > zeroifnull(withdrawn_in)").drop(
            "withdrawn_in"
        )

    def _commit(self, df: DataFrame, metadata: dict[str, Any], replaces: bool) -> int:
        if "content" in df.columns:
            df = df.withColumn("content_md5", md5("content"))
        return super()._commit(df, metadata, replaces)


def scan_files(
    spark: SparkSession,
    source_dir: str,
    pattern: str = PDF_GLOB,
    recursive: bool = True,
) -> DataFrame:
    """Read files whose name matches the glob ``pattern``, with paths relative to ``source_dir``.

    Skips empty files, and files and directories whose name starts with "_" or ".".
    """
    # Always list recursively. Otherwise partition discovery would treat a subdirectory such as
    # "year=2024" as a partition and ignore its sibling files.
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    relative_path = substr(
        "path", lit(len(storage.qualify_path(spark, source_dir)) + 2)
    )
    files_df = reader.load(source_dir, format="binaryFile").select(
        relative_path.alias("path"),
        col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
    exclude_regex = r"(^|/)[_.]" if recursive else r"^[_.]|/"
    return files_df.filter((col("length") > 0) & ~col("path").rlike(exclude_regex))


def ingest_new_files(
    raw_table: RawTable,
    source_dir: str,
    pattern: str = PDF_GLOB,
    recursive: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
) -> int:
    """Append files whose path has never been in the raw table, and return the file count.

    The table itself tracks what has been ingested, so an interrupted load is safe to rerun and
    deleted files are not re-ingested. Only the file listing is anti-joined with the table. New
    files are then read in batches of about ``files_per_commit``, so no other file is opened and
    file content is never shuffled.
    """
    files_df = scan_files(raw_table.spark, source_dir, pattern, recursive)
    parallelism = raw_table.spark.sparkContext.defaultParallelism
    listing_df = files_df.selectExpr("path", "length", f"{_FILE_KEY_EXPR} AS key")
    # A scan assigns few files per task, however small they are. Coalesce to avoid small outputs.
    n_tasks = max(
        parallelism, listing_df.rdd.getNumPartitions() // _SPLITS_PER_LISTING_TASK
    )
    with scratch_scope():
        unmatched_df = listing_df.coalesce(n_tasks).join(
            raw_table.log(), "path", "left_anti"
        )
        new_df, n_new = materialize_and_count(unmatched_df.drop("path"))
        for batch_df, _ in (
            split_into_batches(new_df, n_new, files_per_commit, "key") if n_new else ()
        ):
            lengths, keys = batch_df.toArrow().to_pydict().values()
            selected_df = files_df.filter(
                f"{_FILE_KEY_EXPR} IN ({', '.join(map(repr, ['', *keys]))})"
            )
            raw_table.append(
                selected_df.coalesce(max(parallelism, sum(lengths) // _BYTES_PER_TASK))
            )
    return n_new


def get_latest_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Deduplicate a file arrival log, keeping the latest row per path by ``arrived_at``."""
    return first_per_group(arrivals_df, ["path"], [desc("arrived_at")]).drop(
        "arrived_at"
    )
