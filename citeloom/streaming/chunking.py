"""Streaming ingestion of files into the chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, md5

from citeloom.functions.arrow import limit_batch_rows
from citeloom.operators.chunking import ChunkConfig, chunk_files
from citeloom.operators.relational import lookup_join, spread
from citeloom.parsers import Parsers
from citeloom.sources.chunk_table import ChunkTable, FailureTable
from citeloom.sources.files import RawTable
from citeloom.sources.scratch import materialize, materialize_and_count, observe_metrics
from citeloom.streaming.drain import run_foreach_batch

# About ten minutes of parsing per micro-batch, which bounds the work lost if a job is interrupted.
BATCH_BYTES_PER_CORE = 2 << 30

# Files are often compressed, so a byte limit doesn't bound the text a worker extracts from them.
FILES_PER_ARROW_BATCH = 128


def chunk_new_files(
    raw_table: RawTable,
    chunks: ChunkTable,
    failures: FailureTable,
    checkpoint: str,
    rule: ChunkConfig,
    parsers: Parsers | None = None,
    batch_bytes_per_core: int = BATCH_BYTES_PER_CORE,
) -> None:
    """Parse and chunk the rows added to the raw table since the last run, then stop.

    Unreadable files are recorded in ``failures`` with their error. A readable new version of a file
    replaces the previous version's chunks. Chunks of already stored versions are dropped and
    deleted files are skipped, so neither a replayed batch nor a lost checkpoint adds a chunk or
    changes an id.
    """

    def process_batch(batch_df: DataFrame) -> None:
        last_override = raw_table.state().last_override
        versions_df = spread(batch_df, "path").withColumnRenamed(
            "batch_no", "raw_batch_no"
        )
        if last_override:
            versions_df = raw_table.without_withdrawn(versions_df)
        if replaced_batch_no := chunks.state().facts.get("replaced_batch"):
            versions_df = versions_df.filter(col("raw_batch_no") != replaced_batch_no)
        _chunk_and_store_versions(
            versions_df, chunks, failures, rule, parsers, last_override
        )

    batch_bytes = batch_bytes_per_core * raw_table.spark.sparkContext.defaultParallelism
    run_foreach_batch(
        raw_table.read_stream(batch_bytes).filter("NOT deleted"),
        checkpoint,
        process_batch,
    )


def chunk_file_stream(
    files: DataFrame,
    chunks: ChunkTable,
    failures: FailureTable,
    checkpoint: str,
    rule: ChunkConfig,
    parsers: Parsers | None = None,
    every: str | None = None,
) -> None:
    """Like ``chunk_new_files``, for any stream that delivers each ``path`` and ``content`` once."""

    def process_batch(batch_df: DataFrame) -> None:
        version_columns = {"content_md5": md5("content"), "raw_batch_no": lit(1)}
        versions_df = spread(batch_df, "path").withColumns(version_columns)
        _chunk_and_store_versions(
            versions_df, chunks, failures, rule, parsers, last_override=0
        )

    run_foreach_batch(files, checkpoint, process_batch, every)


def store_replacement_chunks(
    chunks: ChunkTable, new_chunks_df: DataFrame, raw_batch_no: int
) -> None:
    """Store the chunks for an entire raw table batch, and mark that batch for the stream to skip."""
    versioned_df = chunks.with_new_ids(
        new_chunks_df.withColumn("raw_batch_no", lit(raw_batch_no))
    )
    chunks.append(
        _compute_chunk_changes(versioned_df, chunks.read()), replaced_batch=raw_batch_no
    )


def _chunk_and_store_versions(
    versions_df: DataFrame,
    chunks: ChunkTable,
    failures: FailureTable,
    rule: ChunkConfig,
    parsers: Parsers | None,
    last_override: int,
) -> None:
    files_df = versions_df.select("path", "content", "content_md5", "raw_batch_no")
    parsed_df, observation = observe_metrics(
        chunk_files(files_df, rule, parsers),
        oldest_version="min(raw_batch_no)",
        n_failed="count(error)",
        n_chunks="count(content)",
    )
    with limit_batch_rows(parsed_df, FILES_PER_ARROW_BATCH):
        parsed_df = chunks.with_new_ids(parsed_df)
    if observation.get["n_failed"]:
        failures.record(parsed_df)
    if observation.get["n_chunks"]:
        last_chunked_batch_no = chunks.state().highest.get("raw_batch_no", 0)
        is_insert_only = observation.get["oldest_version"] > max(
            last_chunked_batch_no, last_override
        )
        new_chunks_df = parsed_df.filter(isnotnull("content"))
        chunks.append(
            new_chunks_df
            if is_insert_only
            else _compute_chunk_changes(new_chunks_df, chunks.read())
        )


def _compute_chunk_changes(new_chunks_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the inserts and deletes that keep only the latest version of each incoming file."""
    versions_df = new_chunks_df.groupBy("url").agg(
        F.min("raw_batch_no").alias("earliest"), F.max("raw_batch_no").alias("arriving")
    )
    versions_df, observation = observe_metrics(
        versions_df, n_superseded="count_if(earliest < arriving)"
    )
    incoming_df = materialize(versions_df).drop("earliest")
    existing_df, n_existing = materialize_and_count(
        stored_df.drop("content", "batch_no").join(incoming_df, "url")
    )
    if n_existing == 0 and observation.get["n_superseded"] == 0:
        return new_chunks_df

    up_to_date_df = (
        existing_df.filter("raw_batch_no >= arriving").select("url").distinct()
    )
    changed_df = incoming_df.join(up_to_date_df, "url", "left_anti")
    inserts_df = lookup_join(new_chunks_df, changed_df, "url").filter(
        "raw_batch_no = arriving"
    )
    deletes_df = existing_df.filter("zeroifnull(raw_batch_no) < arriving")
    return inserts_df.withColumn("deleted", lit(False)).unionByName(
        deletes_df.withColumn("deleted", lit(True)), allowMissingColumns=True
    )
