"""Schemas and readers for the tables in a dataset directory, each stored as ``<name>.parquet``.

================  ===========================================================================
raw_files         Files ingested so far, one row per ``path``
file_drops        Later file arrivals in the document directory; a path may appear repeatedly
doc_sections      Uncleaned sections from an external parser
doc_chunks        Snapshot of the chunk table before the first commit in ``chunk_changes``
staged_chunks     Complete, newly chunked documents; ``id`` is null unless set by the producer
chunk_changes     Change feed of the chunk table
chunk_vectors     Chunk embeddings from an external embedding model
questions         Question log, with embeddings from the same model
test_questions    Fixed set of questions for testing search and answer generation
search_hits       Candidates logged by a search service for ``questions``
relevance_labels  Human grades for some hits: 0 irrelevant, 1 related, 2 answers the question
chat_replies      Raw chat model responses, one row per call
documents         Plain-text documents
benchmark         Passages, some of which appear verbatim in ``documents``
pages             Raw web pages
================  ===========================================================================

Logs may contain duplicate or out-of-order rows. Texts and vectors may be null or malformed, and an
id may reference a row that doesn't exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.sources.tables import UNLIMITED_FILE_AGE

VECTOR_DIMENSION = 128

RAW_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
CHUNK_SCHEMA = "id bigint, url string, chunk_no int, content string"

SCHEMAS = {
    "raw_files": RAW_SCHEMA,
    "file_drops": f"{RAW_SCHEMA}, arrived_at timestamp",
    "doc_sections": "url string, section_no int, text string",
    "doc_chunks": CHUNK_SCHEMA,
    "staged_chunks": "url string, chunk_no int, content string, id bigint",
    "chunk_changes": (
        f"{CHUNK_SCHEMA}, change_type string, commit_version bigint, commit_time timestamp"
    ),
    "chunk_vectors": "id bigint, embedding array<float>",
    "questions": "qid bigint, asked_at timestamp, question string, embedding array<float>",
    "test_questions": "qid bigint, question string, embedding array<float>",
    "search_hits": "qid bigint, id bigint, distance double",
    "relevance_labels": "qid bigint, id bigint, grade int",
    "chat_replies": "qid bigint, attempt int, received_at timestamp, http_status int, body string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a dataset directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_folder_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, using the schema of table ``name``.

    Files are processed regardless of their modification time.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source_dir)
