"""Queries that split text into chunks and inspect the chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.evaluation.reports import summarize_chunk_sizes
from citeloom.functions.text import word_count
from citeloom.models.tokenizers import SubwordTokenizer, WordTokenizer
from citeloom.operators import chunking, relational
from citeloom.operators.chunking import ChunkConfig
from citeloom.operators.extraction import extract_text
from citeloom.operators.identity import assign_ids
from citeloom.operators.long_documents import chunk_sections
from citeloom.queries.inputs import Dataset
from citeloom.sources.chunk_table import ChunkTable

PDF_URL_PATTERN = "%.pdf"


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into sentences, which define the candidate chunk boundaries."""
    return chunking.split_sentences(Dataset(spark, data_dir).spread("documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subword tokens and words in each chunk."""
    n_tokens = chunking.token_count("content", SubwordTokenizer())
    chunks = Dataset(spark, data_dir).spread("doc_chunks")
    return chunks.select(
        "id", n_tokens.alias("n_tokens"), word_count("content").alias("n_words")
    )


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into chunks of at most 500 words, overlapping by up to 50."""
    documents = Dataset(spark, data_dir).spread("documents")
    return chunking.chunk_texts(documents, ChunkConfig(WordTokenizer()))


def chunk_text_subword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into chunks of at most 500 subword tokens, overlapping by up to 50."""
    documents = Dataset(spark, data_dir).spread("documents")
    return chunking.chunk_texts(documents, ChunkConfig(SubwordTokenizer()))


def explode_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw file's chunk array into one row per chunk, with position and token count."""
    texts = extract_text(Dataset(spark, data_dir).spread("raw_files"))
    chunks_col = chunking.chunk_list("text", ChunkConfig(SubwordTokenizer()))
    return chunking.explode_chunks(texts.select("url", chunks_col.alias("chunks")))


def project_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the raw files' chunks to the chunk table's input schema, dropping file metadata."""
    files = Dataset(spark, data_dir).spread("raw_files")
    return chunking.project_chunks(
        chunking.chunk_files(files, ChunkConfig(SubwordTokenizer()))
    )


def chunk_parsed_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk an external parser's sections into a new chunk table and return its rows."""
    data = Dataset(spark, data_dir)
    table = ChunkTable(spark, data.scratch("chunks"))
    table.insert(
        chunk_sections(data.table("doc_sections"), ChunkConfig(SubwordTokenizer()))
    )
    return table.chunks()


def assign_chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged chunk its supplied ID, falling back to a generated, unused ID."""
    data = Dataset(spark, data_dir)
    staged = data.table("staged_chunks").selectExpr(
        "url", "chunk_no", "id AS supplied_id", "id"
    )
    return assign_ids(staged.distinct(), data.table("doc_chunks"))


def filter_url_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chunks from PDF files."""
    return relational.filter_url_like(
        Dataset(spark, data_dir).table("doc_chunks"), PDF_URL_PATTERN
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten PDF chunks by ID, for spot-checking a load."""
    return relational.preview(filter_url_like(spark, data_dir), 10, order_by=["id"])


def chunk_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize chunk sizes per folder to estimate embedding cost and detect oversized chunks."""
    return summarize_chunk_sizes(
        Dataset(spark, data_dir).spread("doc_chunks"), ChunkConfig(SubwordTokenizer())
    )
