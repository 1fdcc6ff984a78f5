"""Queries that retrieve relevant chunks for each question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.evaluation.passages import search_documents
from citeloom.functions.vectors import filter_valid_vectors
from citeloom.indexes.cell_index import CellIndex, find_cross_group_neighbours
from citeloom.indexes.compressed_index import CompressedIndex
from citeloom.learning.topic_embedder import TopicEmbedder
from citeloom.models.embedders import HashingEmbedder
from citeloom.models.tokenizers import WordTokenizer
from citeloom.operators import keywords
from citeloom.operators.chunking import ChunkConfig
from citeloom.operators.grouping import group_similar
from citeloom.operators.neighbours import (
    DEFAULT_HITS,
    nearest,
    nearest_diverse,
    nearest_groups,
    within_distance,
)
from citeloom.operators.relational import filter_url_like
from citeloom.plans.answering import make_cell_retriever
from citeloom.queries.chunks import PDF_URL_PATTERN
from citeloom.queries.inputs import Dataset
from citeloom.sources.datasets import VECTOR_DIMENSION

CLOSE_CHUNK_DISTANCE = 0.5
SAME_QUESTION_DISTANCE = 0.1
FUSED_LIST_LENGTH = 20


def retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the four nearest chunks for each test question's text from a persisted index."""
    data = Dataset(spark, data_dir)
    hits = data.build_text_index().search(data.table("test_questions"))
    return hits.select("qid", "rank", "id", "url", "content", "distance")


def retrieve_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test question's hits after an index sync, along with their previous ranks."""
    data = Dataset(spark, data_dir)
    index = data.build_text_index()
    questions = data.table("test_questions")
    old_ranks = index.search(questions).select(
        "qid", "id", col("rank").alias("old_rank")
    )
    index.sync(data.table("chunk_changes"))
    synced_hits = index.search(questions).join(old_ranks, ["qid", "id"], "left")
    return synced_hits.select("qid", "rank", "id", "url", "distance", "old_rank")


def retrieve_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the approximate top four current chunks for each logged question's text.

    The chunks are indexed with an embedder fitted on them, then partitioned into cells. Both the
    text index and the cell index are synced with the change feed, and the search probes only a
    few of the cells.
    """
    data = Dataset(spark, data_dir)
    embedder = TopicEmbedder.fit(data.spread("doc_chunks"))
    location = data.scratch("cells")
    text_index = data.build_text_index(embedder)
    CellIndex.mirror(text_index.table, location, embedder.dimension)

    text_index.sync(data.table("chunk_changes"))
    cell_index = CellIndex.mirror(text_index.table, location, embedder.dimension)
    retriever = make_cell_retriever(
        cell_index, text_index.table.read(), embedder=embedder
    )
    hits = retriever(data.questions(), DEFAULT_HITS)
    return hits.select("qid", "rank", "id", "url", "content", "distance")


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four nearest chunk vectors for each test question using exact kNN search."""
    data = Dataset(spark, data_dir)
    return nearest(data.test_vectors(), data.chunk_vectors())


def knn_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top four chunk vectors for each logged question using a cell index."""
    data = Dataset(spark, data_dir)
    index = CellIndex.build(
        data.chunk_vectors(), data.scratch("index"), VECTOR_DIMENSION
    )
    return index.search(filter_valid_vectors(data.table("questions"), VECTOR_DIMENSION))


def knn_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top four chunks per test question using 32-byte compressed vectors."""
    data = Dataset(spark, data_dir)
    index = CompressedIndex.build(
        data.chunk_vectors(), data.scratch("index"), VECTOR_DIMENSION
    )
    return index.search(data.test_vectors(), data.table("chunk_vectors"))


def knn_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four nearest chunks for each test question, pre-filtered to PDF files."""
    data = Dataset(spark, data_dir)
    return nearest(
        data.test_vectors(), filter_url_like(data.sourced_vectors(), PDF_URL_PATTERN)
    )


def knn_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all chunk vectors within ``CLOSE_CHUNK_DISTANCE`` of each test question."""
    data = Dataset(spark, data_dir)
    return within_distance(
        data.test_vectors(), data.chunk_vectors(), CLOSE_CHUNK_DISTANCE
    )


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four nearest documents for each test question.

    Hits are grouped by document so that one long document cannot dominate the results.
    """
    data = Dataset(spark, data_dir)
    document_hits = nearest_groups(data.test_vectors(), data.sourced_vectors(), "url")
    return document_hits.select("qid", "rank", "url", "id", "distance")


def retrieve_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve four hits for each test question, balancing relevance and diversity."""
    data = Dataset(spark, data_dir)
    return nearest_diverse(data.test_vectors(), data.chunk_vectors())


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top four chunks for each test question by keyword relevance."""
    data = Dataset(spark, data_dir)
    return keywords.keyword_search(
        data.table("test_questions"), data.spread("doc_chunks")
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve four hits for each test question by fusing keyword and vector search rankings."""
    data = Dataset(spark, data_dir)
    questions = data.table("test_questions")
    chunks = data.spread("doc_chunks")
    vectors = data.chunk_vectors().join(data.table("doc_chunks"), "id", "left_semi")
    return keywords.fuse_rankings(
        keyword=keywords.keyword_search(questions, chunks, FUSED_LIST_LENGTH),
        vector=nearest(data.test_vectors(), vectors, FUSED_LIST_LENGTH),
    )


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the plain-text documents and find the four nearest chunks per benchmark passage."""
    data = Dataset(spark, data_dir)
    config = ChunkConfig(WordTokenizer())
    return search_documents(
        data.passages(), data.spread("documents"), config, HashingEmbedder()
    )


def related_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each chunk's four approximate nearest neighbours in other documents."""
    vectors = Dataset(spark, data_dir).sourced_vectors()
    return find_cross_group_neighbours(vectors, "url", VECTOR_DIMENSION)


def group_similar_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate logged questions so that each group can share one answer."""
    questions = Dataset(spark, data_dir).table("questions")
    return group_similar(questions, VECTOR_DIMENSION, SAME_QUESTION_DISTANCE)
