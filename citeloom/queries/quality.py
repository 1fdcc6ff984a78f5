"""Queries that report document usage and evaluate retrieval quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.evaluation import judgements, passages, recall, reports
from citeloom.models.embedders import HashingEmbedder
from citeloom.models.tokenizers import WordTokenizer
from citeloom.operators.chunking import ChunkConfig
from citeloom.operators.hits import get_scored_hits, get_valid_hits
from citeloom.queries.inputs import Dataset
from citeloom.sources.datasets import VECTOR_DIMENSION

MAX_COVERAGE_DISTANCE = 0.9
CHUNK_SETTINGS = ((125, 12), (250, 25), (500, 0), (500, 50), (1000, 100))
PROBE_COUNTS = (1, 2, 4, 8, 16, 32)


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each document appears in the top hits, including unused documents."""
    data = Dataset(spark, data_dir)
    return reports.summarize_source_usage(data.table("doc_chunks"), data.top_hits())


def stale_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top hits whose chunk had been deleted or edited by the time the question was asked."""
    data = Dataset(spark, data_dir)
    chunks = data.table("doc_chunks")
    change_feed = data.table("chunk_changes")
    return reports.find_stale_hits(
        data.table("questions"), data.top_hits(), chunks, change_feed
    )


def question_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each normalized question was asked and how often it had no close hit."""
    data = Dataset(spark, data_dir)
    valid_hits = get_valid_hits(data.table("search_hits"), data.table("doc_chunks"))
    return reports.summarize_question_coverage(
        data.table("questions"), valid_hits, MAX_COVERAGE_DISTANCE
    )


def retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate@k for k = 1 to 4. A document is relevant if it contains the passage."""
    data = Dataset(spark, data_dir)
    config = ChunkConfig(WordTokenizer())
    return passages.hit_rate(
        data.passages(), data.spread("documents"), config, HashingEmbedder()
    )


def chunk_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index size and hit rate across several chunk sizes and overlaps."""
    data = Dataset(spark, data_dir)
    tokenizer = WordTokenizer()
    configs = [
        ChunkConfig(tokenizer, size, overlap) for size, overlap in CHUNK_SETTINGS
    ]
    documents = data.spread("documents")
    return passages.compare_chunk_rules(
        data.passages(), documents, configs, HashingEmbedder()
    )


def graded_retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, reciprocal rank and nDCG of the logged hits for each judged question."""
    data = Dataset(spark, data_dir)
    return judgements.compute_ranking_metrics(
        data.top_hits(), data.table("relevance_labels")
    )


def index_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell index's recall and fraction of vectors scanned for each probe count."""
    data = Dataset(spark, data_dir)
    vectors = data.chunk_vectors()
    return recall.compute_recall_curve(
        data.test_vectors(), vectors, VECTOR_DIMENSION, PROBE_COUNTS
    )


def tune_distance_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distance threshold that maximizes F1 on the judged hits."""
    data = Dataset(spark, data_dir)
    hits = get_scored_hits(data.table("search_hits"))
    return judgements.find_best_threshold(hits, data.table("relevance_labels"))
