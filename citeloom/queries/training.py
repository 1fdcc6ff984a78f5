"""Queries that train models on the dataset tables. Each saves its model before applying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from citeloom.evaluation.judgements import aggregate_judgements
from citeloom.learning.clustering import cluster_until_converged
from citeloom.learning.projection import Projection
from citeloom.learning.reranking import Reranker, build_hit_features
from citeloom.learning.topic_embedder import TopicEmbedder, compute_pair_distances
from citeloom.operators.hits import get_scored_hits
from citeloom.queries.inputs import Dataset
from citeloom.sources.datasets import VECTOR_DIMENSION
from citeloom.sources.scratch import materialize

REDUCED_DIMENSION = 32


def train_index_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk vector's cluster and distance to its centroid after convergence."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset.chunk_vectors()
    clusters = cluster_until_converged(vectors, VECTOR_DIMENSION)
    clusters.means.save(dataset.scratch("centroids"))
    return clusters.assign(vectors)


def reduce_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the chunk vectors onto the 32 components that preserve the most information."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset.chunk_vectors()
    projection = Projection.fit(vectors, VECTOR_DIMENSION, REDUCED_DIMENSION)
    projection.save(spark, dataset.scratch("projection"))
    return projection.apply(vectors).select(
        "id", posexplode("embedding").alias("slot", "value")
    )


def train_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each logged hit with a model trained without its question's labels."""
    dataset = Dataset(spark, data_dir)
    features = build_hit_features(
        get_scored_hits(dataset.table("search_hits")),
        dataset.table("questions"),
        dataset.spread("doc_chunks"),
        dataset.table("chunk_vectors"),
        VECTOR_DIMENSION,
    )
    features = materialize(features)
    reranker = Reranker.fit(features, dataset.table("relevance_labels"))
    reranker.save(spark, dataset.scratch("reranker"))
    return reranker.rank(features)


def train_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedder on the chunks only and return the distance of each labeled pair."""
    dataset = Dataset(spark, data_dir)
    chunks = dataset.spread("doc_chunks")
    embedder = TopicEmbedder.fit(chunks)
    embedder.save(spark, dataset.scratch("embedder"))
    pairs = aggregate_judgements(dataset.table("relevance_labels")).drop("grade")
    return compute_pair_distances(pairs, dataset.table("questions"), chunks, embedder)
