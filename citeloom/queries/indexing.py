"""Queries that embed chunks and build, sync and audit the vector index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull, lit, posexplode

from citeloom.evaluation.reports import audit_vectors
from citeloom.functions.vectors import vector_check
from citeloom.indexes.text_index import TextIndex
from citeloom.models.configured import get_embedder
from citeloom.models.embedders import HashingEmbedder
from citeloom.operators.embedding import embed
from citeloom.plans.inference import embed_cached
from citeloom.queries.inputs import Dataset
from citeloom.sources.datasets import VECTOR_DIMENSION


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero components of each chunk's feature-hashed embedding."""
    embedded = embed(
        Dataset(spark, data_dir).spread("doc_chunks"), "content", HashingEmbedder()
    )
    components = embedded.select("id", posexplode("embedding").alias("slot", "value"))
    return components.filter(col("value") != 0)


def embed_with_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk with the session's model and return the cached vector's checksum or error.

    See ``citeloom.models.configured`` for how to configure the model.
    """
    data = Dataset(spark, data_dir)
    embedder = get_embedder(spark)
    return embed_cached(
        data.table("doc_chunks"), data.scratch("vectors"), embedder
    ).select(
        "id",
        lit(embedder.name).alias("model"),
        array_size("embedding").alias("dimension"),
        vector_check().alias("vector_check"),
        isnotnull("error").alias("failed"),
        "error",
    )


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index over the chunk table and return its entries. The build is idempotent."""
    data = Dataset(spark, data_dir)
    index = data.build_text_index()
    reopened_index = TextIndex.build(
        data.table("doc_chunks"), index.table.location, index.embedder
    )
    return reopened_index.checked_entries().drop("batch_no")


def sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chunk table's change feed to the index and return the resulting entries."""
    data = Dataset(spark, data_dir)
    index = data.build_text_index()
    index.sync(data.table("chunk_changes"))
    return index.checked_entries().drop("batch_no")


def audit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, orphaned or invalid exported vectors that would cause wrong search results."""
    data = Dataset(spark, data_dir)
    return audit_vectors(
        data.table("doc_chunks"), data.table("chunk_vectors"), VECTOR_DIMENSION
    )
