"""Queries that update the chunk table incrementally and read its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.operators import changes
from citeloom.plans.knowledge_base import KnowledgeBase, Locations
from citeloom.queries.inputs import Dataset
from citeloom.sources.chunk_table import CHUNK_COLUMNS, ChunkTable
from citeloom.sources.files import get_latest_arrivals


def merge_staged_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged documents into a scratch copy of the chunk table and return its rows."""
    data = Dataset(spark, data_dir)
    existing_chunks = data.table("doc_chunks")
    table = ChunkTable(spark, data.scratch("chunks"))
    table.append(existing_chunks)
    table.merge_documents(data.table("staged_chunks"))
    old_ids = existing_chunks.select("id", col("id").alias("old_id"))
    return (
        table.chunks()
        .join(old_ids, "id", "left")
        .select("id", "old_id", *changes.CHUNK_VALUE_COLUMNS)
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that merging the staged documents would produce."""
    data = Dataset(spark, data_dir)
    return changes.diff_documents(data.table("doc_chunks"), data.table("staged_chunks"))


def net_chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change for each chunk, flagging those that need a new embedding."""
    data = Dataset(spark, data_dir)
    return changes.compute_net_changes(
        data.table("doc_chunks"), data.table("chunk_changes")
    )


def chunk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each chunk, for looking up content as of a given commit."""
    data = Dataset(spark, data_dir)
    return changes.build_chunk_history(
        data.table("doc_chunks"), data.table("chunk_changes")
    )


def rechunk_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rechunk the files that were redelivered with different content and return all chunks."""
    data = Dataset(spark, data_dir)
    knowledge_base = KnowledgeBase(
        spark, Locations.under(data.scratch("knowledge-base"))
    )
    knowledge_base.raw.append(data.table("raw_files"))
    knowledge_base.update_chunks()
    initial_version = knowledge_base.raw.state().version
    knowledge_base.replace_changed_files(get_latest_arrivals(data.table("file_drops")))
    is_replaced = col("raw_batch_no") > initial_version
    return knowledge_base.chunks.read().select(
        *CHUNK_COLUMNS, is_replaced.alias("replaced")
    )
