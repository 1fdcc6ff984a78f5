"""Maintenance of tables, the index and answers across document changes and model failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citeloom.indexes.text_index import BuildSettings, TextIndex, resume_build
from citeloom.models.chat import EchoModel
from citeloom.models.embedders import HashingEmbedder, LengthLimitedEmbedder
from citeloom.models.tokenizers import SubwordTokenizer
from citeloom.plans.answering import Assistant, open_answer_table
from citeloom.plans.knowledge_base import KnowledgeBase, Locations
from citeloom.queries.inputs import Dataset

MAX_EMBEDDED_TOKENS = 512
RETENTION_CUTOFF = "2024-01-01 00:00:00+00:00"


def resume_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's status after a resumed build and a sync, rejecting over-length texts."""
    dataset = Dataset(spark, data_dir)
    chunks = dataset.spread("doc_chunks")
    location = dataset.scratch("index")
    base_embedder = HashingEmbedder(batch_size=64)
    embedder = LengthLimitedEmbedder(
        base_embedder, SubwordTokenizer(), MAX_EMBEDDED_TOKENS
    )
    two_commit_settings = BuildSettings(chunks_per_commit=chunks.count() // 2 + 1)
    resume_build(chunks, location, embedder, pacing=two_commit_settings, max_commits=1)

    index = TextIndex.build(chunks, location, embedder)
    index.sync(dataset.table("chunk_changes"))
    return index.statuses().drop("error")


def refresh_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test answers after a sync, marked "kept" if the prompt is unchanged, else "new"."""
    dataset = Dataset(spark, data_dir)
    index = dataset.build_text_index()
    answers = open_answer_table(spark, dataset.scratch("answers"))

    def answer_questions() -> DataFrame:
        assistant = Assistant(
            index.search, EchoModel(), edition=str(index.synced_version())
        )
        assistant.answer_into(
            answers, dataset.table("test_questions").drop("embedding")
        )
        return answers.read()

    old_df = answer_questions().selectExpr(
        "qid", "sources AS old_sources", "request AS old_request"
    )
    index.sync(dataset.table("chunk_changes"))
    origin_expr = "if(request = old_request, 'kept', 'new') AS origin"
    joined_df = answer_questions().join(old_df, "qid")
    return joined_df.selectExpr(
        "qid", "question", "answer", "sources", "old_sources", origin_expr
    )


def delete_expired_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's chunks and index entries before and after deleting expired files."""
    dataset = Dataset(spark, data_dir)
    kb = KnowledgeBase(spark, Locations.under(dataset.scratch("knowledge-base")))
    kb.raw.append(dataset.table("raw_files"))
    kb.update_chunks()
    kb.update_index()

    before_df = kb.inventory().toDF(
        "path", "chunks_before", "entries_before", "was_loaded"
    )
    kb.withdraw(col("modification_time") < lit(RETENTION_CUTOFF).cast("timestamp"))
    return before_df.join(kb.inventory(), "path", "left").selectExpr(
        "path",
        "loaded IS NOT TRUE AS withdrawn",
        "chunks_before",
        "zeroifnull(n_chunks) AS chunks_after",
        "entries_before",
        "zeroifnull(n_entries) AS entries_after",
    )
