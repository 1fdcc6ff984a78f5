"""End-to-end RAG pipeline, from a folder of files to cited answers.

Stages keep their state only in tables and checkpoints. Each is incremental and resumable: a rerun
does only the remaining work, whether new files arrived or the previous run was interrupted.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, count_if, isnotnull, md5

from citeloom.functions.prompts import DEFAULT_TEMPLATE
from citeloom.functions.arrow import limit_batch_rows
from citeloom.indexes.cell_index import CellIndex
from citeloom.indexes.text_index import TextIndex
from citeloom.models.chat import MAX_REPLY_TOKENS, ChatModel
from citeloom.models.embedders import Embedder, HashingEmbedder
from citeloom.models.tokenizers import SubwordTokenizer
from citeloom.operators.chunking import ChunkConfig, chunk_files
from citeloom.operators.instalments import split_into_batches
from citeloom.operators.neighbours import DEFAULT_HITS
from citeloom.operators.relational import top_per_group
from citeloom.parsers import Parsers
from citeloom.plans.answering import (
    Assistant,
    ProbeCount,
    Retriever,
    open_answer_table,
    make_cell_retriever,
)
from citeloom.sources.chunk_table import ChunkTable, FailureTable
from citeloom.sources.files import (
    FILES_PER_COMMIT,
    PDF_GLOB,
    RawTable,
    ingest_new_files,
)
from citeloom.sources.scratch import materialize, materialize_and_count, scratch_scope
from citeloom.streaming.chunking import (
    FILES_PER_ARROW_BATCH,
    chunk_new_files,
    store_replacement_chunks,
)

# Chunk IDs are arbitrary, so break distance ties by URL and chunk position first.
_TIE_BREAKERS = ("url", "chunk_no", "id")


@dataclass(frozen=True)
class Locations:
    """Storage paths for a knowledge base's tables, streaming checkpoint and two indexes."""

    raw: str
    chunks: str
    failures: str
    checkpoint: str
    index: str
    cells: str
    answers: str

    @classmethod
    def under(cls, root: str, index_name: str = "default") -> Locations:
        """Build all paths under a single root directory.

        Indexes with different names, such as one per embedder, share the raw and chunk tables.
        """
        root = root.rstrip("/")
        base_paths = {field.name: f"{root}/{field.name}" for field in fields(cls)}
        index_paths = {
            name: f"{base_paths[name]}/{index_name}"
            for name in ("index", "cells", "answers")
        }
        return cls(**base_paths | index_paths)


class KnowledgeBase:
    """Manages the tables of a document collection, creating them if they don't exist."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        embedder: Embedder = HashingEmbedder(),
        rule: ChunkConfig | None = None,
        parsers: Parsers | None = None,
    ):
        self.spark = spark
        self.locations = locations
        self.embedder = embedder
        self.rule = rule or ChunkConfig(SubwordTokenizer())
        self.parsers = parsers
        self.raw = RawTable(spark, locations.raw)
        self.chunks = ChunkTable(spark, locations.chunks)
        self.failures = FailureTable(spark, locations.failures)

    def refresh(
        self, folder: str, pattern: str = PDF_GLOB, recursive: bool = False
    ) -> TextIndex:
        """Ingest, chunk and index the files in ``folder`` whose paths are new."""
        ingest_new_files(self.raw, folder, pattern, recursive)
        self.update_chunks()
        return self.update_index()

    def update_chunks(self) -> None:
        """Chunk the rows added to the raw table since the last run."""
        checkpoint = self.locations.checkpoint
        chunk_new_files(
            self.raw, self.chunks, self.failures, checkpoint, self.rule, self.parsers
        )

    def update_index(self) -> TextIndex:
        """Build the index if it doesn't exist, then sync it from the chunk table's change feed."""
        latest_version = self.chunks.last_commit()
        index = TextIndex.build(
            self.chunks.chunks(), self.locations.index, self.embedder, latest_version
        )
        if (synced_version := index.synced_version()) < latest_version:
            index.sync(self.chunks.change_feed(after=synced_version))
        return index

    def replace_changed_files(self, files: DataFrame) -> int:
        """Update and re-chunk ingested files whose content changed; return the number replaced.

        ``files`` has the raw table's columns and one row per path. Unknown paths and unchanged
        files are ignored. Each remaining file is parsed once. If parsing fails, the failure is
        recorded and the previous version is kept.
        """
        with scratch_scope():
            paths, n_changed = materialize_and_count(self._changed_paths(files))
            batches = (
                split_into_batches(paths, n_changed, FILES_PER_COMMIT, "path")
                if n_changed
                else ()
            )
            incoming = files.drop("content_md5")
            return sum(
                self._replace(incoming.join(broadcast(batch), "path"))
                for batch, _ in batches
            )

    def _replace(self, changed_files: DataFrame) -> int:
        self.update_chunks()
        changed_files = materialize(changed_files)
        new_versions = changed_files.select("path", "content", "content_md5")
        with limit_batch_rows(new_versions, FILES_PER_ARROW_BATCH):
            parsed = materialize(chunk_files(new_versions, self.rule, self.parsers))
        self.failures.record(parsed)
        failed_paths = parsed.filter(isnotnull("error")).selectExpr("url AS path")
        n_replaced = self.raw.merge(
            changed_files.join(broadcast(failed_paths), "path", "left_anti")
        )
        if n_replaced:
            new_chunks = parsed.dropna(subset="content")
            store_replacement_chunks(
                self.chunks, new_chunks, self.raw.state().last_override
            )
        return n_replaced

    def _changed_paths(self, files: DataFrame) -> DataFrame:
        """Return the paths whose content changed, excluding versions that already failed to parse.

        Only hashes are compared, to avoid reading stored content or shuffling incoming content.
        """
        incoming = materialize(
            files.select("path", md5("content").alias("content_md5"))
        )
        existing = self.raw.read().selectExpr("path", "content_md5 AS loaded_md5")
        failed = self.failures.read().withColumnRenamed("url", "path")
        changed = incoming.join(existing, "path").filter("content_md5 <> loaded_md5")
        return changed.drop("loaded_md5").join(
            failed, ["path", "content_md5"], "left_anti"
        )

    def withdraw(self, condition: Column) -> int:
        """Soft-delete the raw rows matching ``condition``, with their chunks and index entries.

        Returns the number of files deleted. Nothing is parsed or embedded, and the next call
        completes an interrupted delete. Later ingestion skips these paths, even if the files are
        still in the folder. Earlier batches stay on disk, but queries no longer see deleted rows.
        """
        matched_files = self.raw.read().filter(condition)
        n_files = self.raw.append(matched_files.selectExpr("path", "true AS deleted"))
        with scratch_scope():
            tombstones = self.raw.withdrawals().withColumnRenamed("path", "url")
            matched_chunks = self.chunks.read().join(tombstones, "url")
            stale_chunks = matched_chunks.filter(
                "zeroifnull(raw_batch_no) < withdrawn_in"
            )
            self.chunks.append(
                stale_chunks.selectExpr("id", "url", "chunk_no", "true AS deleted")
            )
        self.update_index()
        return n_files

    def inventory(self) -> DataFrame:
        """Return ``n_chunks``, ``n_entries`` in the index and a ``loaded`` flag per ``path``."""
        tagged_paths = (
            self.chunks.read().selectExpr("url AS path", "'chunk' AS kind"),
            self.index().entries().selectExpr("url", "'entry'"),
            self.raw.read().selectExpr("path", "'file'"),
        )
        kind = col("kind")
        return (
            reduce(DataFrame.union, tagged_paths)
            .groupBy("path")
            .agg(
                count_if(kind == "chunk").alias("n_chunks"),
                count_if(kind == "entry").alias("n_entries"),
                bool_or(kind == "file").alias("loaded"),
            )
        )

    def name_tables(self, raw_name: str, chunks_name: str) -> None:
        """Register the current rows of the raw and chunk tables under these names for SQL."""
        self.raw.name_as(raw_name)
        self.chunks.name_as(chunks_name)

    def compact(self) -> None:
        """Compact the chunk, failure and index tables into one batch each to speed up reads."""
        for table in (self.chunks, self.failures, self.index().table):
            table.compact()

    def index(self) -> TextIndex:
        """Open the text index, which must already be built."""
        return TextIndex(self.spark, self.locations.index, self.embedder)

    def retriever(self, n_probe: ProbeCount = None) -> Retriever:
        """Return an exact retriever, or an approximate one that searches ``n_probe`` index cells.

        "auto" tunes the number of cells to reach 95% recall. The cell index is built on first use
        and kept in sync with the text index afterwards.
        """
        index = self.index()
        if n_probe is None:
            return partial(index.search, ties=_TIE_BREAKERS)
        cell_index = CellIndex.mirror(
            index.table, self.locations.cells, self.embedder.dimension
        )
        search = make_cell_retriever(
            cell_index, index.table.read(), n_probe, self.embedder
        )
        return lambda questions, k: top_per_group(
            search(questions, k), ["qid"], ["distance", *_TIE_BREAKERS], k
        )

    def answer(
        self,
        questions: DataFrame,
        model: ChatModel,
        k: int = DEFAULT_HITS,
        template: str = DEFAULT_TEMPLATE,
        n_probe: ProbeCount = None,
        max_tokens: int = MAX_REPLY_TOKENS,
    ) -> DataFrame:
        """Answer (``qid``, ``question``) rows using the existing index.

        Successful answers are cached, so a rerun regenerates them only if the prompt, model or
        ``max_tokens`` has changed.
        """
        retriever_version = (
            f"{self.index().table.state().highest.get('batch_no')} {n_probe}"
        )
        retriever = self.retriever(n_probe)
        assistant = Assistant(
            retriever, model, k, template, max_tokens, edition=retriever_version
        )
        answers = open_answer_table(self.spark, self.locations.answers)
        assistant.answer_into(answers, questions.select("qid", "question"))
        stored = answers.read().drop("request", "basis", "batch_no")
        return stored.join(questions.select("qid").distinct(), "qid", "left_semi")


def answer_from_files(
    folder: str,
    questions: DataFrame,
    locations: Locations,
    embedder: Embedder,
    model: ChatModel,
    n_probe: ProbeCount = None,
    max_tokens: int = MAX_REPLY_TOKENS,
) -> DataFrame:
    """Ingest, chunk and index the PDF files in a folder, then answer the questions from them.

    For large question sets, pass ``n_probe`` (see ``KnowledgeBase.retriever``). The call is
    idempotent and resumes after an interruption at any stage.
    """
    knowledge_base = KnowledgeBase(questions.sparkSession, locations, embedder)
    knowledge_base.refresh(folder)
    answers = knowledge_base.answer(
        questions, model, n_probe=n_probe, max_tokens=max_tokens
    )
    return answers.select(
        "qid", "question", "answer", "sources", "n_hits", "hit_places"
    )
