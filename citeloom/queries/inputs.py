"""Shared query inputs, read from a dataset directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from citeloom.functions.vectors import filter_valid_vectors
from citeloom.indexes.cell_index import CellIndex
from citeloom.indexes.text_index import TextIndex
from citeloom.models.embedders import Embedder, HashingEmbedder
from citeloom.operators.hits import top_hits
from citeloom.operators.relational import spread
from citeloom.plans.answering import Retriever, make_cell_retriever
from citeloom.sources.datasets import VECTOR_DIMENSION, read_table
from citeloom.sources.scratch import new_scratch_location


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables. Queries write intermediate data to new scratch locations."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.folder, name)

    def spread(self, name: str) -> DataFrame:
        """Read a table and repartition it across all cores for expensive per-row processing.

        The first column is the partitioning key and must be unique.
        """
        df = self.table(name)
        return spread(df, df.columns[0])

    def questions(self) -> DataFrame:
        """Return the deduplicated ``qid`` and text of the logged questions."""
        return self.table("questions").select("qid", "question").distinct()

    def responses(self) -> DataFrame:
        """Return the logged chat responses, repartitioned across all cores for parsing."""
        return spread(self.table("chat_replies"), "qid", "attempt")

    def passages(self) -> DataFrame:
        """Return the benchmark passages with columns renamed to ``qid`` and ``question``."""
        return self.table("benchmark").toDF("qid", "question")

    def test_vectors(self) -> DataFrame:
        """Return the ``qid`` and ``embedding`` of each test question with a valid vector."""
        return filter_valid_vectors(
            self.table("test_questions").select("qid", "embedding"), VECTOR_DIMENSION
        )

    def chunk_vectors(self) -> DataFrame:
        """Return the valid chunk vectors."""
        return filter_valid_vectors(self.spread("chunk_vectors"), VECTOR_DIMENSION)

    def sourced_vectors(self) -> DataFrame:
        """Join the valid chunk vectors to their source ``url``, dropping those without one."""
        chunk_urls = self.table("doc_chunks").select("id", "url").dropna()
        return self.chunk_vectors().join(chunk_urls, "id")

    def top_hits(self) -> DataFrame:
        """Return the top-ranked logged hits for each logged question."""
        return top_hits(self.table("search_hits"), self.table("doc_chunks"))

    def scratch(self, purpose: str) -> str:
        """Return a new scratch location for a table, index or model."""
        return new_scratch_location(self.spark, purpose)

    def build_text_index(self, embedder: Embedder = HashingEmbedder()) -> TextIndex:
        """Embed the chunk table and persist it as a new index."""
        return TextIndex.build(
            self.spread("doc_chunks"), self.scratch("index"), embedder
        )

    def build_cell_retriever(self) -> Retriever:
        """Persist an ANN index of chunks with content and a valid vector; return its retriever."""
        chunks = self.table("doc_chunks").filter(isnotnull("content"))
        vectors = self.chunk_vectors().join(chunks, "id", "left_semi")
        index = CellIndex.build(vectors, self.scratch("index"), VECTOR_DIMENSION)
        return make_cell_retriever(index, chunks)
