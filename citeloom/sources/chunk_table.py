"""The chunk table, with generated ids, document-level merges and a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from citeloom.operators.changes import diff_documents
from citeloom.operators.identity import fill_missing_ids
from citeloom.sources.datasets import CHUNK_SCHEMA
from citeloom.sources.scratch import scratch_scope
from citeloom.sources.tables import KeyedTable

CHUNK_COLUMNS = ("id", "url", "chunk_no", "content")


class FailureTable(KeyedTable):
    """Files that failed to parse and their error messages, with one row per file version."""

    def __init__(self, spark: SparkSession, location: str):
        schema = "url string, content_md5 string, error string"
        super().__init__(spark, location, schema, key=["url", "content_md5"])

    def record(self, parsed_df: DataFrame) -> int:
        """Append rows with an ``error`` that aren't in the table yet, and return the row count."""
        failed_df = parsed_df.filter(isnotnull("error")).dropDuplicates(self.key)
        return self.append(failed_df.join(self.read(), self.key, "left_anti"))


class ChunkTable(KeyedTable):
    """Chunks keyed by ``id``. An id is never reused, even after its chunk is deleted.

    ``raw_batch_no`` identifies the version of the chunk's source file, if it has one.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{CHUNK_SCHEMA}, raw_batch_no bigint"
        super().__init__(
            spark, location, schema, key=["id"], tracked=["id", "raw_batch_no"]
        )

    def chunks(self) -> DataFrame:
        """Return the current chunks without metadata columns."""
        return self.read().select(*CHUNK_COLUMNS)

    def last_commit(self) -> int:
        """Return the ``commit_version`` of the latest change, or 0 if there is none."""
        return self.state().highest.get("batch_no", 0)

    def change_feed(self, after: int = 0) -> DataFrame:
        """Return the changes after a commit version, in the format used for index syncs."""
        return self.log(after).select(
            *CHUNK_COLUMNS,
            when(col("deleted"), "delete")
            .otherwise("update_postimage")
            .alias("change_type"),
            col("batch_no").alias("commit_version"),
        )

    def insert(self, chunks: DataFrame) -> int:
        """Append (``url``, ``chunk_no``, ``content``) rows with new ids; return the row count."""
        with scratch_scope():
            return self.append(self.with_new_ids(chunks.drop("id")))

    def merge_documents(self, staged_df: DataFrame) -> int:
        """Replace the chunks of each document in ``staged_df``, and return the number of changes.

        A chunk keeps its id if its position still exists in the document. See ``diff_documents``.
        """
        with scratch_scope():
            changes_df = diff_documents(self.chunks(), staged_df).select(
                col("old_id").alias("id"),
                "url",
                "chunk_no",
                col("new_content").alias("content"),
                (col("change_type") == "delete").alias("deleted"),
            )
            return self.merge(self.with_new_ids(changes_df))

    def with_new_ids(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and fill each missing ``id`` with one this table has never used."""
        return fill_missing_ids(df, self.log(), self.state().highest.get("id"))
