"""Vector index over the chunk table, built once and updated incrementally from the change feed.

Embedding calls are expensive, so results are committed in batches, texts rejected by the embedder
are recorded instead of failing the job, and unchanged content is not re-embedded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    when,
)
from pyspark.sql.types import StructType

from citeloom.functions.arrow import SLICE_BYTES, limit_batch_rows
from citeloom.functions.vectors import vector_check
from citeloom.models.calls import RetryPolicy
from citeloom.models.embedders import Embedder
from citeloom.operators.changes import change_precedence, get_latest_changes
from citeloom.operators.embedding import embed, embed_questions
from citeloom.operators.hits import fetch_chunks
from citeloom.operators.instalments import ROWS_PER_COMMIT, split_into_batches
from citeloom.operators.neighbours import DEFAULT_HITS, nearest
from citeloom.operators.relational import by_key
from citeloom.sources.datasets import CHUNK_SCHEMA
from citeloom.sources.scratch import materialize, observe_metrics, scratch_scope
from citeloom.sources.tables import KeyedTable

# Every chunk has a row, even if it has no vector. Each row, including tombstones, records the
# commit that introduced its content (null for the initial build) and the last change applied to it.
_ROW_SCHEMA = (
    f"{CHUNK_SCHEMA}, embedding array<float>, error string, content_md5 string,"
    " content_version bigint, commit_version bigint, strength int"
)
_CHUNK_COLUMNS = ("id", "url", "chunk_no", "content")
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class BuildSettings:
    """The retry policy for embedding calls and the approximate number of chunks per commit."""

    retries: RetryPolicy = RetryPolicy()
    chunks_per_commit: int = ROWS_PER_COMMIT


def _index_table(spark: SparkSession, location: str, embedder: Embedder) -> KeyedTable:
    table = KeyedTable(spark, location, _ROW_SCHEMA, key=["id"])
    metadata = table.state().facts
    if metadata and (metadata["embedder"], metadata["dimension"]) != (
        embedder.name,
        embedder.dimension,
    ):
        raise ValueError(
            f"the index was built with {metadata['embedder']} ({metadata['dimension']} numbers), "
            f"not with {embedder.name} ({embedder.dimension} numbers)"
        )
    return table


def _texts_per_batch(embedder: Embedder) -> int:
    """Return how many embeddings fit in ``SLICE_BYTES``, but at least one full request's worth."""
    return max(embedder.batch_size, SLICE_BYTES // (4 * embedder.dimension))


def count_unique_ids(df: DataFrame) -> int:
    """Return the row count, raising ``ValueError`` if any ``id`` is null or duplicated."""
    violation = when(isnull("id") | (col("count") > 1), struct("count", "id"))
    n_rows, top_violation = (
        df.groupBy("id").count().agg(count("*"), F.max(violation)).first()
    )
    if top_violation is not None:
        raise ValueError(
            f"ids must be unique and not null; {top_violation[0]} rows have {top_violation[1]}"
        )
    return n_rows


def resume_build(
    chunks: DataFrame,
    location: str,
    embedder: Embedder,
    as_of_version: int | None = None,
    pacing: BuildSettings = BuildSettings(),
    max_commits: int | None = None,
) -> bool:
    """Embed the chunks missing from a partial index and return whether the build is complete.

    ``max_commits`` stops the run early so that an expensive build can span several runs. A build
    resumed with newer chunks keeps its original ``as_of_version``.
    """
    table = _index_table(chunks.sparkSession, location, embedder)
    existing_metadata = table.state().facts
    if existing_metadata.get("finished"):
        return True
    pending = chunks.to(StructType.fromDDL(CHUNK_SCHEMA))
    n_chunks = count_unique_ids(chunks.select("id", "content"))
    if existing_metadata:
        pending = pending.join(table.read(), "id", "left_anti")
        n_chunks = pending.count()

    model_info = {"embedder": embedder.name, "dimension": embedder.dimension}
    metadata = (
        model_info
        | {"built_version": as_of_version, "synced_version": as_of_version}
        | existing_metadata
    )
    with scratch_scope():
        batches = split_into_batches(pending, n_chunks, pacing.chunks_per_commit, "id")
        for n_commits, (batch, is_last) in enumerate(batches, 1):
            hashed = batch.withColumn("content_md5", md5("content"))
            embedded = embed(
                hashed, "content", embedder, pacing.retries, keep="refusals"
            )
            with limit_batch_rows(embedded, _texts_per_batch(embedder)):
                table.append(embedded, **metadata | {"finished": is_last})
            if n_commits == max_commits:
                return is_last
    return True


class TextIndex:
    """A fully built index at ``location``. ``embedder`` must match the one used to build it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        embedder: Embedder,
        pacing: BuildSettings = BuildSettings(),
    ):
        self.table = _index_table(spark, location, embedder)
        self.embedder = embedder
        self.pacing = pacing
        if not self.table.state().facts.get("finished"):
            raise FileNotFoundError(f"there is no finished index at {location}")

    @classmethod
    def build(
        cls,
        chunks: DataFrame,
        location: str,
        embedder: Embedder,
        as_of_version: int | None = None,
        pacing: BuildSettings = BuildSettings(),
    ) -> TextIndex:
        """Build or resume an index from ``chunks``, or open it unchanged if already built.

        Only ``id`` and ``content`` are required. ``as_of_version`` is the latest commit reflected
        in ``chunks``, if known.
        """
        resume_build(chunks, location, embedder, as_of_version, pacing)
        return cls(chunks.sparkSession, location, embedder, pacing)

    def entries(self) -> DataFrame:
        """Return the embedded chunks with their ``embedding`` and the ``batch_no`` that wrote them."""
        embedded = self.table.read().filter(isnotnull("embedding"))
        return embedded.select(*_CHUNK_COLUMNS, "embedding", "batch_no")

    def checked_entries(self) -> DataFrame:
        """Return ``entries`` with each vector replaced by its ``vector_check`` checksum."""
        checksum = vector_check().alias("vector_check")
        return self.entries().select(*_CHUNK_COLUMNS, checksum, "batch_no")

    def statuses(self) -> DataFrame:
        """Return each current chunk's ``status``: "indexed", "no_vector" or "refused".

        Refused chunks have an ``error``. ``phase`` is "build" or "sync", depending on which
        processed the content, or null if the chunk has no content.
        """
        return self.table.read().select(
            "id",
            "url",
            expr(
                "nvl2(error, 'refused', nvl2(embedding, 'indexed', 'no_vector')) AS status"
            ),
            vector_check().alias("vector_check"),
            expr(
                "nvl2(content, nvl2(content_version, 'sync', 'build'), NULL) AS phase"
            ),
            "error",
        )

    def synced_version(self) -> int | None:
        """Return the highest chunk table commit version processed by a completed build or sync."""
        return self.table.state().facts["synced_version"]

    def sync(self, feed: DataFrame) -> int:
        """Apply any subset of the change feed and return the number of ids changed.

        Only the latest change per id is applied, and only if it supersedes the stored one. Syncs
        are therefore idempotent, and their inputs may overlap or arrive out of order. If a change
        leaves the content unchanged, the stored vector or rejection error is reused.
        """
        built_version = self.table.state().facts["built_version"]
        n_changed = 0
        if built_version is not None:
            feed = feed.filter(col("commit_version") > built_version)
        latest_changes, observation = observe_metrics(
            self._compared(feed),
            last="max(commit_version)",
            n_new="count_if(is_new)",
            n_same="count_if(is_new AND is_same)",
        )
        with scratch_scope():
            new_changes = materialize(latest_changes).filter("is_new")
            max_version, n_new, n_same = (
                observation.get[name] for name in ("last", "n_new", "n_same")
            )
            if max_version is None:
                return 0
            watermark = {"synced_version": max(max_version, self.synced_version() or 0)}
            max_rows_for_broadcast = (n_new + 1) * _MAX_BROADCAST_IDS // (n_same + 1)
            rows_per_commit = min(self.pacing.chunks_per_commit, max_rows_for_broadcast)
            for batch, is_last in split_into_batches(
                new_changes, n_new, rows_per_commit, "id"
            ):
                rows = self._embedded(batch.filter("NOT is_same"))
                if n_same:
                    rows = rows.unionByName(
                        self._with_stored_vectors(batch.filter("is_same"))
                    )
                with limit_batch_rows(rows, _texts_per_batch(self.embedder)):
                    n_changed += self.table.merge(rows, **watermark if is_last else {})
        return n_changed

    def retry_refused(self) -> int:
        """Retry the chunks that the embedder rejected and return how many succeeded."""
        rejected = self.table.read().filter(isnotnull("error"))
        retried = embed(
            rejected, "content", self.embedder, self.pacing.retries, keep="refusals"
        )
        with limit_batch_rows(retried, _texts_per_batch(self.embedder)):
            return self.table.merge(retried.filter(isnull("error")))

    def search(
        self, questions: DataFrame, k: int = DEFAULT_HITS, ties: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Find the exact ``k`` nearest chunks per (``qid``, ``question``), with rank and distance.

        ``ties`` lists the tie-breaker columns for equal distances and must be a unique chunk key.
        """
        entries = self.entries()
        vectors = entries.select(*dict.fromkeys(["id", *ties]), "embedding")
        hits = nearest(embed_questions(questions, self.embedder), vectors, k, ties)
        return fetch_chunks(hits, self.table.read())

    def _compared(self, feed: DataFrame) -> DataFrame:
        """Return the latest change per id, compared with the stored row.

        ``is_new`` flags changes that supersede the stored row, and ``is_same`` flags unchanged
        content. Only narrow index columns are read.
        """
        affected_log = self.table.log().join(feed.select("id"), "id", "left_semi")
        row_state = struct("batch_no", "content_md5", change_precedence().alias("rank"))
        stored = affected_log.groupBy("id").agg(F.max(row_state).alias("old"))
        content = when(~col("deleted"), col("content"))
        comparison_cols = {
            "content": content,
            "content_md5": md5(content),
            "is_new": isnull("old.rank.commit_version")
            | (change_precedence() > col("old.rank")),
            "is_same": coalesce(md5(content) == col("old.content_md5"), lit(False)),
            "batch_no": col("old.batch_no"),
        }
        return (
            get_latest_changes(feed)
            .join(stored, "id", "left")
            .withColumns(comparison_cols)
            .drop("old")
        )

    def _embedded(self, changes: DataFrame) -> DataFrame:
        versioned = by_key(changes, "id").withColumn(
            "content_version", col("commit_version")
        )
        return embed(
            versioned, "content", self.embedder, self.pacing.retries, keep="refusals"
        )

    def _with_stored_vectors(self, changes: DataFrame) -> DataFrame:
        join_keys = ["id", "batch_no"]
        stored = self.table.log().join(
            broadcast(changes.select(*join_keys)), join_keys, "left_semi"
        )
        return changes.join(
            stored.select(*join_keys, "embedding", "error", "content_version"),
            join_keys,
        )
