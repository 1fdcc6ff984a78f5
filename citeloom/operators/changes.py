"""Change data capture (CDC) for the chunk table: derive, deduplicate and replay row changes.

A change feed has the chunk columns plus ``change_type`` and ``commit_version``. It may contain
duplicate and out-of-order rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    struct,
    when,
)

from citeloom.operators.relational import selective_join, first_per_group
from citeloom.sources.scratch import materialize

CHUNK_VALUE_COLUMNS = ("url", "chunk_no", "content")

# Change types that affect state, from lowest to highest precedence within a commit.
_CHANGE_TYPES = ("delete", "insert", "update_postimage")


def change_precedence() -> Column:
    """Return the sort key for an id's changes: commit version, then change type precedence."""
    return struct("commit_version", "strength")


def _filter_effective_changes(feed: DataFrame) -> DataFrame:
    type_precedence = array_position(lit(list(_CHANGE_TYPES)), col("change_type")).cast(
        "int"
    )
    changes = feed.withColumns(
        {"strength": type_precedence, "deleted": col("change_type") == "delete"}
    )
    return changes.filter(col("change_type").isin(*_CHANGE_TYPES)).drop("change_type")


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change per id, with ``deleted`` and ``strength`` (its type precedence)."""
    return first_per_group(
        _filter_effective_changes(feed), ["id"], [change_precedence().desc()]
    )


def get_latest_changes_per_commit(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to the highest-precedence change per id and commit."""
    return first_per_group(
        _filter_effective_changes(feed), ["id", "commit_version"], [desc("strength")]
    )


def compute_net_changes(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one "insert", "update" or "delete" per id whose final state differs from ``chunks``.

    ``needs_embedding`` is true if the final content is non-null and differs from the old content.
    """
    values = struct(*CHUNK_VALUE_COLUMNS)
    after = get_latest_changes(feed).select(
        "id", when(~col("deleted"), values).alias("new")
    )
    affected_chunks = chunks.join(feed.select("id").distinct(), "id", "left_semi")
    before = affected_chunks.select("id", values.alias("old"))

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    needs_embedding = new["content"].isNotNull() & ~new["content"].eqNullSafe(
        old["content"]
    )
    return (
        after.join(before, "id", "left")
        .filter(~new.eqNullSafe(old))
        .select(
            "id",
            change_type.alias("change_type"),
            *(coalesce(new, old)[name].alias(name) for name in CHUNK_VALUE_COLUMNS),
            needs_embedding.alias("needs_embedding"),
        )
    )


def build_chunk_history(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each chunk revision with the commit range it was valid for.

    Duplicates are dropped before the shuffle, so even a hot id's window has at most one row per
    commit.
    """
    snapshot = chunks.withColumn("deleted", lit(False))
    events = snapshot.unionByName(
        get_latest_changes_per_commit(feed), allowMissingColumns=True
    )
    version_window = Window.partitionBy("id").orderBy(asc_nulls_first("commit_version"))
    history = events.select(
        "id",
        count_if(~col("deleted")).over(version_window).cast("int").alias("revision"),
        col("commit_version").alias("from_version"),
        lead("commit_version").over(version_window).alias("to_version"),
        *CHUNK_VALUE_COLUMNS,
        "deleted",
    )
    return history.filter(~col("deleted")).drop("deleted")


def diff_documents(chunks: DataFrame, staged_chunks: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes that replace the staged documents' chunks.

    Each staged chunk is matched to the lowest-id existing chunk with the same ``url`` and
    ``chunk_no``. The result has ``change_type``, ``url``, ``chunk_no``, ``old_id``,
    ``old_content`` and ``new_content``.
    """
    join_keys = ["url", "chunk_no"]
    new_chunks = staged_chunks.select(
        *join_keys, col("content").alias("new_content")
    ).distinct()
    # Materialize the staged documents' old chunks so the table is scanned only once, and so a
    # long document's chunks don't stay in the single task that the join on ``url`` sends them to.
    old_chunks = selective_join(staged_chunks.select("url").distinct(), chunks, "url")
    old_chunks = materialize(
        old_chunks.selectExpr(*join_keys, "id AS old_id", "content AS old_content")
    )
    joined = new_chunks.join(
        first_per_group(old_chunks, join_keys, ["old_id"]), join_keys, "left"
    )

    is_new = col("old_id").isNull()
    upserts = joined.filter(is_new | ~col("old_content").eqNullSafe(col("new_content")))
    upserts = upserts.withColumn(
        "change_type", when(is_new, "insert").otherwise("update")
    )
    deletes = old_chunks.join(joined.select("old_id").dropna(), "old_id", "left_anti")
    deletes = deletes.withColumn("change_type", lit("delete"))
    return upserts.unionByName(deletes, allowMissingColumns=True).select(
        "change_type", *join_keys, "old_id", "old_content", "new_content"
    )


def classify_invalidations(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Label each change to ``chunks`` with the ``reason`` it makes a copy of the chunk stale.

    The reason is "deleted", "edited", or null if the change keeps or restores the original content.
    """
    original = chunks.select("id", col("content").alias("original"))
    is_edited = ~col("content").eqNullSafe(col("original"))
    reason = when(col("deleted"), "deleted").when(is_edited, "edited").alias("reason")
    changes = _filter_effective_changes(feed).join(original, "id")
    return changes.select("id", "commit_time", "commit_version", "strength", reason)
