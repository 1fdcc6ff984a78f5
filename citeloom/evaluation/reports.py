"""Health and usage reports for the chunk table and the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from citeloom.functions.text import has_terms, terms, top_folder
from citeloom.functions.vectors import diagnose_vector
from citeloom.operators.changes import classify_invalidations
from citeloom.operators.chunking import ChunkConfig, token_count
from citeloom.operators.ordering import running_max
from citeloom.operators.relational import lookup_join

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_chunk_sizes(chunks: DataFrame, rule: ChunkConfig) -> DataFrame:
    """Return chunk, token and oversized-chunk counts and approximate quantiles per top folder."""
    token_counts = chunks.filter(col("content").isNotNull()).select(
        top_folder("url").alias("folder"),
        token_count("content", rule.tokenizer).alias("n_tokens"),
    )
    quantiles = percentile_approx("n_tokens", list(_QUANTILES.values()))
    return token_counts.groupBy("folder").agg(
        count("*").alias("n_chunks"),
        F.sum("n_tokens").alias("total_tokens"),
        count_if(col("n_tokens") > rule.size).alias("n_over_budget"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def audit_vectors(chunks: DataFrame, vectors: DataFrame, dimension: int) -> DataFrame:
    """List the ids that search would miss or wrongly return, with their ``url`` and ``problem``.

    A vector without a chunk is an "orphan", and a chunk with content but no vector is "missing".
    All other problems come from ``diagnose_vector``.
    """
    expected = chunks.select("id", "url", isnotnull("content").alias("has_content"))
    vector_problem = diagnose_vector(dimension).alias("flaw")
    stored = vectors.select("id", lit(True).alias("stored"), vector_problem)
    problem = (
        when(isnull("has_content"), "orphan")
        .when(col("has_content") & isnull("stored"), "missing")
        .otherwise(col("flaw"))
    )
    audited = expected.join(stored, "id", "full").select(
        "id", "url", problem.alias("problem")
    )
    return audited.dropna(subset="problem")


def summarize_source_usage(chunks: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the chunks, hits, distinct questions and distinct retrieved chunks per document."""
    chunk_counts = (
        chunks.dropna(subset="url").groupBy("url").agg(count("*").alias("n_chunks"))
    )
    usage = hits.groupBy("url").agg(
        count("*").alias("n_hits"),
        count_distinct("qid").alias("n_questions"),
        count_distinct("id").alias("n_chunks_hit"),
    )
    return chunk_counts.join(usage, "url", "left").fillna(0)


def find_stale_hits(
    questions: DataFrame, hits: DataFrame, chunks: DataFrame, change_feed: DataFrame
) -> DataFrame:
    """Return the hits whose chunk had been deleted or updated by the time the question was asked.

    Hits and changes are unioned into one sorted timeline per chunk instead of being joined, so a
    chunk can have any number of both. Each hit gets the highest-precedence change up to its time.
    """
    change = struct("id", "commit_version", "strength", "reason").alias("change")
    change_events = classify_invalidations(chunks, change_feed).select(
        "id", col("commit_time").alias("time"), change
    )
    hit_events = (
        lookup_join(hits, change_feed.select("id").distinct(), "id", "left_semi")
        .join(questions.select("qid", "asked_at").distinct(), "qid")
        .select("qid", "rank", "id", col("asked_at").alias("time"))
    )
    # Changes have a null qid, so they sort before questions with the same timestamp.
    timeline = hit_events.unionByName(
        change_events.distinct(), allowMissingColumns=True
    )
    return (
        running_max(timeline, ["id", "time", "qid"], "change")
        .filter("qid IS NOT NULL AND change.id = id AND change.reason IS NOT NULL")
        .select("qid", "rank", "id", "change.reason", "change.commit_version")
    )


def summarize_question_coverage(
    questions: DataFrame, hits: DataFrame, max_distance: float
) -> DataFrame:
    """Count questions by normalized text, and how many had no hit within ``max_distance``."""
    valid_questions = (
        questions.filter(has_terms("question"))
        .select("qid", "asked_at", "question")
        .distinct()
    )
    hit_counts = hits.filter(col("distance") <= max_distance).groupBy("qid").count()
    return (
        valid_questions.join(hit_counts, "qid", "left")
        .groupBy(array_join(terms("question"), " ").alias("wording"))
        .agg(
            count("*").alias("n_asked"),
            count_if(isnull("count")).alias("n_uncovered"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )


def summarize_file_contributions(
    spark: SparkSession, raw_table: str, chunk_table: str
) -> DataFrame:
    """Query the named raw and chunk tables for each current file's metadata and chunk stats."""
    statement = """
        SELECT path, modification_time, length, content_md5,
            zeroifnull(n_chunks) AS n_chunks, zeroifnull(n_chars) AS n_chars, first_chunk
        FROM IDENTIFIER(:raw) LEFT JOIN (
            SELECT url AS path, count(*) AS n_chunks, sum(length(content)) AS n_chars,
                min(content) FILTER (WHERE chunk_no = 0) AS first_chunk
            FROM IDENTIFIER(:chunks) GROUP BY url
        ) USING (path)
    """
    return spark.sql(statement, {"raw": raw_table, "chunks": chunk_table})
