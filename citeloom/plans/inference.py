"""Cached batch inference: results are persisted, so reruns process only missing or failed rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, sha2

from citeloom.models.calls import RetryPolicy
from citeloom.models.chat import MAX_REPLY_TOKENS, ChatModel
from citeloom.models.embedders import Embedder
from citeloom.operators.embedding import embed
from citeloom.operators.instalments import ROWS_PER_COMMIT, split_into_batches
from citeloom.operators.relational import by_key, lookup_join
from citeloom.operators.replies import generate, request_digest
from citeloom.sources.scratch import scratch_scope
from citeloom.sources.tables import KeyedTable

_REPLY_SCHEMA = "qid bigint, content string, finish_reason string, failed boolean, error string, request string"
_VECTOR_SCHEMA = "content_sha256 string, embedding array<float>, error string"


def _compute_missing_results(
    results: KeyedTable,
    inputs: DataFrame,
    infer_batch: Callable[[DataFrame], DataFrame],
    rows_per_commit: int,
    **facts: Any,
) -> None:
    """Compute and upsert results for inputs with no successful match on their shared columns."""
    join_keys = [name for name in inputs.columns if name in results.schema.names]
    pending = inputs.join(
        results.read().filter(isnull("error")), join_keys, "left_anti"
    )
    with scratch_scope():
        batches = split_into_batches(
            pending.distinct(), pending.count(), rows_per_commit, *results.key
        )
        for batch, _ in batches:
            results.merge(infer_batch(by_key(batch, *results.key)), **facts)


def generate_cached(
    prompts: DataFrame,
    location: str,
    model: ChatModel,
    max_tokens: int = MAX_REPLY_TOKENS,
    retries: RetryPolicy = RetryPolicy(),
    replies_per_commit: int = ROWS_PER_COMMIT,
) -> DataFrame:
    """Generate and cache a reply or error for each distinct (``qid``, ``prompt``).

    A cached reply is reused only if the prompt, model and ``max_tokens`` are unchanged. An
    interrupted job loses only about ``replies_per_commit`` calls.
    """

    def generate_batch(batch: DataFrame) -> DataFrame:
        return generate(batch, model, max_tokens, retries).withColumn(
            "failed", isnotnull("error")
        )

    replies = KeyedTable(prompts.sparkSession, location, _REPLY_SCHEMA, key=["qid"])
    has_prior_rows = bool(replies.state().parts)
    requests = prompts.select(
        "qid", "prompt", request_digest(model, max_tokens).alias("request")
    )
    _compute_missing_results(replies, requests, generate_batch, replies_per_commit)
    stored = replies.read().drop("request", "batch_no")
    return (
        stored.join(requests.select("qid").distinct(), "qid", "left_semi")
        if has_prior_rows
        else stored
    )


def embed_cached(
    chunks: DataFrame,
    location: str,
    embedder: Embedder,
    retries: RetryPolicy = RetryPolicy(),
    vectors_per_commit: int = ROWS_PER_COMMIT,
) -> DataFrame:
    """Return each chunk's ``id`` with the ``embedding`` of its content, or an ``error``.

    Embeddings are cached by content hash, so duplicate content is embedded only once, even across
    runs, and an edited chunk is re-embedded.
    """

    def embed_batch(batch: DataFrame) -> DataFrame:
        return embed(batch, "content", embedder, retries, keep="errors")

    vectors = KeyedTable(
        chunks.sparkSession, location, _VECTOR_SCHEMA, key=["content_sha256"]
    )
    metadata = {"embedder": embedder.name, "dimension": embedder.dimension}
    if (stored_metadata := vectors.state().facts) not in ({}, metadata):
        raise ValueError(
            f"the vectors at {location} come from {stored_metadata}, not from {metadata}"
        )

    hashed = chunks.select(
        "id", "content", sha2("content", 256).alias("content_sha256")
    )
    _compute_missing_results(
        vectors, hashed.drop("id").dropna(), embed_batch, vectors_per_commit, **metadata
    )
    embedded = lookup_join(hashed, vectors.read(), "content_sha256", "left")
    return embedded.select("id", "embedding", "error")
