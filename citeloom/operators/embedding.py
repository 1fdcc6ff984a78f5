"""Compute embeddings for a text column with any embedder."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citeloom.functions.arrow import (
    apply_to_batches,
    iter_slices_by_bytes,
    iter_slices,
    to_lists,
)
from citeloom.models.calls import RejectedRequest, RetryPolicy, format_row_error
from citeloom.models.embedders import Embedder

CapturedErrors = Literal["refusals", "errors"]

_PROBE_TEXT = "Hello"


def _embed_and_validate(embedder: Embedder, texts: Sequence[str]) -> np.ndarray:
    vectors = np.asarray(embedder.embed(texts), np.float32)
    if (
        vectors.shape != (len(texts), embedder.dimension)
        or not np.isfinite(vectors).all()
    ):
        raise RejectedRequest(
            f"a vector of {embedder.name} has the wrong size or isn't finite"
        )
    return vectors


def _is_input_rejection(error: Exception, embedder: Embedder) -> bool:
    """Return whether the input caused the failure, using a probe request to rule out an outage."""
    if isinstance(error, RejectedRequest):
        return True
    try:
        embedder.embed([_PROBE_TEXT])
    except Exception:
        return False
    return True


def _embed_batch(
    texts: pa.Array,
    embedder: Embedder,
    retry_policy: RetryPolicy,
    keep: CapturedErrors | None,
) -> pa.StructArray:
    """Embed each distinct text in a batch once. Null texts get a null embedding.

    Requests are also limited in bytes, since an embedder's memory use grows with text length.
    Vectors are written directly into the result array to avoid holding a second copy.
    """
    first_indices = pc.index_in(texts, texts).to_numpy()
    is_duplicate = first_indices != np.arange(len(texts))
    needs_embedding = ~is_duplicate & texts.is_valid().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(texts), embedder.dimension), np.float32)
    errors = np.full(len(texts), None, object)
    index_groups = (
        span.start + np.flatnonzero(needs_embedding[span])
        for span in iter_slices_by_bytes(texts)
    )
    requests = [
        group[part]
        for group in index_groups
        for part in iter_slices(len(group), embedder.batch_size)
    ]
    while requests:
        indices = requests.pop()
        request_texts = texts.take(indices).to_pylist()
        try:
            vectors[indices] = retry_policy.call(
                _embed_and_validate, embedder, request_texts
            )
        except Exception as error:
            message, is_rejection = format_row_error(error), _is_input_rejection(
                error, embedder
            )
            if is_rejection and len(indices) > 1:
                # One bad text can fail a whole request, so bisect to isolate it and embed the rest.
                requests += [indices[: len(indices) // 2], indices[len(indices) // 2 :]]
            elif keep == "errors" or (keep and is_rejection):
                errors[indices] = message
            else:
                raise
    for i in np.flatnonzero(is_duplicate):
        vectors[i], errors[i] = vectors[first_indices[i]], errors[first_indices[i]]
    columns = [
        to_lists(vectors, missing=~vectors.any(axis=1)),
        pa.array(errors, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["embedding", "error"])


def embed(
    df: DataFrame,
    text_col: str,
    embedder: Embedder,
    retry_policy: RetryPolicy = RetryPolicy(),
    keep: CapturedErrors | None = None,
) -> DataFrame:
    """Add an ``embedding`` column for ``text_col``, null where the embedder returns no vector.

    A text that still fails after all retries fails the job, unless ``keep`` captures the failure
    in an ``error`` column. "refusals" captures it only while the embedder works for other texts,
    so an outage still fails the job. "errors" captures every failure.
    """

    def embed_texts(texts: pa.Array) -> pa.Array:
        return _embed_batch(texts, embedder, retry_policy, keep)

    result = apply_to_batches(
        embed_texts, "struct<embedding: array<float>, error: string>", text_col
    )
    fields = ("embedding", "error") if keep else ("embedding",)
    output_cols = {name: col(f"_outcome.{name}") for name in fields}
    return df.withColumn("_outcome", result).withColumns(output_cols).drop("_outcome")


def embed_searchable(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    """Like ``embed``, but drop rows with a null embedding."""
    return embed(df, text_col, embedder).filter("embedding IS NOT NULL")


def embed_questions(questions: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed each ``question`` and return ``qid`` and ``embedding``, dropping null embeddings."""
    return embed_searchable(questions, "question", embedder).select("qid", "embedding")
