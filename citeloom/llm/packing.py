"""Pack documents into training sequences by power-of-two decomposition.

See Pouransari et al., "Dataset Decomposition" (2024).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    substring,
    when,
)

from citeloom.llm.kernels.arrays import enumerate_lists, to_binaries, to_offsets
from citeloom.llm.numbering import add_prefix_sums
from citeloom.llm.selection import lot, select_texts
from citeloom.llm.tasks import Columns, map_text_blocks
from citeloom.llm.tokens import TokenVocabulary
from citeloom.sources.scratch import materialize

_SPAN_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, doc_tokens bigint, ids binary"
)


def _split_into_spans(
    docs: DataFrame, vocabulary: TokenVocabulary, max_length: int
) -> DataFrame:
    """Tokenize documents into spans of ``max_length`` tokens plus a remainder to bound row size."""
    encoder = vocabulary.encoder(docs.sparkSession)

    def encode_spans(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder.get().encode(batch["text"])
        doc_lengths = np.diff(offsets)
        doc_indices, span_indices = enumerate_lists(-(-doc_lengths // max_length))
        span_lengths = np.minimum(
            doc_lengths[doc_indices] - span_indices * max_length, max_length
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": span_indices * max_length,
            "n_tokens": span_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binaries(token_ids, to_offsets(span_lengths)),
        }

    return map_text_blocks(select_texts(docs), encode_spans, _SPAN_SCHEMA)


def _has_piece(length: int) -> Column:
    return col("n_tokens").bitwiseAND(length) > 0


def pack_by_powers_of_two(
    docs: DataFrame, vocabulary: TokenVocabulary, max_length: int = 4096, seed: int = 0
) -> DataFrame:
    """Split each document into chunks with power-of-two lengths and bucket them by length.

    A document of 4,107 tokens yields chunks of 4096, 8, 2 and 1, in that order. Each chunk is its
    own sequence, so sequences never cross document boundaries or need padding.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``bucket_slot`` and ``ids``, packed as ``vocabulary.dtype``.
    ``bucket_slot`` numbers chunks of the same length from 0 in a seeded random order, so
    consecutive slots form a batch. ``sequence_id`` numbers all chunks from 0, longest bucket first.

    A null or empty text yields one chunk containing only the end token. Duplicate rows and rows
    with a null ``doc_id`` are packed like any other. Other columns are ignored, and empty input
    gives empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    lengths = [max_length >> shift for shift in range(max_length.bit_length())]
    spans = materialize(_split_into_spans(docs, vocabulary, max_length))
    with_counts = add_prefix_sums(
        spans.withColumn("lot", lot(lit(seed), "doc_id", "start", "doc_tokens")),
        "lot",
        {f"of_{length}": _has_piece(length).cast("int") for length in lengths},
        ties=["doc_id", "start", "ids"],
    )

    chunks, bucket_offset = [], lit(0)
    for length in lengths:
        slot = col(f"of_{length}_before")
        chunk = struct(
            lit(length).cast("bigint").alias("length"),
            col("n_tokens").bitwiseAND(-2 * length).alias("skipped"),
            (bucket_offset + slot).alias("sequence_id"),
            slot.alias("bucket_slot"),
        )
        chunks.append(when(_has_piece(length), chunk))
        bucket_offset += col(f"of_{length}_total")

    exploded = with_counts.select(*spans.columns, inline(array_compact(array(*chunks))))
    bytes_per_token = vocabulary.dtype.itemsize
    first_byte = col("skipped") * bytes_per_token + 1
    n_bytes = col("length") * bytes_per_token
    return exploded.select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        "length",
        "doc_tokens",
        "sequence_id",
        "bucket_slot",
        substring("ids", first_byte.cast("int"), n_bytes.cast("int")).alias("ids"),
    )
