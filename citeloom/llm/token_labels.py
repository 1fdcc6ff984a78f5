"""Derive token-level labels from document-level labels (weak supervision).

A cue is a word or stem that is common in toxic documents and rare in clean ones. Words that match
a cue in a toxic document are tagged as toxic; all other words are tagged as clean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sqrt,
)

from citeloom.functions.arrow import to_lists
from citeloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    hash_columns,
    enumerate_lists,
    mix64,
    reduce_lists,
    window_hashes,
)
from citeloom.llm.kernels.word_features import (
    features,
    shortest_stem_hashes,
    split_words,
)
from citeloom.llm.selection import (
    count_by_class,
    drop_ids,
    stratified_sample,
    sanitized_text,
)
from citeloom.llm.tasks import Columns, map_text_blocks, to_signed_int64, unsigned
from citeloom.operators.relational import by_key
from citeloom.sources.scratch import materialize

_NUM_MINHASHES = 4
_PLAIN, _LOOKALIKE, _CUED = range(3)


@dataclass(frozen=True)
class LabellingConfig:
    """Size limits for the tagger's training sample and thresholds for cue selection.

    About ``documents_per_label`` whole documents are sampled per label. Documents larger than
    ``max_document_bytes`` are excluded because their label says nothing about any individual word.

    A cue must be at least ``min_lift`` times as frequent in toxic documents as in clean ones, with
    a probability of at most ``max_chance`` that this is due to chance. About ``windows_per_kind``
    windows of ``window_words`` words are sampled from each of three strata: windows with a cue,
    windows with a word that shares a cue's prefix, and all others.
    """

    documents_per_label: int = 5_000
    max_document_bytes: int = 100_000
    min_lift: float = 25.0
    max_chance: float = 1e-5
    window_words: int = 8
    windows_per_kind: int = 10_000


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, rule: LabellingConfig
) -> DataFrame:
    labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_counts = count_by_class(labels_df, "toxic")
    sampled_labels_df = stratified_sample(
        labels_df, "toxic", class_counts, rule.documents_per_label, "doc_id"
    )
    eligible_df = docs.select("doc_id", "text").filter(
        octet_length("text") <= rule.max_document_bytes
    )
    sample_df = by_key(
        eligible_df.join(broadcast(sampled_labels_df), "doc_id").distinct(), "doc_id"
    )
    return materialize(sample_df.withColumn("text", sanitized_text(sample_df)))


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop documents that share a MinHash value with a document that has a lower ``doc_id``.

    Otherwise every rare word in a heavily duplicated toxic text would look like a cue.
    """

    def compute_minhashes(block: pa.RecordBatch) -> Columns:
        words = split_words(block["text"])
        padded_hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], 4), 0)
        shingles = window_hashes(padded_hashes, 5)[
            np.arange(len(words)) + 4 * words.owners
        ]
        seeded_hashes = mix64(
            shingles[:, None]
            + GOLDEN_GAMMA * np.arange(_NUM_MINHASHES, dtype=np.uint64)
        )
        minhashes = reduce_lists(np.minimum, seeded_hashes, words.offsets)
        return {
            "doc_id": block["doc_id"],
            "minima": to_lists(to_signed_int64(minhashes)),
        }

    signatures_df = map_text_blocks(
        sample_df, compute_minhashes, "doc_id bigint, minima array<bigint>"
    )
    exploded_df = signatures_df.select("doc_id", explode("minima").alias("minimum"))
    first_ids_df = exploded_df.selectExpr(
        "doc_id", "min(doc_id) OVER (PARTITION BY minimum) AS first"
    )
    return drop_ids(sample_df, first_ids_df.filter("first < doc_id").select("doc_id"))


def _feature_counts(block: pa.RecordBatch) -> Columns:
    words = split_words(block["text"])
    _, first_word_idx = np.unique(
        hash_columns(words.hashes, words.owners), return_index=True
    )
    distinct_words = words.take(first_word_idx)
    word_idx, feature_hashes = features(distinct_words)
    doc_idx = words.owners[first_word_idx][word_idx]
    unique_hashes, first_feature_idx, feature_idx = np.unique(
        feature_hashes, return_index=True, return_inverse=True
    )
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
    pair_keys, n_words = np.unique(
        feature_idx * len(block) + doc_idx, return_counts=True
    )
    feature_idx = pair_keys // len(block)
    in_toxic_doc = is_toxic[pair_keys % len(block)]
    return {
        "feature": to_signed_int64(unique_hashes),
        "head": to_signed_int64(
            shortest_stem_hashes(distinct_words)[word_idx[first_feature_idx]]
        ),
        "toxic_words": np.bincount(feature_idx, n_words * in_toxic_doc),
        "toxic_docs": np.bincount(feature_idx, in_toxic_doc),
        "clean_docs": np.bincount(feature_idx, ~in_toxic_doc),
    }


def _select_cue_features(sample_df: DataFrame, rule: LabellingConfig) -> pa.Table:
    """Collect each cue's ``feature`` and ``head``. The sample size bounds the result size."""
    class_counts = count_by_class(sample_df, "toxic")
    n_toxic = class_counts.get(True, 1)
    n_clean = class_counts.get(False, 1)
    count_cols = ("toxic_words", "toxic_docs", "clean_docs")
    schema = ", ".join(f"{name} bigint" for name in ("feature", "head", *count_cols))
    counts = map_text_blocks(sample_df, _feature_counts, schema).groupBy(
        "feature", "head"
    )
    counts = counts.agg(*(F.sum(name).alias(name) for name in count_cols))

    def compute_lift(toxic_col: str, clean_count: Column) -> Column:
        return (col(toxic_col) / n_toxic) / ((clean_count + 0.25) / n_clean)

    # Document counts are small, so document-level lift lowers the clean count by two standard errors.
    clean_count = col("clean_docs")
    clean_lower_bound = greatest(clean_count - 2 * sqrt(clean_count), lit(0))
    lifts = compute_lift("toxic_words", clean_count), compute_lift(
        "toxic_docs", clean_lower_bound
    )
    min_support = math.log(rule.max_chance, n_toxic / (n_toxic + n_clean))
    is_significant = (col("toxic_docs") > 1) & (col("toxic_words") >= min_support)
    cues_df = counts.filter(is_significant & (least(*lifts) >= rule.min_lift))
    return cues_df.select("feature", "head").toArrow()


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, rule: LabellingConfig = LabellingConfig()
) -> DataFrame:
    """Return a bounded sample of ``doc_id``, ``text`` and boolean ``toxic``, without near-duplicates.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Rows with a null label, id or text are
    skipped, duplicate rows count once, and a document with conflicting labels is treated as toxic.
    """
    return _drop_near_duplicates(_sample_by_label(docs, labels, rule))


def label_tokens(
    sample_df: DataFrame, rule: LabellingConfig = LabellingConfig()
) -> DataFrame:
    """Sample windows of ``words`` and ``tags`` from the output of ``sample_labelled_documents``."""
    cue_hashes, cue_stem_hashes = map(
        unsigned, _select_cue_features(sample_df, rule).columns
    )

    def tag_windows(block: pa.RecordBatch) -> Columns:
        words = split_words(block["text"])
        kinds = np.where(
            np.isin(shortest_stem_hashes(words), cue_stem_hashes), _LOOKALIKE, _PLAIN
        )
        candidate_idx = np.flatnonzero(kinds)
        word_idx, feature_hashes = features(words.take(candidate_idx))
        kinds[candidate_idx[word_idx[np.isin(feature_hashes, cue_hashes)]]] = _CUED
        tags = (kinds == _CUED) & block["toxic"].to_numpy(zero_copy_only=False)[
            words.owners
        ]
        doc_idx, window_idx = enumerate_lists(-(-words.counts // rule.window_words))
        offsets = np.append(
            words.offsets[doc_idx] + window_idx * rule.window_words, len(words)
        )
        return {
            "doc_id": block["doc_id"].take(doc_idx),
            "place": window_idx,
            "kind": reduce_lists(np.maximum, kinds, offsets),
            "words": pa.ListArray.from_arrays(offsets, words.strings()),
            "tags": pa.ListArray.from_arrays(offsets, tags),
        }

    schema = "doc_id bigint, place bigint, kind int, words array<string>, tags array<boolean>"
    windows_df = materialize(map_text_blocks(sample_df, tag_windows, schema))
    class_counts = count_by_class(windows_df, "kind")
    sampled_windows_df = stratified_sample(
        windows_df, "kind", class_counts, rule.windows_per_kind, "doc_id", "place"
    )
    return sampled_windows_df.select("words", "tags")
