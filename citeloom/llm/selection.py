"""Filter documents by id or by hash-based sampling, avoiding text shuffles where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from citeloom.sources.scratch import materialize_and_count

MAX_BROADCAST_IDS = 1_000_000
MAX_CLASSES = 1_000

_SAMPLING_HASH_BITS = 53


def sanitized_text(docs: DataFrame) -> Column:
    """Return ``text`` with invalid UTF-8 replaced, so that one malformed row can't fail a job."""
    return make_valid_utf8(docs["text"].cast("string")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text(docs))


def select_text_variants(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, plus a ``variant`` hash to distinguish texts that share an id."""
    return select_texts(docs).withColumn("variant", F.hash("text"))


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids, n_ids = materialize_and_count(ids.toDF("doc_id").distinct())
    lookup_df = broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids
    return docs.join(lookup_df, docs["doc_id"].eqNullSafe(lookup_df["doc_id"]), how)


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the single column of ``ids`` (null-safe semi join).

    The ids are counted eagerly. Up to ``MAX_BROADCAST_IDS`` ids are broadcast; above that
    threshold, both sides are shuffled.
    """
    return _join_ids(docs, ids, "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids``. This is the complement of ``keep_ids``."""
    return _join_ids(docs, ids, "left_anti")


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _SAMPLING_HASH_BITS) / float(
        1 << _SAMPLING_HASH_BITS
    )


def count_by_class(rows: DataFrame, label: str) -> dict:
    """Return the row count for each non-null value of ``label``, sorted by label value."""
    class_counts = (
        rows.dropna(subset=label)
        .groupBy(label)
        .count()
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} values, too many for classes"
        )
    return dict(sorted(class_counts))


def stratified_sample(
    rows: DataFrame, label: str, class_counts: dict, n_per_class: int, *key: str
) -> DataFrame:
    """Sample about ``n_per_class`` rows per class by hashing ``key``; keep smaller classes in full.

    This is a filter with no shuffle, so class imbalance does not cause partition skew.
    """
    fraction = lit(0.0)
    if class_counts:
        map_args = [
            lit(x)
            for value, n in class_counts.items()
            for x in (value, n_per_class / n)
        ]
        fraction = try_element_at(create_map(*map_args), label)
    return rows.filter(lot(lit("sample"), *key) < fraction)
