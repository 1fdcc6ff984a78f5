"""Build a vocabulary with ids ordered by descending word count, and encode texts with it.

Texts are split on ASCII whitespace, A to Z are lower-cased, and each text gets one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct, xxhash64

from citeloom.llm.kernels.arrays import HashIndex, hash_columns, to_offsets
from citeloom.llm.kernels.words import Words
from citeloom.llm.numbering import add_prefix_sums
from citeloom.llm.selection import lot
from citeloom.llm.tasks import (
    Columns,
    PerWorker,
    blocks,
    map_text_blocks,
    map_arrow_columns,
    to_signed_int64,
    unsigned,
)
from citeloom.operators.relational import lookup_join
from citeloom.sources.scratch import materialize

END_TOKEN_ID = 0
MAX_BROADCAST_WORDS = 1 << 22

_MAX_BUFFERED_WORDS = 1 << 21


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _tally_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count words within a task, flushing when the buffer is full. The end token has a null hash."""
    index, hashes, counts = (
        HashIndex(0),
        [np.empty(0, np.uint64)],
        np.empty(0, np.int64),
    )

    def get_buffered_counts() -> Columns:
        return {
            "word": to_signed_int64(np.concatenate(hashes)),
            "count": counts[: index.size],
        }

    for batch in batches:
        yield {"word": pa.nulls(1), "count": [len(batch)]}
        for words in (_words(batch["text"][block]) for block in blocks(batch["text"])):
            if index.size + len(words) > index.capacity:
                yield get_buffered_counts()
                index = HashIndex(max(_MAX_BUFFERED_WORDS, len(words)))
                hashes, counts = [], np.zeros(index.capacity, np.int64)
            positions = index.find(words.hashes)
            new_hashes, inverse = np.unique(
                words.hashes[positions < 0], return_inverse=True
            )
            positions[positions < 0] = index.size + inverse
            index.add(new_hashes)
            hashes.append(new_hashes)
            np.add.at(counts, positions, 1)
    yield get_buffered_counts()


def assign_word_ids(texts: DataFrame) -> DataFrame:
    """Return the ``word`` hash, ``count`` and ``id`` of each distinct token.

    The end token has a null hash and the id ``END_TOKEN_ID``. Word ids start at 1, in descending
    order of frequency.
    """
    partial_counts = map_arrow_columns(
        texts.select("text"), _tally_words, "word bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    words = counts.dropna().withColumn("lot", lot("word"))
    ranked = add_prefix_sums(
        words, "lot", {"peers": lit(1)}, ties=["word"], group=["count"]
    )
    # N tokens have fewer than sqrt(2 N) distinct counts, so a single-partition window is safe.
    count_groups = words.groupBy("count").agg(count("*").alias("n"))
    count_groups = count_groups.selectExpr(
        "count", "sum(n) OVER (ORDER BY count DESC) - n + 1 AS first_id"
    )
    word_ids = lookup_join(ranked, count_groups, "count")
    word_ids = word_ids.selectExpr("word", "count", "first_id + peers_before AS id")
    return word_ids.union(
        counts.filter("word IS NULL").withColumn("id", lit(END_TOKEN_ID))
    )


@dataclass(frozen=True)
class TokenCounts:
    """Run-length encoded token counts: run ``i`` starts at ``first_ids[i]`` and has ``counts[i]``.

    The last run is the single id shared by all out-of-vocabulary words, with a count of 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def unknown(self) -> int:
        """The id of out-of-vocabulary words, which equals the number of distinct tokens."""
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the corpus."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's count."""
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def exceeds(self, ids: np.ndarray, limit: int) -> np.ndarray:
        """Return a mask of the tokens whose count is above ``limit``."""
        n_frequent = self.first_ids[
            np.flatnonzero(self.counts > limit).max(initial=-1) + 1
        ]
        return (ids < n_frequent) & ((ids != END_TOKEN_ID) | (self.counts[0] > limit))

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each token, the cumulative count of all lower ids and its own count."""
        run_indices = np.searchsorted(self.first_ids, ids, "right") - 1
        cumulative_counts = to_offsets(np.diff(self.first_ids) * self.counts[:-1])
        counts = self.counts[run_indices]
        return (cumulative_counts - self.first_ids * self.counts)[
            run_indices
        ] + ids * counts, counts

    def chances(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's probability with add-one smoothing."""
        return (self.of(ids) + 1) / (self.n_tokens + self.unknown + 1)


class WordIdEncoder:
    """Encodes texts as word ids, using a stored table produced by ``assign_word_ids``.

    The ``max_broadcast`` most frequent words are broadcast. The rest are joined to the documents
    that contain them, so every word keeps its own id and count regardless of vocabulary size.
    """

    def __init__(self, table: DataFrame, max_broadcast: int = MAX_BROADCAST_WORDS):
        id_ranges = (
            table.groupBy("count", col("id") == END_TOKEN_ID)
            .agg(F.min("id"), F.max("id"))
            .toArrow()
        )
        id_ranges = id_ranges.sort_by("min(id)")
        n_ids = id_ranges["max(id)"].to_numpy().max(initial=-1) + 1
        first_ids = np.append(id_ranges["min(id)"].to_numpy(), n_ids)
        self.counts = TokenCounts(
            first_ids, np.append(id_ranges["count"].to_numpy(), 0)
        )

        frequent = (
            table.filter(col("id").between(1, max_broadcast))
            .select("id", "word")
            .toArrow()
        )
        hashes = np.empty(len(frequent), np.uint64)
        hashes[frequent["id"].to_numpy() - 1] = unsigned(frequent["word"])
        self.lookup = WordIdLookup(
            PerWorker(table.sparkSession, HashIndex.of, hashes), n_ids
        )
        self._rare = (
            table.filter(col("id") > max_broadcast) if n_ids - 1 > len(hashes) else None
        )

    def prepare(self, texts: DataFrame) -> DataFrame:
        """Attach the rare-word ids that ``lookup`` needs to rows of ``doc_id`` and ``text``.

        Each text gets only its own rare words, even if other rows share its ``doc_id``.
        """
        if self._rare is None:
            return texts
        keyed_df = texts.withColumn("holder", xxhash64("doc_id", "text"))
        rare_words_df = map_text_blocks(
            keyed_df, self.lookup.rare_words, "holder bigint, word bigint"
        )
        rare_ids = rare_words_df.join(self._rare, "word").groupBy("holder")
        rare_ids = rare_ids.agg(collect_set(struct("word", "id")).alias("rare"))
        return lookup_join(keyed_df, rare_ids, "holder", "left").drop("holder")


@dataclass(frozen=True)
class WordIdLookup:
    """The executor-side part of ``WordIdEncoder``."""

    frequent: PerWorker[HashIndex]
    unknown: int

    def rare_words(self, block: pa.RecordBatch) -> Columns:
        """Return each text's distinct non-broadcast words, with its ``holder`` join key."""
        words = _words(block["text"])
        rare = np.flatnonzero(self.frequent.get().find(words.hashes) < 0)
        _, first_indices = np.unique(
            hash_columns(words.hashes[rare], words.owners[rare]), return_index=True
        )
        text_indices = words.owners[rare[first_indices]]
        hashes = words.hashes[rare[first_indices]]
        return {
            "holder": block["holder"].take(text_indices),
            "word": to_signed_int64(hashes),
        }

    def ids(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets for a block of prepared texts."""
        words = _words(block["text"])
        ids = self.frequent.get().find(words.hashes) + 1
        unmatched = np.flatnonzero(ids == 0)
        ids[unmatched] = self.unknown
        if "rare" in block.schema.names:
            hashes, rare_ids = block["rare"].flatten().flatten()
            hashes, first_indices = np.unique(unsigned(hashes), return_index=True)
            positions = HashIndex.of(hashes).find(words.hashes[unmatched])
            ids[unmatched] = np.append(
                rare_ids.to_numpy()[first_indices], self.unknown
            )[positions]
        return np.insert(ids, words.offsets[1:], END_TOKEN_ID), to_offsets(
            words.counts + 1
        )
