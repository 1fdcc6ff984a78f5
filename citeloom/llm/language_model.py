"""An n-gram language model over a full corpus, stored as a sharded Elias-Fano trie.

The model is unpruned, so it grows with the corpus and is never collected or broadcast. Instead,
n-grams are shuffled to their shard for both counting and scoring. The shard key is the word before
the predicted one, which co-locates everything needed for smoothing and backoff.

A skewed word, one that is too frequent for a single shard, is salted into buckets by the word that
precedes it. Each of its longer contexts stays within one shard. Its bigrams are aggregated across
all buckets and stored separately, partitioned by next word, so the shard size affects only the
model's physical layout.

A model directory contains the ``words`` Parquet table, ``settings.json`` and ``shard-*.trie``
files. With skewed words, it also contains ``bigrams-*.counts`` and the ``bigram_totals`` table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from citeloom.llm import parcels
from citeloom.llm.kernels.arrays import (
    hash_columns,
    reduce_lists,
    run_offsets,
    stable_argsort,
    to_offsets,
)
from citeloom.llm.kernels.ngram_trie import (
    BigramCounts,
    NgramTrie,
    write_bigram_counts,
    write_trie,
)
from citeloom.llm.parcels import Records
from citeloom.llm.selection import select_texts
from citeloom.llm.tasks import BLOCK_BYTES, Columns, map_text_blocks, map_arrow_columns
from citeloom.llm.word_ids import (
    END_TOKEN_ID,
    MAX_BROADCAST_WORDS,
    TokenCounts,
    WordIdEncoder,
    assign_word_ids,
)
from citeloom.operators.relational import get_shuffle_partitions
from citeloom.session import unless_set
from citeloom.sources import storage
from citeloom.sources.scratch import scratch_scope
from citeloom.sources.task_files import open_file, write_file

# Log probabilities are summed as integer multiples of this unit, so sums are order-independent.
_LOG_UNIT = -(2.0**-16)
_SHUFFLE_BLOCK_BYTES = 2 * BLOCK_BYTES
_RECORDS_PER_BATCH = 1 << 20
_BIGRAM_FIELDS = ("word", "follower", "count")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram order, the Kneser-Ney discount and the approximate number of tokens per shard."""

    order: int = 3
    discount: float = 0.85
    shard_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 3 or not 0 < self.discount < 1:
            raise ValueError("order must be at least 3, and discount between 0 and 1")

    @property
    def fields(self) -> list[str]:
        """The column names for an n-gram's words, from the predicted word backwards."""
        return [f"back_{lag}" for lag in range(self.order)]


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.trie"


def _bigram_file_name(partition: int) -> str:
    return f"bigrams-{partition:08d}.counts"


def _n_shards(counts: TokenCounts, settings: NgramSettings) -> int:
    return counts.n_tokens // settings.shard_tokens + 1


def _extract_ngrams(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return each token and its context, padding the start of each text with ``END_TOKEN_ID``."""
    ngrams = [ids]
    for _ in range(1, order):
        ngrams.append(np.roll(ngrams[-1], 1))
        ngrams[-1][offsets[:-1]] = END_TOKEN_ID
    return ngrams


def _assign_shards(
    ngrams: list[np.ndarray], counts: TokenCounts, shard_tokens: int
) -> np.ndarray:
    """Range-partition evenly by context word id, salting skewed words across consecutive shards."""
    token_offsets, word_counts = counts.spans(ngrams[1])
    shards = token_offsets // shard_tokens
    skewed_idx = np.flatnonzero(word_counts > shard_tokens)
    shards[skewed_idx] += (hash_columns(ngrams[2][skewed_idx]) >> 1).view(np.int64) % -(
        -word_counts[skewed_idx] // shard_tokens
    )
    return shards


class _SkewedWords:
    """The words that are too frequent for one shard, and the partitioning of their bigrams."""

    def __init__(self, counts: TokenCounts, settings: NgramSettings):
        # Ids are assigned by descending count, and there are fewer skewed words than shards.
        word_counts = counts.of(np.arange(_n_shards(counts, settings)))
        self.ids = np.flatnonzero(word_counts > settings.shard_tokens)
        self.n_contexts = int(self.ids.max(initial=-1)) + 1
        max_next_words = np.minimum(word_counts[self.ids], counts.unknown)
        self._widths = np.zeros(self.n_contexts, np.int64)
        self._widths[self.ids] = -(-max_next_words // settings.shard_tokens)
        self.n_parts = int(self._widths.sum())

    def parts(self, words: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        """Return the partition id of each bigram. Every bigram must start with a skewed word."""
        hashes = (hash_columns(next_words) >> 1).view(np.int64)
        return to_offsets(self._widths)[words] + hashes % self._widths[words]


class _SkewedWordBigrams:
    """Executor-side lookup of smoothed bigram probabilities for a saved model's skewed words."""

    def __init__(
        self, spark: SparkSession, location: str, skewed: _SkewedWords, discount: float
    ):
        self._folder = storage.as_uri(spark, location)
        self._split = skewed
        self._discount = discount
        self._totals, self._n_followers = np.zeros((2, skewed.n_contexts), np.int64)
        if skewed.n_parts:
            bigram_totals = spark.read.parquet(f"{location}/bigram_totals").toArrow()
            words = bigram_totals["word"].to_numpy()
            self._totals[words] = bigram_totals["total"].to_numpy()
            self._n_followers[words] = bigram_totals["n_followers"].to_numpy()

    def chances(
        self, words: np.ndarray, next_words: np.ndarray, unigram_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(next word | word) for each bigram, interpolated with the unigram probability."""
        partitions = self._split.parts(words, next_words)
        counts = np.empty(len(words), np.int64)
        order = stable_argsort(partitions)
        for start, end in pairwise(run_offsets(partitions[order])):
            indices = order[start:end]
            with open_file(
                self._folder, _bigram_file_name(partitions[indices[0]])
            ) as stream:
                bigram_counts = BigramCounts(stream.read_buffer())
            counts[indices] = bigram_counts.of(words[indices], next_words[indices])
        backoff_mass = self._discount * self._n_followers[words]
        return (
            np.maximum(counts - self._discount, 0) + backoff_mass * unigram_probs
        ) / self._totals[words]


def _sum_adjacent_counts(records: Records, order: np.ndarray) -> Records:
    """Reorder n-grams by ``order`` and merge adjacent duplicates, summing their ``count``."""
    ordered = {name: values[order] for name, values in records.items()}
    counts = ordered.pop("count")
    runs = run_offsets(*ordered.values())
    distinct = {name: values[runs[:-1]] for name, values in ordered.items()}
    return {**distinct, "count": np.diff(to_offsets(counts)[runs])}


def _sum_ngram_counts(records: Records) -> Records:
    key_columns = (values for name, values in records.items() if name != "count")
    return _sum_adjacent_counts(records, np.argsort(hash_columns(*key_columns)))


def _merge_count_batches(batches: Iterator[Records]) -> Records:
    """Merge n-gram counts incrementally, holding only the distinct n-grams and one batch."""
    merged = next(batches)
    for batch in batches:
        merged = _sum_ngram_counts(
            {name: np.append(merged[name], batch[name]) for name in merged}
        )
    return merged


def _count_ngrams_by_shard(
    texts: DataFrame, encoder: WordIdEncoder, settings: NgramSettings
) -> DataFrame:
    """Count n-grams and pack the counts into parcels keyed by destination shard.

    A context of two skewed words may itself be too frequent for a shard. N-grams with such contexts
    are first hash-partitioned on the full n-gram and pre-aggregated, so that their shard receives
    each n-gram only once.
    """
    lookup = encoder.lookup
    counts = encoder.counts
    shard_tokens = settings.shard_tokens
    n_shards = _n_shards(counts, settings)
    schema = parcels.schema(*settings.fields, "count")

    def select_ngrams(block: pa.RecordBatch, skewed_context: bool) -> Records:
        ngrams = _extract_ngrams(*lookup.ids(block), settings.order)
        is_skewed = counts.exceeds(ngrams[1], shard_tokens) & counts.exceeds(
            ngrams[2], shard_tokens
        )
        selected = np.flatnonzero(is_skewed == skewed_context)
        records = {name: ids[selected] for name, ids in zip(settings.fields, ngrams)}
        return {**records, "count": np.ones_like(selected)}

    def pack_by_shard(records: Records) -> Columns:
        ngrams = [records[name] for name in settings.fields]
        shards = _assign_shards(ngrams, counts, shard_tokens)
        hashes = (hash_columns(*ngrams) >> 46).view(np.int64)
        order = stable_argsort((shards + ngrams[1]) << 18 | hashes)
        merged = _sum_adjacent_counts({**records, "address": shards}, order)
        return parcels.pack(merged.pop("address"), merged)

    def count_unskewed_ngrams(block: pa.RecordBatch) -> Columns:
        return pack_by_shard(select_ngrams(block, skewed_context=False))

    def partition_skewed_ngrams(block: pa.RecordBatch) -> Columns:
        records = _sum_ngram_counts(select_ngrams(block, skewed_context=True))
        return parcels.pack_by_hash(
            hash_columns(*map(records.get, settings.fields)), n_shards, records
        )

    def aggregate_skewed_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, chunks in parcels.unpack_parcels(batches, shard_tokens):
            yield pack_by_shard(_sum_ngram_counts(_merge_count_batches(chunks)))

    prepared = encoder.prepare(texts)
    unskewed_df = map_text_blocks(
        prepared, count_unskewed_ngrams, schema, _SHUFFLE_BLOCK_BYTES
    )
    if counts.counts.max() <= shard_tokens:
        return unskewed_df
    skewed_df = parcels.shuffle_parcels(
        map_text_blocks(
            prepared, partition_skewed_ngrams, schema, _SHUFFLE_BLOCK_BYTES
        ),
        n_shards,
    )
    return unskewed_df.union(
        map_arrow_columns(skewed_df, aggregate_skewed_ngrams, schema)
    )


def _shuffle_to_all_partitions(parcels_df: DataFrame, n_partitions: int) -> DataFrame:
    """Shuffle parcels, adding an empty one per partition so that every output file is written."""
    empty_parcels = parcels_df.sparkSession.range(n_partitions, numPartitions=1).select(
        col("id").cast("int"), lit(0), *(lit(b"") for _ in parcels_df.columns[2:])
    )
    return parcels.shuffle_parcels(parcels_df.union(empty_parcels), n_partitions)


def _write_bigrams(bigrams: DataFrame, skewed: _SkewedWords, location: str) -> None:
    """Sum and write continuation counts across salt buckets, whose preceding words are disjoint."""
    model_uri = storage.as_uri(bigrams.sparkSession, location)

    def merge_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partition, chunks in parcels.unpack_parcels(batches, _RECORDS_PER_BATCH):
            words, next_words, counts = map(
                _sum_ngram_counts(_merge_count_batches(chunks)).get, _BIGRAM_FIELDS
            )
            with write_file(model_uri, _bigram_file_name(partition)) as stream:
                write_bigram_counts(
                    stream, [next_words, words], counts, skewed.n_contexts
                )
            if len(words):
                yield {
                    "word": words[:1],
                    "total": [counts.sum()],
                    "n_followers": [len(words)],
                }

    shuffled = _shuffle_to_all_partitions(bigrams, skewed.n_parts)
    subtotals = map_arrow_columns(
        shuffled, merge_bigrams, "word bigint, total bigint, n_followers bigint"
    )
    totals = subtotals.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in subtotals.columns[1:])
    )
    totals.write.parquet(f"{location}/bigram_totals")


def _write_shards(
    texts: DataFrame, encoder: WordIdEncoder, settings: NgramSettings, location: str
) -> None:
    counts = encoder.counts
    n_shards = _n_shards(encoder.counts, settings)
    model_uri = storage.as_uri(texts.sparkSession, location)
    skewed = _SkewedWords(counts, settings)

    def build_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, chunks in parcels.unpack_parcels(batches, 2 * settings.shard_tokens):
            merged = _merge_count_batches(chunks)
            with write_file(model_uri, _shard_file_name(shard)) as stream:
                ngrams = [merged[name] for name in settings.fields]
                skewed_bigrams = write_trie(
                    stream,
                    ngrams,
                    merged["count"],
                    counts.chances,
                    settings.discount,
                    skewed.ids,
                )
            partitions = skewed.parts(*skewed_bigrams[:2])
            yield parcels.pack_by_hash(
                partitions, skewed.n_parts, dict(zip(_BIGRAM_FIELDS, skewed_bigrams))
            )

    shuffled = _shuffle_to_all_partitions(
        _count_ngrams_by_shard(texts, encoder, settings), n_shards
    )
    bigrams = map_arrow_columns(shuffled, build_tries, parcels.schema(*_BIGRAM_FIELDS))
    if skewed.n_parts:
        _write_bigrams(bigrams, skewed, location)
    else:
        bigrams.write.format("noop").mode("append").save()


def train_language_model(
    docs: DataFrame,
    location: str,
    settings: NgramSettings = NgramSettings(),
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count the n-grams in the full ``text`` of each row and save the model to a new directory.

    Tasks write the shards, so the directory must be on a file system that PyArrow can access from
    the executors. It becomes visible only once it is complete. A null text is treated as empty and
    contributes only the end token. Duplicate rows are counted each time. Empty input produces a
    model with no known tokens.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    with storage.new_folder(spark, location) as staging_dir, unless_set(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        with scratch_scope():
            assign_word_ids(texts).write.parquet(f"{staging_dir}/words")
        storage.write_bytes(
            spark, f"{staging_dir}/settings.json", json.dumps(asdict(settings)).encode()
        )
        encoder = WordIdEncoder(
            spark.read.parquet(f"{staging_dir}/words"), max_broadcast_words
        )
        _write_shards(texts, encoder, settings, staging_dir)
    return LanguageModel(spark, location, max_broadcast_words)


class LanguageModel:
    """An n-gram language model saved by ``train_language_model``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        saved_settings = json.loads(
            storage.read_bytes(spark, f"{location}/settings.json")
        )
        self.settings = NgramSettings(**saved_settings)
        self._words = WordIdEncoder(
            spark.read.parquet(f"{location}/words"), max_broadcast_words
        )
        self._folder = storage.as_uri(spark, location)
        skewed = _SkewedWords(self._words.counts, self.settings)
        self._bigrams = _SkewedWordBigrams(
            spark, location, skewed, self.settings.discount
        )

    @property
    def n_training_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self._words.counts.n_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of each document and return one row per ``doc_id``.

        ``score`` is the text's base-10 log probability, and ``base_score`` is the same under a
        unigram model with add-one smoothing. ``n_tokens`` counts its tokens including the end
        token, ``n_known`` counts those seen in training, and ``perplexity`` is per token. A null
        text is treated as empty. Rows that share a ``doc_id`` are averaged, so duplicating a
        document does not change its result. Rows with a null id are dropped. Other columns are
        ignored, and empty input produces empty output.
        """
        texts = self._words.prepare(select_texts(docs).dropna(subset="doc_id"))
        partial_scores = self._unigram_scores(texts).unionByName(
            self._ngram_scores(texts), True
        )
        scores = partial_scores.groupBy("doc_id").agg(
            *(avg(name).cast("bigint").alias(name) for name in ("n_tokens", "n_known")),
            avg("base_score").alias("base_score"),
            (F.sum("units") * _LOG_UNIT / count("n_tokens")).alias("score"),
        )
        return scores.withColumn("perplexity", expr("power(10, -score / n_tokens)"))

    def _unigram_scores(self, texts: DataFrame) -> DataFrame:
        lookup = self._words.lookup
        counts = self._words.counts

        def score_unigrams(block: pa.RecordBatch) -> Columns:
            ids, offsets = lookup.ids(block)
            return {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": reduce_lists(
                    np.add, ids != counts.unknown, offsets, np.int64
                ),
                "base_score": reduce_lists(
                    np.add, np.log10(counts.chances(ids)), offsets
                ),
            }

        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
        return map_text_blocks(texts, score_unigrams, schema)

    def _ngram_scores(self, texts: DataFrame) -> DataFrame:
        """Shuffle n-grams to their shards for scoring, then sum the partial scores by document."""
        lookup = self._words.lookup
        counts = self._words.counts
        bigrams = self._bigrams
        settings = self.settings
        model_uri = self._folder
        n_partitions = get_shuffle_partitions(texts)

        def build_queries(block: pa.RecordBatch) -> Columns:
            ids, offsets = lookup.ids(block)
            ngrams = _extract_ngrams(ids, offsets, settings.order)
            shards = _assign_shards(ngrams, counts, settings.shard_tokens)
            order = stable_argsort(shards)
            doc_ids = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
            records = {
                name: words[order] for name, words in zip(settings.fields, ngrams)
            }
            return parcels.pack(shards[order], {**records, "doc_id": doc_ids[order]})

        def query_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard, chunks in parcels.unpack_parcels(batches, _RECORDS_PER_BATCH):
                with open_file(model_uri, _shard_file_name(shard)) as stream:
                    trie = NgramTrie(stream.read_buffer())
                for chunk in chunks:
                    ngrams = [chunk[name] for name in settings.fields]
                    unigram_probs = counts.chances(ngrams[0])
                    skewed_idx = np.flatnonzero(
                        counts.exceeds(ngrams[1], settings.shard_tokens)
                    )
                    bigram_probs = bigrams.chances(
                        ngrams[1][skewed_idx],
                        ngrams[0][skewed_idx],
                        unigram_probs[skewed_idx],
                    )
                    log_probs = trie.log_probabilities(
                        ngrams,
                        np.log10(unigram_probs),
                        skewed_idx,
                        np.log10(bigram_probs),
                    )
                    sums = _sum_by_document(
                        chunk["doc_id"], np.rint(log_probs / _LOG_UNIT).astype(int)
                    )
                    yield parcels.pack_by_hash(
                        hash_columns(sums["doc_id"]), n_partitions, sums
                    )

        def sum_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, chunks in parcels.unpack_parcels(batches, _RECORDS_PER_BATCH):
                for chunk in chunks:
                    order = stable_argsort(chunk["doc_id"].view(np.uint64))
                    yield _sum_by_document(
                        chunk["doc_id"][order], chunk["units"][order]
                    )

        query_schema = parcels.schema(*settings.fields, "doc_id")
        queries = map_text_blocks(
            texts, build_queries, query_schema, _SHUFFLE_BLOCK_BYTES
        )
        # Any task can memory-map any shard, so AQE can safely split a skewed shard's queries.
        queries = queries.hint("rebalance", "address").sortWithinPartitions("address")
        partial_scores = map_arrow_columns(
            queries, query_tries, parcels.schema("doc_id", "units")
        )
        partial_scores = parcels.shuffle_parcels(partial_scores, n_partitions)
        return map_arrow_columns(
            partial_scores, sum_partial_scores, "doc_id bigint, units bigint"
        )


def _sum_by_document(doc_ids: np.ndarray, units: np.ndarray) -> Records:
    runs = run_offsets(doc_ids)
    return {"doc_id": doc_ids[runs[:-1]], "units": reduce_lists(np.add, units, runs)}
