"""A text embedder trained on the document corpus itself."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    isnotnull,
    lit,
)

from citeloom.functions.arrow import iter_slices, to_lists, to_matrix
from citeloom.functions.text import has_terms, terms
from citeloom.functions.vectors import distance, normalize_rows
from citeloom.learning.sums import sum_over_rows
from citeloom.models.embedders import Embedder
from citeloom.models.terms import TermMatrix
from citeloom.operators.embedding import embed
from citeloom.operators.relational import cached, lookup_join
from citeloom.sources.model_store import load_model, save_model

# The squared distance between two orthogonal unit vectors.
UNRELATED_DISTANCE = 2.0

_SLICE_TEXTS = 64
_TEXTS_PER_LOOKUP = 16 * _SLICE_TEXTS
# Blocks are multiplied in single precision, so the model depends on which texts share a block.
_TEXTS_PER_BATCH = 10_000


def _hash_terms_to_buckets(term_list: Sequence[str], n_buckets: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(term.encode()) % n_buckets for term in term_list], np.int64
    )


def _count_by_hash_bucket(doc_freqs: DataFrame, n_buckets: int) -> np.ndarray:
    buckets, counts = (
        doc_freqs.groupBy(crc32("term") % n_buckets).sum("count").toArrow().columns
    )
    return np.bincount(buckets.to_numpy(), counts.to_numpy(), n_buckets)


def _iter_weighted_blocks(
    term_matrix: TermMatrix, term_ids: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield dense document-term blocks of a few texts each, with the term ids of their columns."""
    for rows in iter_slices(term_matrix.n_texts, _SLICE_TEXTS):
        entries = slice(*np.searchsorted(term_matrix.rows, [rows.start, rows.stop]))
        unique_ids, columns = np.unique(
            term_ids[term_matrix.columns[entries]], return_inverse=True
        )
        block = np.zeros(
            (min(_SLICE_TEXTS, term_matrix.n_texts - rows.start), len(unique_ids)),
            np.float32,
        )
        block[term_matrix.rows[entries] - rows.start, columns] = weights[unique_ids][
            columns
        ]
        yield normalize_rows(block), unique_ids


class TopicEmbedder:
    """Embeds text as a concatenation of topic features and hashed term features.

    The first half of the vector uses latent semantic analysis (Deerwester et al., 1990), which
    groups terms that co-occur in chunks. The second half uses IDF-weighted feature hashing, which
    distinguishes names and covers out-of-vocabulary words.

    ``weights`` and ``topics`` have one row per ``vocabulary`` term, followed by the hash buckets
    shared by all out-of-vocabulary terms.
    """

    batch_size = 2048

    def __init__(
        self, vocabulary: Sequence[str], weights: np.ndarray, topics: np.ndarray
    ):
        self.vocabulary = pa.array(vocabulary, pa.large_string())
        self.weights = weights
        self.topics = topics.astype(np.float32)
        self.dimension = 2 * topics.shape[1]
        self._n_shared = len(weights) - len(vocabulary)
        model_bytes = (
            " ".join(vocabulary).encode()
            + self.weights.tobytes()
            + self.topics.tobytes()
        )
        self.name = f"topics-{hashlib.sha256(model_bytes).hexdigest()[:12]}"

    @classmethod
    def fit(
        cls,
        chunks: DataFrame,
        n_topics: int = 128,
        own_rows: int = 32_768,
        shared_rows: int = 32_768,
        passes: int = 2,
    ) -> TopicEmbedder:
        """Train on every term in the ``content`` column, using subspace iteration.

        The top ``own_rows`` terms by document frequency get a dedicated row, and the rest are
        hashed into ``shared_rows`` buckets, so the model does not grow with the corpus.
        """
        texts = chunks.select("content").filter(isnotnull("content"))
        chunk_terms = texts.select(
            explode(array_distinct(terms("content"))).alias("term")
        )
        with cached(chunk_terms.groupBy("term").count()) as doc_freqs:
            top_terms = doc_freqs.orderBy(desc("count"), "term").limit(own_rows)
            vocabulary, counts = top_terms.toArrow().to_pydict().values()
            bucket_counts = np.zeros(1)
            if len(vocabulary) == own_rows:
                bucket_counts = _count_by_hash_bucket(doc_freqs, shared_rows)
                np.subtract.at(
                    bucket_counts,
                    _hash_terms_to_buckets(vocabulary, shared_rows),
                    counts,
                )
        counts = np.append(counts, bucket_counts)
        min_count = counts[counts > 0].min(initial=counts.max() or 1)
        weights = np.log1p(texts.count() / np.maximum(counts, min_count)) ** 2

        topics = np.random.default_rng(0).standard_normal((len(weights), n_topics))
        embedder = cls(vocabulary, weights, topics)
        for _ in range(passes):
            embedder = cls(vocabulary, weights, embedder._refined_topics(texts))
        return embedder

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> TopicEmbedder:
        """Load a model written by ``save``."""
        table = load_model(spark, location).sort_by("place")
        weights = table["weight"].to_numpy()
        topics = to_matrix(table["topics"])
        return cls(table["term"].drop_null().to_pylist(), weights, topics)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save each row's term, weight and topics. Hash bucket rows have a null term."""
        parameters = {
            "place": np.arange(len(self.weights)),
            "term": pa.array(
                self.vocabulary.to_pylist() + [None] * self._n_shared, pa.string()
            ),
            "weight": self.weights,
            "topics": to_lists(self.topics),
        }
        save_model(spark, location, pa.table(parameters))

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return one embedding per text, with unit length if the text contains any terms."""
        term_matrix, term_ids = self._look_up(texts)
        # Sum each text separately in a fixed order, so identical texts get identical vectors.
        sorted_ids = (
            np.sort(term_matrix.rows << 32 | term_ids[term_matrix.columns]) & 0xFFFFFFFF
        )
        ids_by_text = np.split(
            sorted_ids,
            np.searchsorted(term_matrix.rows, np.arange(1, term_matrix.n_texts)),
        )
        semantic = np.array(
            [self.weights[ids] @ self.topics[ids] for ids in ids_by_text]
        )
        lexical = term_matrix.hashed(
            self.dimension // 2, np.rint(1024 * self.weights[term_ids])
        )
        return normalize_rows(
            np.hstack([normalize_rows(semantic), normalize_rows(lexical)])
        )

    def _look_up(self, texts: Sequence[str]) -> tuple[TermMatrix, np.ndarray]:
        term_matrix = TermMatrix.of(texts)
        term_ids = np.array(
            pc.index_in(term_matrix.vocabulary, self.vocabulary).fill_null(-1)
        )
        oov_terms = term_matrix.vocabulary.filter(term_ids < 0).to_pylist()
        term_ids[term_ids < 0] = len(self.vocabulary) + _hash_terms_to_buckets(
            oov_terms, self._n_shared
        )
        return term_matrix, term_ids

    def _refined_topics(self, texts: DataFrame) -> np.ndarray:
        """Multiply the topics by the term co-occurrence matrix and orthonormalize the result."""

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for rows in iter_slices(len(batch), _TEXTS_PER_LOOKUP):
                term_matrix, term_ids = self._look_up(
                    batch["content"][rows].to_pylist()
                )
                for block, unique_ids in _iter_weighted_blocks(
                    term_matrix, term_ids, self.weights
                ):
                    total[unique_ids] += block.T @ (block @ self.topics[unique_ids])

        product = sum_over_rows(
            texts, self.topics.shape, accumulate, batch_rows=_TEXTS_PER_BATCH
        )
        eigenvalues, eigenvectors = np.linalg.eigh(product.T @ product)
        is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
        return product @ (
            eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
        )


def compute_pair_distances(
    pairs: DataFrame, questions: DataFrame, chunks: DataFrame, embedder: Embedder
) -> DataFrame:
    """Add the embedding ``distance`` between question and chunk to each (``qid``, ``id``) pair.

    Each text is embedded once, regardless of how many pairs reference it. Pairs are dropped if
    either text is missing or has no terms.
    """

    def embed_referenced_texts(df: DataFrame, key: str, text_col: str) -> DataFrame:
        referenced = df.join(pairs.select(key).distinct(), key, "left_semi")
        with_terms = referenced.filter(has_terms(text_col))
        return embed(with_terms, text_col, embedder).select(
            key, col("embedding").alias(f"{text_col}_vector")
        )

    question_vectors = embed_referenced_texts(
        questions.select("qid", "question").distinct(), "qid", "question"
    )
    chunk_vectors = embed_referenced_texts(chunks, "id", "content")
    joined = lookup_join(
        lookup_join(pairs, question_vectors, "qid"), chunk_vectors, "id"
    )
    pair_distance = coalesce(
        distance("question_vector", "content_vector"), lit(UNRELATED_DISTANCE)
    )
    return joined.select(*pairs.columns, pair_distance.alias("distance"))
