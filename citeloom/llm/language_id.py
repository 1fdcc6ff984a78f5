"""Language identification with unigram models over a fixed, published subword vocabulary.

Each language has its own piece probabilities. A text's likelihood is marginalized over all of its
segmentations into pieces. Pieces never cross word boundaries, so the likelihood factorizes over
words, and each distinct word is scored once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from sentencepiece import SentencePieceProcessor

from citeloom.functions.arrow import to_lists
from citeloom.learning.sums import sum_over_rows
from citeloom.llm.kernels.arrays import hash_columns, reduce_lists
from citeloom.llm.kernels.lattice import PieceTrie
from citeloom.llm.kernels.words import LETTERS, WordCache, Words
from citeloom.llm.selection import (
    count_by_class,
    stratified_sample,
    sanitized_text,
    select_texts,
)
from citeloom.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    PerWorker,
    text_struct_column,
    map_text_blocks,
)
from citeloom.operators.relational import by_key
from citeloom.sources.model_store import load_model, save_model
from citeloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_SMOOTHING_WEIGHT = 0.01
_VALUES_PER_LATTICE = 1 << 18
_MAX_CACHED_VALUES = 1 << 23


def read_pieces(model_file: str) -> list[bytes]:
    """Return the lowercase pieces of a SentencePiece vocabulary, plus every single byte."""
    processor = SentencePieceProcessor(model_file=model_file)
    pieces = processor.id_to_piece(list(range(len(processor))))
    encoded = {
        piece.replace("▁", " ").encode() for piece in pieces if piece == piece.lower()
    }
    return sorted(encoded | {bytes([byte]) for byte in range(256)})


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LETTERS)


def _has_letter(strings: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(strings, r"\pL").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Log priors for the languages and a piece-by-language matrix of log probabilities."""

    pieces: list[bytes]
    languages: list[str]
    priors: np.ndarray
    piece_weights: np.ndarray

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model as a new version under ``location``."""
        parameters = {
            "pieces": [self.pieces],
            "languages": [self.languages],
            "priors": [self.priors],
            "piece_weights": to_lists(self.piece_weights.reshape(1, -1)),
        }
        save_model(spark, location, pa.table(parameters))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageIdentifier:
        """Load the latest model version from ``location``."""
        pieces, languages, priors, weights = (
            load_model(spark, location).to_pylist()[0].values()
        )
        return cls(
            pieces, languages, np.array(priors), np.reshape(weights, (len(pieces), -1))
        )


class _Scorer:
    def __init__(self, model: LanguageIdentifier):
        self._model = model
        self._width = len(model.languages)
        self._trie = PieceTrie(model.pieces)
        self._cache = WordCache(
            self._score_words, _MAX_CACHED_VALUES // max(self._width, 4)
        )

    def _score_words(self, words: Words) -> pa.Array:
        scores = np.zeros((len(words), self._width))
        for lattice in self._trie.lattices(words, _VALUES_PER_LATTICE // self._width):
            weights = self._model.piece_weights[lattice.pieces]
            np.add.at(scores, lattice.words, lattice.log_likelihoods(weights))
        scores[~_has_letter(words.strings())] = 0
        return pa.FixedSizeListArray.from_arrays(
            scores.astype(np.float32).ravel(), self._width
        )

    def identify(self, texts: pa.Array) -> Columns:
        words = _words(texts)
        word_scores = (
            self._cache.values(words).flatten().to_numpy().reshape(-1, self._width)
        )
        log_joint = (
            reduce_lists(np.add, word_scores, words.offsets, np.float64)
            + self._model.priors
        )
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predictions = np.take(self._model.languages, log_joint.argmax(axis=1))
        has_letter = _has_letter(texts)
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, posteriors, 0),
        }


def _count_words(examples: DataFrame, languages: list[str]) -> DataFrame:
    def count_words(block: pa.RecordBatch) -> Columns:
        words = _words(block["text"])
        lang_ids = pc.index_in(block["lang"], pa.array(languages)).to_numpy()[
            words.owners
        ]
        keys = hash_columns(words.hashes, lang_ids)
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        return {
            "language": lang_ids[first_idx],
            "word": words.take(first_idx).strings(),
            "n": counts,
        }

    schema = "language int, word string, n bigint"
    counts = map_text_blocks(examples, count_words, schema, 4 * BLOCK_BYTES)
    return by_key(counts, "word").groupBy("language", "word").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    word_counts: DataFrame, trie: PerWorker[PieceTrie], weights: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count per language over all segmentations (the E-step)."""
    weights_bc = word_counts.sparkSession.sparkContext.broadcast(weights)

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        lang_ids = batch["language"].to_numpy()
        counts = batch["n"].to_numpy()
        for lattice in trie.get().lattices(
            Words.of(batch["word"]), _VALUES_PER_LATTICE
        ):
            word_idx = lattice.words[lattice.parts[lattice.sources]]
            indices = lattice.pieces, lang_ids[word_idx]
            np.add.at(
                acc,
                indices,
                counts[word_idx] * lattice.edge_shares(weights_bc.value[indices]),
            )

    return sum_over_rows(word_counts, weights.shape, accumulate_counts)


def _compute_smoothed_weights(expected_counts: np.ndarray) -> np.ndarray:
    """Return log probabilities smoothed with pooled counts, so unseen pieces favour no language."""
    pooled_counts = expected_counts.sum(axis=1, keepdims=True) + 1
    lang_probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * lang_probs
        + _SMOOTHING_WEIGHT * pooled_counts / pooled_counts.sum()
    )


def train_language_identifier(
    examples: DataFrame,
    pieces: list[bytes],
    texts_per_language: int = 5_000,
    n_passes: int = 3,
) -> LanguageIdentifier:
    """Fit piece probabilities to the ``text`` and ``lang`` columns by expectation maximisation.

    Training uses a stratified sample, keyed on ``doc_id``, of about ``texts_per_language`` full
    texts per language. Rows with a null text or language are dropped. If no rows remain, the model
    predicts ``UNDETERMINED`` for every text, with a score of 1 for texts that contain letters.
    """
    labelled = examples.dropna(subset=["text", "lang"]).select(
        "doc_id", sanitized_text(examples), "lang"
    )
    class_counts = count_by_class(labelled, "lang") or {UNDETERMINED: 1}
    languages = list(class_counts)
    n_texts = np.array(list(class_counts.values()))
    sample = stratified_sample(
        labelled, "lang", class_counts, texts_per_language, "doc_id"
    )
    trie = PerWorker(examples.sparkSession, PieceTrie, pieces)
    weights = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    with scratch_scope():
        word_counts = materialize(_count_words(sample, languages))
        for _ in range(n_passes):
            weights = _compute_smoothed_weights(
                _compute_expected_counts(word_counts, trie, weights)
            )
    return LanguageIdentifier(
        pieces, languages, np.log(n_texts / n_texts.sum()), weights
    )


def _predict_language(docs: DataFrame, model: LanguageIdentifier) -> Column:
    scorer = PerWorker(docs.sparkSession, _Scorer, model)

    def identify(texts: pa.Array) -> Columns:
        return scorer.get().identify(texts)

    return text_struct_column(
        identify, "lang_pred string, score double", sanitized_text(docs)
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict the most likely language of each row's full text, along with its probability.

    Returns ``doc_id``, ``lang_pred`` and ``score``. Case, digits and punctuation are ignored, and
    ties are broken by language name. A text that is null or has no letters is ``UNDETERMINED``,
    with a score of 0. Each input row produces one output row, including duplicates and rows with a
    null id. Other columns are ignored. No shuffle is required.
    """
    texts = select_texts(docs)
    predictions = texts.select(
        "doc_id", _predict_language(texts, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (any by default), preserving all columns.

    Texts with no letters or with a language probability below ``min_score`` are dropped.
    """
    predictions = docs.select(
        struct("*").alias("row"), _predict_language(docs, model).alias("verdict")
    )
    filtered = predictions.filter(
        (col("verdict.score") > 0) & (col("verdict.score") >= min_score)
    )
    if languages is not None:
        filtered = filtered.filter(col("verdict.lang_pred").isin(languages))
    return filtered.select("row.*")
