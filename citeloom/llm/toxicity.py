"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from citeloom.functions.arrow import to_lists, to_matrix
from citeloom.llm.kernels import crf
from citeloom.llm.kernels.arrays import HashIndex, reduce_lists, run_offsets, to_offsets
from citeloom.llm.kernels.word_features import features, split_words
from citeloom.llm.kernels.words import WordCache, Words
from citeloom.llm.selection import sanitized_text, select_texts
from citeloom.llm.tasks import Columns, PerWorker, text_struct_column, map_text_blocks
from citeloom.llm.token_labels import (
    LabellingConfig,
    sample_labelled_documents,
    label_tokens,
)
from citeloom.sources.model_store import load_model, save_model
from citeloom.sources.scratch import scratch_scope

THRESHOLD = 0.5

# Prior log odds that a word is toxic.
_PRIOR_BIAS = -8.0
# Prior weights for ``_aggregate_marginals``: an expected 0.5 toxic words makes a text toxic.
_PRIOR_CALIBRATION = (-4.0, 8.0, 1.0, 1.0, 0.0)
_CALIBRATION_PENALTY = 0.5
# Ignore marginals below this value so that small probabilities don't accumulate over long texts.
_NOISE_FLOOR = 0.25
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start bigint, end bigint, probability double>>"
)


@dataclass(frozen=True)
class ToxicityTagger:
    """A trained tagger: feature hashes, CRF weights and document-level calibration weights."""

    feature_hashes: np.ndarray
    weights: crf.CrfWeights
    calibration: tuple[float, ...] = _PRIOR_CALIBRATION

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the tagger as a new version under ``location``."""
        parameters = {"hashes": self.feature_hashes, "calibration": self.calibration}
        save_model(
            spark, location, pa.Table.from_pylist([parameters | self.weights._asdict()])
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ToxicityTagger:
        """Load the latest saved version of the tagger."""
        (stored,) = load_model(spark, location).to_pylist()
        weights = crf.CrfWeights(
            np.array(stored["features"]), stored["bias"], stored["coupling"]
        )
        return cls(
            np.array(stored["hashes"], np.uint64), weights, tuple(stored["calibration"])
        )


def fit_tagger(
    sequences: DataFrame, max_sequences: int = 40_000, penalty: float = 0.02
) -> ToxicityTagger:
    """Fit the CRF to labelled tokens, given as parallel arrays of ``words`` and boolean ``tags``.

    Training uses a random sample of at most ``max_sequences`` rows, each of which should be about
    one sentence long. Rows whose arrays are null or differ in length are skipped, and null tags are
    treated as false. If no token is labelled toxic, the tagger never predicts toxicity.
    """
    valid_df = sequences.select("words", "tags").filter(
        "array_size(words) = array_size(tags)"
    )
    sample = valid_df.orderBy(xxhash64("words", "tags")).limit(max_sequences).toArrow()
    tokens, tags = (column.combine_chunks() for column in sample.columns)

    words = split_words(tokens.flatten())
    word_tags = (
        tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)[words.owners]
    )
    offsets = words.offsets[to_offsets(tokens.value_lengths().to_numpy())]
    _, first_indices, word_ids = np.unique(
        words.hashes, return_index=True, return_inverse=True
    )
    word_indices, feature_hashes = features(words.take(first_indices))
    unique_hashes, feature_ids = np.unique(feature_hashes, return_inverse=True)
    weights = crf.fit(
        (word_indices, feature_ids), word_ids, word_tags, offsets, penalty, _PRIOR_BIAS
    )
    return ToxicityTagger(unique_hashes, weights)


def _extract_toxic_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    """Return each text's runs of words with marginals of at least ``THRESHOLD``, as character spans."""
    flagged = np.flatnonzero(marginals >= THRESHOLD)
    text_indices = np.searchsorted(words.offsets, flagged, "right") - 1
    runs = run_offsets(flagged - np.arange(len(flagged)), text_indices)
    text_indices = text_indices[runs[:-1]]
    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_char_offsets(words.text_starts[text_indices])
    spans = {
        "start": to_char_offsets(words.starts[flagged[runs[:-1]]]) - text_starts,
        "end": to_char_offsets(words.ends[flagged[runs[1:] - 1]]) - text_starts,
        "probability": reduce_lists(np.maximum, marginals[flagged], runs),
    }
    offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(spans).to_struct_array())


def _aggregate_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build calibration features from each text's expected toxic word count (its summed marginals).

    The columns are an intercept, the portions of that count in [0, 1], [1, 2] and [2, 3], and the
    text's log length, weighted so that it only applies when the count is between 0 and 3.
    """
    expected_count = reduce_lists(
        np.add, marginals * (marginals >= _NOISE_FLOOR), words.offsets
    )
    first, second, third = np.clip(expected_count - np.arange(3)[:, None], 0, 1)
    length_feature = (first - third) * np.log1p(words.counts)
    return np.column_stack(
        [np.ones(len(expected_count)), first, second, third, length_feature]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _Scorer:
    def __init__(self, tagger: ToxicityTagger):
        self._weights = tagger.weights
        self._calibration = tagger.calibration
        self._known = HashIndex.of(tagger.feature_hashes)
        self._cache = WordCache(self._emissions)

    def _emissions(self, words: Words) -> pa.Array:
        word_indices, feature_hashes = features(words)
        weights = np.append(self._weights.features, 0)[self._known.find(feature_hashes)]
        return pa.array(
            np.bincount(word_indices, weights, len(words)) + self._weights.bias
        )

    def marginals(self, words: Words) -> np.ndarray:
        emissions = self._cache.values(words).to_numpy()
        return crf.forward_backward(
            emissions, self._weights.coupling, words.offsets
        ).marginals

    def judge(self, texts: pa.Array) -> Columns:
        words = split_words(texts)
        marginals = self.marginals(words)
        scores = _sigmoid(_aggregate_marginals(words, marginals) @ self._calibration)
        return {
            "score": scores * (words.counts > 0),
            "spans": _extract_toxic_spans(words, marginals),
        }


def calibrate(
    tagger: ToxicityTagger, sample: DataFrame, max_texts: int = 20_000
) -> ToxicityTagger:
    """Fit the calibration weights on at most ``max_texts`` rows of ``text`` and ``toxic`` labels.

    If non-toxic texts occasionally contain an offensive word, the calibrated tagger won't flag a
    long text for a single such word.
    """
    scorer = PerWorker(sample.sparkSession, _Scorer, tagger)

    def compute_features(block: pa.RecordBatch) -> Columns:
        words = split_words(block["text"])
        text_features = to_lists(
            _aggregate_marginals(words, scorer.get().marginals(words))
        )
        return {
            "doc_id": block["doc_id"],
            "toxic": block["toxic"],
            "evidence": text_features,
        }

    schema = "doc_id bigint, toxic boolean, evidence array<double>"
    shuffled_df = map_text_blocks(sample, compute_features, schema).orderBy(
        xxhash64("doc_id")
    )
    examples = shuffled_df.limit(max_texts).toArrow()
    is_toxic = examples["toxic"].to_numpy()
    prior = np.array(_PRIOR_CALIBRATION)
    feature_matrix = to_matrix(examples["evidence"]).reshape(len(examples), len(prior))

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = feature_matrix @ (prior + delta)
        l2_gradient = _CALIBRATION_PENALTY * delta
        loss = (
            np.logaddexp(0, log_odds).sum()
            - log_odds[is_toxic].sum()
            + l2_gradient @ delta / 2
        )
        return loss, (_sigmoid(log_odds) - is_toxic) @ feature_matrix + l2_gradient

    return replace(
        tagger, calibration=tuple(prior + crf.minimise_lbfgs(objective, len(prior)))
    )


def train_tagger(
    docs: DataFrame, labels: DataFrame, rule: LabellingConfig = LabellingConfig()
) -> ToxicityTagger:
    """Fit and calibrate a tagger from document-level labels; see ``token_labels``."""
    with scratch_scope():
        sample = sample_labelled_documents(docs, labels, rule)
        return calibrate(fit_tagger(label_tokens(sample, rule)), sample)


def _prediction_column(docs: DataFrame, tagger: ToxicityTagger) -> Column:
    scorer = PerWorker(docs.sparkSession, _Scorer, tagger)

    def predict(texts: pa.Array) -> Columns:
        return scorer.get().judge(texts)

    return text_struct_column(predict, _PREDICTION_SCHEMA, sanitized_text(docs))


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return each row's ``doc_id``, document-level toxicity ``score`` and toxic ``spans``.

    The score is the probability that the text is toxic, given its word marginals. Each span has
    zero-based character offsets ``start`` and ``end`` (exclusive) and its maximum ``probability``.

    Null texts and texts without words score 0. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored. No shuffle is required.
    """
    texts = select_texts(docs)
    scored_df = texts.select(
        "doc_id", _prediction_column(texts, tagger).alias("verdict")
    )
    return scored_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_prediction_column(docs, tagger)["score"] < threshold)
