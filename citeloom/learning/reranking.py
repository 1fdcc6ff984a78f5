"""Reranking of search hits with a model trained on relevance judgements."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    desc,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from citeloom.evaluation.judgements import aggregate_judgements
from citeloom.functions.arrow import to_lists, to_matrix
from citeloom.functions.text import terms
from citeloom.functions.vectors import distance, filter_valid_vectors, diagnose_vector
from citeloom.learning.sums import sum_over_rows
from citeloom.operators.ordering import rank_per_group
from citeloom.operators.relational import by_key, cached, lookup_join
from citeloom.sources.model_store import load_model, save_model

# Distances are log-scaled so that a single outlier can't distort the fit. Term overlap is also
# weighted by character count, since long words tend to be more informative.
FEATURES = {
    "constant": "1",
    "logged_distance": "signum(distance) * log1p(abs(distance))",
    "vector_distance": "log1p(gap)",
    "lacks_vector": "gap IS NULL",
    "shared_terms": "try_divide(array_size(shared), array_size(asked))",
    "shared_letters": "try_divide(length(array_join(shared, '')), length(array_join(asked, '')))",
    "chunk_terms": "log1p(array_size(held))",
}

_L2_PENALTY = 1e-2
_CONVERGENCE_TOLERANCE_PER_PAIR = 1e-3


def build_hit_features(
    hits: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    vectors: DataFrame,
    dimension: int,
) -> DataFrame:
    """Compute ``FEATURES`` for each distinct hit, including hits with a missing text or vector."""
    question_inputs = questions.dropDuplicates(["qid"]).select(
        "qid",
        array_distinct(terms("question")).alias("asked"),
        when(diagnose_vector(dimension).isNull(), col("embedding")).alias(
            "asked_vector"
        ),
    )
    chunk_terms = chunks.select("id", array_distinct(terms("content")).alias("held"))
    chunk_inputs = chunk_terms.join(
        filter_valid_vectors(vectors, dimension), "id", "full"
    )
    pairs = lookup_join(by_key(hits, "qid", "id"), question_inputs, "qid", "left")
    pairs = lookup_join(pairs, chunk_inputs, "id", "left").withColumns(
        {
            "gap": distance("asked_vector", "embedding"),
            "shared": array_intersect("held", "asked"),
        }
    )
    feature_exprs = (
        f"zeroifnull(double({expr})) AS {name}" for name, expr in FEATURES.items()
    )
    return pairs.selectExpr("qid", "id", "distance", *feature_exprs)


def _fold(n_folds: int) -> Column:
    return pmod(xxhash64("qid"), lit(n_folds)).cast("int")


def _compute_newton_terms(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute each model's Hessian, gradient and two class counts over its training folds."""
    n_folds, n_features = weights.shape

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        features = np.column_stack([batch[name] for name in FEATURES])
        folds = np.asarray(batch["fold"])
        relevant = np.asarray(batch["relevant"])
        for fold, total in enumerate(totals):
            x = features[folds != fold]
            y = relevant[folds != fold]
            probability = 0.5 * (1 + np.tanh(0.5 * x @ weights[fold]))
            total[:-2] += x.T @ (x * (probability * (1 - probability))[:, None])
            total[-2] += x.T @ (y - probability)
            total[-1, :2] += y.sum(), (~y).sum()

    return sum_over_rows(examples, (n_folds, n_features + 2, n_features), accumulate)


@dataclass(frozen=True)
class Reranker:
    """One logistic regression model per fold of questions, trained on all the other folds.

    Questions are always scored out of fold, by the model that saw none of their labels.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        n_folds: int = 5,
        max_steps: int = 50,
    ) -> Reranker:
        """Train all folds together with Newton's method, scanning the labelled hits once per step.

        A model with no positive or no negative examples falls back to scoring by negated distance.
        Raises ``ArithmeticError`` if any model does not converge within ``max_steps``.
        """
        labelled = features.join(aggregate_judgements(labels), ["qid", "id"])
        weights = np.zeros((n_folds, len(FEATURES)))
        active = np.ones(n_folds, bool)
        with cached(
            labelled.select(_fold(n_folds).alias("fold"), "relevant", *FEATURES)
        ) as examples:
            for _ in range(max_steps):
                totals = _compute_newton_terms(examples, weights)
                gradients, class_counts = (
                    totals[:, -2] - _L2_PENALTY * weights,
                    totals[:, -1, :2],
                )
                hessians = totals[:, :-2] + _L2_PENALTY * np.eye(len(FEATURES))
                steps = np.linalg.solve(hessians, gradients[..., None])[..., 0]
                weights[active] += steps[active]
                # Each model stops independently, so held-out labels can't leak via its step count.
                gains = 0.5 * np.sum(steps * gradients, axis=1)
                active &= gains > _CONVERGENCE_TOLERANCE_PER_PAIR * class_counts.sum(
                    axis=1
                )
                if not active.any():
                    break
            else:
                raise ArithmeticError(
                    f"the reranker has not converged after {max_steps} steps"
                )
        weights[class_counts.min(axis=1) == 0] = 0
        return cls(weights)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Reranker:
        """Load a model written by ``save``."""
        return cls(to_matrix(load_model(spark, location).sort_by("fold")["weights"]))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the ``weights`` of each ``fold``, in ``FEATURES`` order."""
        folds = np.arange(len(self.weights))
        save_model(
            spark,
            location,
            pa.table({"fold": folds, "weights": to_lists(self.weights)}),
        )

    def rank(self, features: DataFrame) -> DataFrame:
        """Return each hit's ``score`` (higher is more relevant) and per-question ``rank``."""
        fold = _fold(len(self.weights))
        fold_weights = (get(lit(column.tolist()), fold) for column in self.weights.T)
        score = sum(col(name) * weight for name, weight in zip(FEATURES, fold_weights))
        is_trained = get(lit(self.weights.any(axis=1).tolist()), fold)
        score = when(is_trained, score).otherwise(-col("distance"))
        scored = features.select("qid", "id", score.alias("score"))
        return rank_per_group(scored, "qid", [desc("score"), "id"])
