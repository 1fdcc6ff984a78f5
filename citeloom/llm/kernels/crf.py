"""A linear-chain conditional random field (Lafferty et al., 2001) with binary tags.

With two tags, a sequence's score is the sum of the emission scores of its words tagged 1, plus a
coupling (transition) weight for each adjacent pair tagged 1. Sequences are batched by concatenating
them into one chain with no coupling across sequence boundaries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Above this emission score, the probability of tag 1 is 1 to floating-point precision.
_MAX_EMISSION = 120.0
_MAX_COUPLING = 40.0
_MAX_STEPS = 2_000
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS threads, whose overhead outweighs the speedup here."""
    return np.einsum("i,i", left, right)


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the input to each map in the chain m -> (a + b m) / (1 + c m), starting from m = 1.

    These Mobius maps are closed under composition, so the prefix scan recursively merges adjacent
    pairs. The number of array operations is therefore logarithmic in the text length.
    """
    values = np.ones(len(a))
    if len(a) > 1:
        f, g = slice(0, len(a) - 1, 2), slice(1, None, 2)
        composed = np.ones((3, (len(a) + 1) // 2))
        n_pairs = len(a) // 2
        composed[:, :n_pairs] = (
            a[g] + b[g] * a[f],
            a[g] * c[f] + b[g] * b[f],
            c[f] + c[g] * b[f],
        )
        composed[:, :n_pairs] /= 1 + c[g] * a[f]
        values[::2] = _scan_mobius_maps(*composed)
        values[g] = (a[f] + b[f] * values[f]) / (1 + c[f] * values[f])
    return values


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each word's odds of tag 1, given the words up to and including it.

    ``transitions[i]`` is the transition factor between words i and i + 1.
    """
    return odds * _scan_mobius_maps(np.ones(len(odds)), transitions * odds, odds)


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words that follow another in the same sequence, plus a trailing False."""
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask


class Posterior(NamedTuple):
    """Per-word marginals of tag 1, expected count of 1-1 transitions and log partition function."""

    marginals: np.ndarray
    n_pairs: float
    log_partition: float


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> Posterior:
    """Run the forward-backward algorithm on the sequences delimited by ``offsets``."""
    clipped = np.minimum(emissions, _MAX_EMISSION)
    is_coupled = _has_predecessor(offsets)
    odds = np.exp(clipped)
    transitions = np.where(is_coupled, np.exp(coupling), 1)
    forward = _forward_odds(odds, transitions[1:])
    backward = np.append(_forward_odds(odds[::-1], transitions[-2::-1])[::-1], 0)[1:]
    joint = forward * transitions[1:] * backward
    total = 1 + forward + backward + joint
    log_partition = np.log1p(forward).sum() + (emissions - clipped).sum()
    return Posterior(
        (forward + joint) / total, _dot(joint / total, is_coupled[1:]), log_partition
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS. It must return its value and gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(_dot(delta_x, step) / _dot(delta_x, delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * _dot(delta_x, delta_grad) / _dot(delta_grad, delta_grad)
        else:
            step = step / max(np.linalg.norm(step), 1)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - _dot(delta_grad, step) / _dot(delta_x, delta_grad)) * delta_x
            )
        if -_dot(gradient, step) <= _TOLERANCE * max(value, 1):
            return params

        while (trial := objective(params + step))[0] > value + 1e-4 * _dot(
            gradient, step
        ):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    raise ArithmeticError(f"the fit has not converged after {_MAX_STEPS} steps")


class CrfWeights(NamedTuple):
    """CRF parameters. A word's emission score is ``bias`` plus the weights of its features."""

    features: np.ndarray
    bias: float
    coupling: float


def fit(
    features: tuple[np.ndarray, np.ndarray],
    word_types: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float,
    prior_bias: float,
) -> CrfWeights:
    """Maximise the log-likelihood of ``tags`` minus ``l2_penalty`` times half the squared weights.

    Word ``i`` has type ``word_types[i]``, and ``features`` holds parallel arrays of type ids and
    feature ids. The bias is regularised towards ``prior_bias`` rather than 0.
    """
    type_ids, feature_ids = features
    n_types = word_types.max(initial=-1) + 1
    n_features = feature_ids.max(initial=-1) + 1
    n_pairs = np.sum(
        np.append(False, tags) & np.append(tags, False) & _has_predecessor(offsets)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        emissions = (
            np.bincount(type_ids, weights[feature_ids], n_types)[word_types]
            + bias
            + prior_bias
        )
        if abs(coupling) > _MAX_COUPLING:
            return np.inf, params
        posterior = forward_backward(emissions, coupling, offsets)
        loss = posterior.log_partition - emissions[tags].sum() - coupling * n_pairs
        residuals = np.bincount(word_types, posterior.marginals - tags, n_types)
        feature_grads = np.bincount(feature_ids, residuals[type_ids], n_features)
        gradient = np.append(
            feature_grads, [residuals.sum(), posterior.n_pairs - n_pairs]
        )
        return (
            loss + l2_penalty * _dot(params, params) / 2,
            gradient + l2_penalty * params,
        )

    best_params = minimise_lbfgs(objective, n_features + 2)
    return CrfWeights(best_params[:-2], best_params[-2] + prior_bias, best_params[-1])
