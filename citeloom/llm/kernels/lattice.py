"""Subword segmentation lattices, marginalised over all paths with the forward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from citeloom.llm.kernels.arrays import (
    HashIndex,
    enumerate_lists,
    mix64,
    run_offsets,
    stable_argsort,
    to_offsets,
)
from citeloom.llm.kernels.words import Words

# Longer words are scored in parts of this size to bound the iteration count. No piece spans parts.
MAX_PART_BYTES = 256

_STOP = 256


class Lattice(NamedTuple):
    """A DAG with a node at each byte boundary of each word part and an edge per matching piece."""

    words: np.ndarray
    first_nodes: np.ndarray
    last_nodes: np.ndarray
    parts: np.ndarray
    depths: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def _sweep(self, log_probs: np.ndarray, backward: bool) -> np.ndarray:
        sources, targets = (self.sources, self.targets)[:: -1 if backward else 1]
        depths = self.depths.max() - self.depths if backward else self.depths
        order = stable_argsort(depths[targets] * len(depths) + targets)
        log_sums = np.zeros((len(depths), *log_probs.shape[1:]))
        for edges in np.split(order, run_offsets(depths[targets[order]])[1:-1]):
            edge_targets = targets[edges]
            run_starts = run_offsets(edge_targets)[:-1]
            path_scores = log_sums[sources[edges]] + log_probs[edges]
            log_sums[edge_targets[run_starts]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return log_sums

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each part's log-likelihood summed over all paths, given edge log probabilities."""
        return self._sweep(log_probs, backward=False)[self.last_nodes]

    def edge_shares(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability, using the forward-backward algorithm."""
        alpha = self._sweep(log_probs, backward=False)
        beta = self._sweep(log_probs, backward=True)
        log_totals = alpha[self.last_nodes][self.parts[self.sources]]
        return np.exp(alpha[self.sources] + log_probs + beta[self.targets] - log_totals)


class PieceTrie:
    """Trie for matching pieces in words. Pieces with a leading space match only at a word's start.

    The vocabulary must include every single byte, so that every word has a segmentation.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = [
            node_ids[prefix[:-1]] << 9 | prefix[-1] for prefix in prefixes[1:]
        ]
        self._steps = HashIndex.of(mix64(np.array(transitions, np.uint64)))
        self._pieces = np.full(len(prefixes), -1)
        self._pieces[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def lattices(self, words: Words, max_nodes: int) -> Iterator[Lattice]:
        """Yield the lattices of all words in batches of about ``max_nodes`` nodes."""
        word_ids, part_positions = enumerate_lists(words.lengths // MAX_PART_BYTES + 1)
        starts = words.starts[word_ids] - 1 + part_positions * MAX_PART_BYTES
        n_nodes = np.minimum(words.ends[word_ids] - starts, MAX_PART_BYTES) + 1
        batch_offsets = run_offsets(to_offsets(n_nodes)[:-1] // max_nodes)
        for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
            parts, depths = enumerate_lists(n_nodes[batch])
            offsets = to_offsets(n_nodes[batch])
            first_nodes = offsets[:-1]
            last_nodes = offsets[1:] - 1
            symbols = words.data[starts[batch][parts] + depths].astype(np.uint64)
            symbols[first_nodes[part_positions[batch] == 0]] = ord(" ")
            symbols[last_nodes] = _STOP
            yield Lattice(
                word_ids[batch],
                first_nodes,
                last_nodes,
                parts,
                depths,
                *self._edges(symbols),
            )

    def _edges(self, symbols: np.ndarray) -> np.ndarray:
        """Find all edges by traversing the trie from every lattice node at once."""
        sources = targets = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        edges = []
        while len(sources):
            states = (
                self._steps.find(mix64(states.view(np.uint64) << 9 | symbols[targets]))
                + 1
            )
            active = np.flatnonzero(states)
            sources = sources[active]
            targets = targets[active] + 1
            states = states[active]
            pieces = self._pieces[states]
            edges.append(
                np.array([sources, targets, pieces]).compress(pieces >= 0, axis=1)
            )
        return np.hstack(edges)
