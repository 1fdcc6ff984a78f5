"""One shard of an n-gram model, stored as a compressed trie (Pibiri and Venturini, 2017).

Level k holds the k-word contexts and their followers (the words observed after them). A context's
parent is the same context without its earliest word. From level 2 on, a follower is stored as its
rank among the parent context's followers, which is much smaller than its id. Pointers and keys are
Elias-Fano sequences. Probabilities use interpolated Kneser-Ney smoothing and are quantised to one
byte.

A split word's contexts are spread across several shards, so no single shard can smooth its bigrams.
Its higher-order n-grams are stored without the bigram term, which is added at query time using the
counts from all shards.

The trie is written as an Arrow IPC file with one row per level, so it can be memory-mapped and
queried in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from citeloom.llm.kernels import elias_fano
from citeloom.llm.kernels.arrays import distinct_pairs, to_offsets
from citeloom.llm.kernels.elias_fano import EliasFano

_N_CODES = 256
_EMPTY_INDICES = np.empty(0, np.int64)


def _encode_lists(parents: np.ndarray, keys: np.ndarray, n_parents: int) -> list[bytes]:
    """Encode each parent's sorted keys, offsetting each list so the whole sequence is monotonic."""
    pointers = to_offsets(np.bincount(parents, minlength=n_parents))
    gaps = np.diff(keys, prepend=0)
    list_starts = pointers[:-1][np.diff(pointers) > 0]
    gaps[list_starts] = keys[list_starts] + 1
    return [elias_fano.encode(pointers), elias_fano.encode(to_offsets(gaps))]


class _EncodedLists:
    def __init__(self, encoded: pa.ListScalar):
        self._pointers, self._keys = (EliasFano(part.as_buffer()) for part in encoded)

    def find(
        self, parents: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's global index (-1 if missing) and its rank in its parent's list."""
        parents, keys, inverse = distinct_pairs(parents, keys)
        starts = self._pointers.take(parents)
        ends = self._pointers.take(parents + 1)
        targets = self._keys.take(starts) + keys + 1
        indices, values = self._keys.successors(
            np.minimum(targets, self._keys.take(ends))
        )
        return (
            np.where(values == targets, indices - 1, -1)[inverse],
            (indices - 1 - starts)[inverse],
        )


def _quantise(values: np.ndarray) -> bytes:
    """Quantise values into equal-width bins, and serialise the bin means and per-value codes."""
    min_value = values.min(initial=-1e-9)
    codes = np.clip(values / min_value * _N_CODES, 0, _N_CODES - 1).astype(np.uint8)
    bin_sizes = np.bincount(codes, minlength=_N_CODES)
    means = np.bincount(codes, values, _N_CODES) / np.maximum(bin_sizes, 1)
    return means.astype("<f8").tobytes() + codes.tobytes()


class _QuantisedValues:
    def __init__(self, encoded: pa.BinaryScalar):
        self._means = np.frombuffer(encoded.as_buffer(), "<f8", _N_CODES).copy()
        self._codes = np.frombuffer(
            encoded.as_buffer(), np.uint8, offset=self._means.nbytes
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        return self._means[self._codes[indices]]


def _write_rows(stream: pa.NativeFile, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows)
    with pa.ipc.new_file(stream, table.schema) as writer:
        writer.write_table(table)


def write_trie(
    stream: pa.NativeFile,
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    unigram_prob: Callable[[np.ndarray], np.ndarray],
    discount: float,
    split_words: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smooth n-gram counts and write the trie to ``stream``. Duplicate n-grams are allowed.

    ``ngrams[k]`` holds the ids of the words k positions before the predicted words, and
    ``unigram_prob`` maps word ids to unigram probabilities. Returns the bigrams that start with one
    of ``split_words`` as arrays of first words, second words and continuation counts (the number of
    distinct words observed before the bigram).
    """
    row_contexts = np.zeros(len(counts), np.int64)
    n_contexts = 1
    row_keys = ngrams[0]
    row_followers = ngrams[0]
    levels = []
    backoff_links = []
    for context_words in ngrams[1:]:
        parents, words, row_contexts = distinct_pairs(row_contexts, context_words)
        contexts, keys, ngram_ids = distinct_pairs(row_contexts, row_keys)
        if not levels:
            first_words, second_words = words[contexts], keys
        levels.append(
            {
                "contexts": _encode_lists(parents, words, n_contexts),
                "followers": _encode_lists(contexts, keys, len(words)),
            }
        )
        suffix_ids = np.empty(len(keys), np.int64)
        suffix_ids[ngram_ids] = row_followers
        backoff_links.append((contexts, suffix_ids))
        row_keys = ngram_ids - to_offsets(np.bincount(contexts))[row_contexts]
        row_followers, n_contexts = ngram_ids, len(words)

    counts_by_level = [np.bincount(suffix_ids) for _, suffix_ids in backoff_links[1:]]
    counts_by_level.append(np.bincount(row_followers, counts))
    split_indices = np.flatnonzero(np.isin(first_words, split_words))
    lower_order_prob = unigram_prob
    for level, (contexts, suffix_ids), level_counts in zip(
        levels, backoff_links, counts_by_level
    ):
        totals = np.bincount(contexts, level_counts)
        backoffs = discount * np.bincount(contexts) / totals
        probs = (level_counts - discount) / totals[contexts] + backoffs[
            contexts
        ] * lower_order_prob(suffix_ids)
        level |= {
            "backoffs": _quantise(np.log10(backoffs)),
            "chances": _quantise(np.log10(probs)),
        }
        if level is levels[0]:
            probs[split_indices] = 0
        lower_order_prob = probs.take

    _write_rows(stream, levels)
    return (
        first_words[split_indices],
        second_words[split_indices],
        counts_by_level[0][split_indices],
    )


class NgramTrie:
    """Zero-copy reader for the output of ``write_trie``."""

    def __init__(self, buffer: pa.Buffer):
        levels = pa.ipc.open_file(buffer).get_batch(0)
        self._levels = [
            (
                _EncodedLists(contexts),
                _EncodedLists(followers),
                _QuantisedValues(backoffs),
                _QuantisedValues(log_probs),
            )
            for contexts, followers, backoffs, log_probs in zip(*levels.columns)
        ]

    def log_probabilities(
        self,
        ngrams: Sequence[np.ndarray],
        unigram_log_probs: np.ndarray,
        split_indices: np.ndarray = _EMPTY_INDICES,
        bigram_log_probs: np.ndarray = _EMPTY_INDICES,
    ) -> np.ndarray:
        """Return each word's log10 probability given its context, backing off for unseen n-grams.

        ``split_indices`` lists the positions that follow a split word, and ``bigram_log_probs``
        holds their log probabilities conditioned on that word alone.
        """
        log_probs = unigram_log_probs.copy()
        active = np.arange(len(unigram_log_probs))
        nodes = np.zeros(len(log_probs), np.int64)
        keys = ngrams[0]
        bigram_weights = np.zeros(len(log_probs))
        for context_words, level in zip(ngrams[1:], self._levels):
            contexts, followers, backoffs, level_log_probs = level
            nodes, _ = contexts.find(nodes, context_words[active])
            matched = np.flatnonzero(nodes >= 0)
            active = active[matched]
            nodes = nodes[matched]
            keys = keys[matched]
            backoff_weights = backoffs.take(nodes)
            log_probs[active] += backoff_weights

            candidates = np.flatnonzero(keys >= 0)
            ngram_ids, ranks = followers.find(nodes[candidates], keys[candidates])
            found = ngram_ids >= 0
            log_probs[active[candidates[found]]] = level_log_probs.take(
                ngram_ids[found]
            )
            keys[candidates] = np.where(found, ranks, -1)
            if level is self._levels[0]:
                log_probs[split_indices] = -np.inf
            elif len(split_indices):
                bigram_weights[active] += backoff_weights
        log_probs[split_indices] = np.log10(
            10 ** log_probs[split_indices]
            + 10 ** (bigram_weights[split_indices] + bigram_log_probs)
        )
        return log_probs


def write_bigram_counts(
    stream: pa.NativeFile,
    bigrams: Sequence[np.ndarray],
    counts: np.ndarray,
    n_contexts: int,
) -> None:
    """Write the exact counts of distinct bigrams. First-word ids must be below ``n_contexts``."""
    order = np.lexsort(bigrams)
    followers = _encode_lists(bigrams[1][order], bigrams[0][order], n_contexts)
    prefix_sums = elias_fano.encode(to_offsets(counts[order]))
    _write_rows(stream, [{"followers": followers, "sums": prefix_sums}])


class BigramCounts:
    """Zero-copy reader for the output of ``write_bigram_counts``."""

    def __init__(self, buffer: pa.Buffer):
        followers, prefix_sums = pa.ipc.open_file(buffer).get_batch(0).columns
        self._followers = _EncodedLists(followers[0])
        self._sums = EliasFano(prefix_sums[0].as_buffer())

    def of(self, words: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Return the count of each bigram, or 0 if it is unseen."""
        words, followers, inverse = distinct_pairs(words, followers)
        bigram_ids, _ = self._followers.find(words, followers)
        found = bigram_ids >= 0
        counts = np.zeros(len(bigram_ids), np.int64)
        counts[found] = self._sums.take(bigram_ids[found] + 1) - self._sums.take(
            bigram_ids[found]
        )
        return counts[inverse]
