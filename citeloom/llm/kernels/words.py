"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python overhead.

Words are identified by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    hash_columns,
    enumerate_lists,
    from_binaries,
    mix64,
    to_binaries,
    to_offsets,
)

_SPACES = b" \t\n\v\f\r"

# Tokenization rules map each byte to a class. A word is a run of one class; class 0 is a separator.
# Every byte of a non-ASCII character is treated as a letter.
NON_WHITESPACE = bytes(byte not in _SPACES for byte in range(256))
LETTERS = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
LETTERS_OR_DIGITS = bytes(
    LETTERS[byte] or 2 * chr(byte).isdigit() for byte in range(256)
)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def replace_non_ascii_separators(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII punctuation mark, symbol or space with a single ASCII space."""
    return pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` spans words ``offsets[t]:offsets[t + 1]`` and begins at byte offset
    ``text_starts[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes = NON_WHITESPACE) -> Words:
        """Tokenize texts using the byte classes in ``rule``. A null text yields no words."""
        empty = pa.scalar("", texts.type)
        padding = pa.scalar(" " * 8, texts.type)
        padded = pc.binary_join_element_wise(texts.fill_null(empty), empty, padding)
        data, text_offsets = from_binaries(padded, np.uint8)
        classes = np.frombuffer(b"\0" + data.tobytes().translate(rule), np.uint8)
        previous, current = classes[:-1], classes[1:]
        is_boundary = previous != current
        starts = np.flatnonzero(is_boundary & (current != 0))
        ends = np.flatnonzero(is_boundary & (previous != 0))
        return cls(
            data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets[:-1]
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.prefix_hashes(self.lengths)

    def prefix_hashes(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the first ``lengths`` bytes of each word, eight bytes at a time."""
        windows = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        hashes = mix64(
            windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) >> 3
        parent_idx, chunk_idx = enumerate_lists(n_tail_chunks)
        word_idx = long_idx[parent_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        tail_chunks = windows[self.starts[word_idx] + byte_offsets]
        tail_chunks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[word_idx] - byte_offsets, 8)
        ]
        hashes[long_idx] += np.add.reduceat(
            hash_columns(mix64(tail_chunks), byte_offsets),
            to_offsets(n_tail_chunks)[:-1],
        )
        return hashes

    def take(self, indices: np.ndarray) -> Words:
        """Return the words at ``indices`` as a single text."""
        offsets = np.array([0, len(indices)])
        return Words(
            self.data, self.starts[indices], self.ends[indices], offsets, offsets[:1]
        )

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        word_idx, byte_offsets = enumerate_lists(self.lengths)
        word_bytes = self.data[self.starts[word_idx] + byte_offsets]
        return to_binaries(word_bytes, to_offsets(self.lengths)).cast(pa.string())


class WordCache:
    """Memoizes the result of ``compute`` for each word. The cache is cleared when it is full."""

    def __init__(
        self, compute: Callable[[Words], pa.Array], max_words: int = 2_000_000
    ):
        self._compute = compute
        self._max_words = max_words
        self._index = HashIndex(max_words)
        self._values: list[pa.Array] = []

    def values(self, words: Words) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        if self._index.size + len(words) > self._index.capacity:
            self._index, self._values = HashIndex(max(self._max_words, len(words))), []
        cache_idx = self._index.find(words.hashes)
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses) or not self._values:
            hashes, first_idx, inverse = np.unique(words.hashes[misses], True, True)
            computed = self._compute(words.take(misses[first_idx]))
            self._values = [pa.concat_arrays([*self._values, computed])]
            cache_idx[misses] = self._index.size + inverse
            self._index.add(hashes)
        return self._values[0].take(cache_idx)
