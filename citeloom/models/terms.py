"""Executor-side term extraction. Produces the same terms as ``functions.text.terms``."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Python's word characters, excluding "_", are the Unicode categories L and N.
_TERM = re.compile(r"[^\W_]+")
_ASCII_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def distinct_terms(text: str) -> set[str]:
    """Return the distinct lower-cased alphanumeric terms in a text."""
    return set(_TERM.findall(text.lower()))


class TermMatrix(NamedTuple):
    """A sparse document-term matrix: text ``rows[i]`` contains ``vocabulary[columns[i]]``."""

    n_texts: int
    vocabulary: pa.Array
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TermMatrix:
        """Compute ``distinct_terms`` for a batch of texts, with entries sorted by row.

        Texts are first split on ASCII punctuation and whitespace, which is fast, so the full
        Unicode regex only has to run once per distinct word.
        """
        normalized = [
            text.lower().encode().translate(_ASCII_PUNCTUATION_TO_SPACES)
            for text in texts
        ]
        word_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        term_lists = pc.split_pattern_regex(words.dictionary, r"[^\p{L}\p{N}]+")
        terms = term_lists.flatten().dictionary_encode()

        word_term_ids = pa.ListArray.from_arrays(
            term_lists.offsets, terms.indices
        ).take(words.indices)
        rows = (
            word_lists.value_parent_indices()
            .take(word_term_ids.value_parent_indices())
            .to_numpy()
        )
        columns = word_term_ids.flatten().to_numpy()
        entries = np.sort(
            (rows << 32 | columns)[columns != terms.dictionary.index("").as_py()]
        )
        entries = entries[np.diff(entries, prepend=-1) != 0]
        return cls(len(texts), terms.dictionary, entries >> 32, entries & 0xFFFFFFFF)

    def hashed(self, n_buckets: int, weights: np.ndarray | float = 1.0) -> np.ndarray:
        """Apply signed feature hashing, summing each text's term weights into ``n_buckets`` buckets.

        The first 60 bits of a term's MD5 determine its bucket, and the highest bit its sign.
        """
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        digests = b"".join([hashlib.md5(term).digest() for term in encoded])
        hashes = (np.frombuffer(digests, ">u8")[::2] >> 4).astype(np.int64)
        signed_weights = weights * (1 - 2 * (hashes >> 59))
        flat_indices = self.rows * n_buckets + (hashes % n_buckets)[self.columns]
        sums = np.bincount(
            flat_indices, signed_weights[self.columns], self.n_texts * n_buckets
        )
        return sums.reshape(self.n_texts, n_buckets)
