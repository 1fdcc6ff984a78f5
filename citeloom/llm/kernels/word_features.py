"""Feature extraction for the toxicity tagger: hashed words and word prefixes (stems)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.kernels.arrays import enumerate_lists, mix64
from citeloom.llm.kernels.words import LETTERS, Words, replace_non_ascii_separators

MIN_STEM_LENGTH = 3
MAX_STEM_LENGTH = 10


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, preserving character positions."""
    return Words.of(pc.utf8_lower(replace_non_ascii_separators(texts)), LETTERS)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes for each whole word and its 3- to 10-byte prefixes."""
    n_stems = (
        np.clip(words.lengths, MIN_STEM_LENGTH - 1, MAX_STEM_LENGTH)
        - MIN_STEM_LENGTH
        + 1
    )
    word_idx, stem_idx = enumerate_lists(n_stems)
    stem_hashes = words.take(word_idx).prefix_hashes(stem_idx + MIN_STEM_LENGTH)
    return np.append(np.arange(len(words)), word_idx), np.append(
        mix64(words.hashes), stem_hashes
    )


def shortest_stem_hashes(words: Words) -> np.ndarray:
    """Hash each word's shortest stem. Words can share a feature only if these hashes match."""
    return words.prefix_hashes(np.minimum(words.lengths, MIN_STEM_LENGTH))
