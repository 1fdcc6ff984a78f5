"""Text embedder interface and implementations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from citeloom.functions.text import WHITE_SPACE
from citeloom.functions.vectors import normalize_rows
from citeloom.models.calls import JsonService, RejectedRequest
from citeloom.models.terms import TermMatrix
from citeloom.models.tokenizers import Tokenizer


class Embedder(Protocol):
    """Embedder interface. Must be picklable. An index is tied to one embedder name and dimension."""

    name: str
    dimension: int
    batch_size: int

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Embed up to ``batch_size`` texts, one row each. An all-zero row means no embedding."""


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of a text's distinct terms (Weinberger et al., 2009).

    It requires no model and captures lexical overlap rather than semantic similarity.
    """

    dimension: int = 256
    name: str = "hashed-terms"
    batch_size: int = 2048

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it has no terms."""
        return normalize_rows(TermMatrix.of(texts).hashed(self.dimension))


@dataclass(frozen=True)
class ServedEmbedder:
    """A hosted or local model served through the standard ``{"model", "input"}`` embeddings API."""

    endpoint: JsonService
    name: str
    dimension: int
    batch_size: int = 64

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Embed the texts in one request. Blank texts aren't sent and get a zero vector."""
        vectors = np.zeros((len(texts), self.dimension), np.float32)
        rows = [row for row, text in enumerate(texts) if text.strip(WHITE_SPACE)]
        if rows:
            response = self.endpoint(
                {"model": self.name, "input": [texts[row] for row in rows]}
            )
            items = sorted(response["data"], key=lambda item: item["index"])
            embeddings = np.array([item["embedding"] for item in items], np.float32)
            vectors[rows] = embeddings.reshape(len(rows), self.dimension)
        return vectors


class LengthLimitedEmbedder:
    """Rejects any request containing a text longer than ``max_tokens``, as most hosted models do.

    Use it to wrap a model that silently truncates long texts, so that they are reported instead.
    """

    def __init__(self, embedder: Embedder, tokenizer: Tokenizer, max_tokens: int):
        self.name = embedder.name
        self.dimension = embedder.dimension
        self.batch_size = embedder.batch_size
        self._embedder = embedder
        self._tokenizer = tokenizer
        self._max_tokens = max_tokens

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Validate the token counts, then delegate to the wrapped embedder."""
        if max(self._tokenizer.count(texts), default=0) > self._max_tokens:
            raise RejectedRequest(f"a text has more than {self._max_tokens} tokens")
        return self._embedder.embed(texts)
