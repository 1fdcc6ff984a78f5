"""Tokenizers that count tokens for the chunk size and context budgets."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Protocol

from sentencepiece import SentencePieceProcessor

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_SPACE_AFTER_WORD = re.compile(f"(?<=[^ {_SPACE_MARKER}]) ")
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40

# Whitespace and characters that any of SentencePiece's normalisation settings would change.
_NORMALISATION_PROBE = "  A\u00a0\ufb01 e\u0301\n\tb  "


class Tokenizer(Protocol):
    """Tokenizer interface. Must be picklable and count at least one token per word."""

    def count(self, texts: Sequence[str]) -> list[int]:
        """Return the number of tokens in each text."""


class WordTokenizer:
    """Splits texts on ASCII whitespace."""

    def count(self, texts: Sequence[str]) -> list[int]:
        """Return the number of words in each text."""
        return [len(text.encode().split()) for text in texts]


class SubwordTokenizer:
    """Counts SentencePiece pieces, excluding BOS and EOS tokens.

    ``model_file`` defaults to ``DEFAULT_VOCABULARY`` in the directory given by the ``TOKENIZER_DIR``
    environment variable. The model is serialized with the job, so executors don't need the file.
    """

    def __init__(self, model_file: str | None = None):
        if model_file is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "pass a SentencePiece model file, or set TOKENIZER_DIR"
                )
            model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._model = Path(model_file).read_bytes()

    def count(self, texts: Sequence[str]) -> list[int]:
        """Return the number of pieces in each text."""
        return list(map(_load_piece_counter(self._model), texts))


class _CachedPieceCounter(dict):
    """Caches piece counts per word, which is several times faster than encoding every text."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self._encode = processor.encode
        self._final_space = len(processor.encode("a ")) - len(processor.encode("a"))

    def __missing__(self, word: str) -> int:
        n_pieces = len(self._encode(word)) if word else self._final_space
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = n_pieces
        return n_pieces

    def total(self, text: str) -> int:
        """Sum the piece counts of a text's words. The encoder restores each word's leading space."""
        if not text:
            return 0
        has_space_runs = text[0] == " " or "  " in text or _SPACE_MARKER in text
        words = _SPACE_AFTER_WORD.split(text) if has_space_runs else text.split(" ")
        return sum(map(self.__getitem__, words))


def _supports_per_word_encoding(processor: SentencePieceProcessor) -> bool:
    """Return whether the model applies no normalisation and has no piece that spans two words."""
    expected = f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARKER)
    pieces = processor.id_to_piece(list(range(len(processor))))
    has_multiword_pieces = any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    )
    return (
        processor.normalize(_NORMALISATION_PROBE) == expected
        and not has_multiword_pieces
    )


@lru_cache(maxsize=2)
def _load_piece_counter(model: bytes) -> Callable[[str], int]:
    """Return a piece counter for the model, loaded once per Python process and reused across tasks."""
    processor = SentencePieceProcessor(model_proto=model)
    if _supports_per_word_encoding(processor):
        return _CachedPieceCounter(processor).total
    return lambda text: len(processor.encode(text))
