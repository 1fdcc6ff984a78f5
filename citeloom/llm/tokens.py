"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from citeloom.functions.arrow import apply_to_batches, iter_slices
from citeloom.llm.kernels.arrays import to_offsets
from citeloom.llm.kernels.words import WordCache, Words
from citeloom.llm.tasks import PerWorker

_TEXTS_PER_CALL = 1 << 10
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_CLOSING_MARKS = ".,;:!?"

# Splitting these texts on whitespace changes their token ids unless the tokenizer discards it.
_SPACING_PROBES = (" It's 12  New York,\n\n\tof the é ́ ", "a\vb\fc\r\nd . . .")


def get_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _WordLevelEncoder:
    """Encode single words, with a fast path for letters plus an optional punctuation mark.

    Normalisation and pre-tokenisation cost several times as much as the model itself. Their output
    is precomputed for each letter and punctuation mark, so plain words go directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer, list_type: pa.ListType):
        self._tokenizer = tokenizer
        self._list_type = list_type
        letter_map, punct_map = {}, {}
        for letter in _LATIN_LETTERS:
            normalized = "".join(self._pieces(letter))
            if self._pieces(f"{letter}a{letter}") == [f"{normalized}a{normalized}"]:
                letter_map[letter] = normalized
        for punct in _CLOSING_MARKS:
            if self._pieces(f"a{punct}") == ["a", punct]:
                punct_map[punct] = f" {punct}"
        self._spelling = str.maketrans(letter_map | punct_map)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        use_fast_path = (
            letter_map
            and punct_map
            and not any(
                set(token) <= {*letter_map, *punct_map} for token in added_tokens
            )
        )
        plain_pattern = (
            f"[{''.join(letter_map)}]+[{''.join(punct_map)}]?"
            if use_fast_path
            else "(?!)"
        )
        self._is_plain = re.compile(plain_pattern).fullmatch

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            []
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def encode(self, words: Words) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.strings().to_numpy(zero_copy_only=False):
            if self._is_plain(word):
                for piece in word.translate(self._spelling).split(" "):
                    ids += [token.id for token in tokenize(piece)]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            offsets, pa.array(ids, self._list_type.value_type)
        )


class Encoder:
    """Encode blocks of texts within a Spark task.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_json: str, end_id: int, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._list_type = pa.list_(pa.from_numpy_dtype(dtype))
        self._cache = WordCache(
            _WordLevelEncoder(self._tokenizer, self._list_type).encode
        )
        self._word_by_word = all(
            self._encode([probe]).flatten() == self._encode(probe.split()).flatten()
            for probe in _SPACING_PROBES
        )

    def _encode(self, texts: Sequence[str]) -> pa.ListArray:
        encoded_batches = [pa.array([], self._list_type)]
        for batch_slice in iter_slices(len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice], add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._list_type)
            )
        return pa.concat_arrays(encoded_batches)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._word_by_word:
            words = Words.of(texts)
            id_lists = self._cache.values(words)
            offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = self._encode(texts.fill_null("").to_pylist())
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self._end_id)
        return ids, to_offsets(np.diff(offsets) + 1)


class TokenVocabulary:
    """A ``tokenizers`` JSON definition and its end-of-document token id.

    The definition is broadcast, so executors need no local copy of the file. Token ids are stored
    as little-endian unsigned integers of type ``dtype``: 16 bits if they all fit, otherwise 32.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        config = json.loads(self._definition)
        added_id_bounds = (token["id"] + 1 for token in config["added_tokens"])
        self.size = max(len(config["model"]["vocab"]), end_id + 1, *added_id_bounds)
        self.dtype = get_id_dtype(self.size)

    def encoder(self, spark: SparkSession) -> PerWorker[Encoder]:
        """Return a per-worker cached encoder. The only special token it adds is ``end_id``."""
        return PerWorker(spark, Encoder, self._definition, self._end_id, self.dtype)


def get_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the dtype used to store token ids for a vocabulary of the given size."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def ids_checksum(ids: Column | str, dtype: np.dtype) -> Column:
    """Compute the CRC-32 of packed token ids, widened to little-endian 32-bit integers."""

    def compute_checksums(packed_ids: pa.Array) -> pa.Array:
        widened_ids = (
            np.frombuffer(row.as_buffer(), dtype).astype("<u4") for row in packed_ids
        )
        return pa.array(list(map(zlib.crc32, widened_ids)), pa.int64())

    return apply_to_batches(compute_checksums, "bigint", ids)
