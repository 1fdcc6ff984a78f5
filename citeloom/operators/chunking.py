"""Split text into overlapping chunks that end at sentence boundaries and fit a token budget."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, posexplode, posexplode_outer

from citeloom.functions.arrow import apply_to_batches, apply_to_values
from citeloom.functions.text import SENTENCE_PATTERN, WHITE_SPACE, sentences
from citeloom.models.tokenizers import Tokenizer
from citeloom.operators.extraction import document_text, parse_files
from citeloom.parsers import Parsers

CHUNK_LIST_SCHEMA = "array<struct<content: string, n_tokens: int>>"

Units = tuple[list[str], list[int]]
"""A lossless split of a text into consecutive segments, and the token count of each."""

_SENTENCE = re.compile(SENTENCE_PATTERN, re.ASCII)
_WORD = re.compile(r"\s*+\S++\s*+|\s++", re.ASCII)


@dataclass(frozen=True)
class ChunkConfig:
    """Chunking settings: up to ``size`` tokens, up to ``overlap`` shared with the previous chunk.

    Chunks are packed from whole units, normally sentences. A sentence longer than ``size`` is
    split into words, and a word longer than ``size`` into code points.
    """

    tokenizer: Tokenizer
    size: int = 500
    overlap: int = 50

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(f"overlap must be from 0 to size - 1, not {self.overlap}")

    def sentences(self, text: str | None) -> Units:
        """Split text into sentences and count their tokens, regardless of size and overlap."""
        segments = _SENTENCE.findall(text or "")
        return segments, self.tokenizer.count(segments)

    def units(self, sentence_units: Units) -> Units:
        """Split sentences longer than ``size`` into words, and oversized words into code points."""
        segments, token_counts = sentence_units
        for split in (_WORD.findall, list):
            if max(token_counts, default=0) <= self.size:
                break
            previous_units = zip(segments, token_counts)
            segments = []
            token_counts = []
            for segment, n_tokens in previous_units:
                parts = split(segment) if n_tokens > self.size else [segment]
                segments += parts
                token_counts += (
                    self.tokenizer.count(parts) if n_tokens > self.size else [n_tokens]
                )
        return segments, token_counts

    def spans(
        self, token_offsets: Sequence[int], start: int = 0
    ) -> Iterator[tuple[int, int]]:
        """Yield each chunk's unit range, given each unit's token offset followed by the total."""
        n_units = len(token_offsets) - 1
        while start < n_units:
            stop = max(
                bisect_right(token_offsets, token_offsets[start] + self.size) - 1,
                start + 1,
            )
            yield start, stop
            if stop == n_units:
                return
            # Overlap the next chunk as much as allowed while leaving room for one new unit.
            min_offset = max(
                token_offsets[stop] - self.overlap, token_offsets[stop + 1] - self.size
            )
            start = bisect_left(token_offsets, min_offset, start + 1, stop)

    def pack(self, sentence_units: Units) -> list[tuple[str, int]]:
        """Pack the output of ``sentences`` into (trimmed content, token count) chunks."""
        segments, token_counts = self.units(sentence_units)
        token_offsets = list(accumulate(token_counts, initial=0))
        return [
            (content, token_offsets[stop] - token_offsets[start])
            for start, stop in self.spans(token_offsets)
            if (content := "".join(segments[start:stop]).strip(WHITE_SPACE))
        ]

    def chunks(self, text: str | None) -> list[tuple[str, int]]:
        """Split text into (trimmed content, token count) chunks."""
        return self.pack(self.sentences(text))


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Count the tokens in a text column. Null input returns null."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = tokenizer.count(texts.fill_null("").to_pylist())
        return pc.if_else(texts.is_valid(), pa.array(counts, pa.int32()), None)

    return apply_to_batches(count_tokens, "int", text)


def split_sentences(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per sentence, with ``sentence_no`` and ``sentence``."""
    exploded = posexplode(sentences("text")).alias("sentence_no", "sentence")
    return documents.select(*documents.drop("text").columns, exploded)


def chunk_list(text: Column | str, rule: ChunkConfig) -> Column:
    """Split a text column into an array of chunks, each with ``content`` and ``n_tokens``."""
    return apply_to_values(rule.chunks, CHUNK_LIST_SCHEMA, text)


def explode_chunks(
    df: DataFrame, chunks_col: str = "chunks", keep_empty: bool = False
) -> DataFrame:
    """Explode an array of chunks into rows with ``chunk_no``, ``content`` and ``n_tokens``.

    Rows without chunks are dropped, or kept with null chunk columns if ``keep_empty`` is set.
    """
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [name for name in df.columns if name != chunks_col]
    exploded = df.select(
        *passthrough_cols, explode(chunks_col).alias("chunk_no", "_chunk")
    )
    return exploded.select(*passthrough_cols, "chunk_no", "_chunk.*")


def chunk_texts(
    documents: DataFrame, rule: ChunkConfig, keep_empty: bool = False
) -> DataFrame:
    """Split ``text`` into one row per chunk, as in ``explode_chunks``, without a shuffle."""
    chunked = documents.withColumn("text", chunk_list("text", rule))
    return explode_chunks(chunked, "text", keep_empty)


def chunk_files(
    files: DataFrame, rule: ChunkConfig, parsers: Parsers | None = None
) -> DataFrame:
    """Parse, clean and chunk files in one pass without a shuffle, in batch or streaming mode.

    ``path`` is renamed to ``url`` and the binary ``content`` is replaced by each chunk's text. An
    unreadable file produces one row with null ``content`` and an ``error``.
    """
    parsed = parse_files(files, parsers).withColumnRenamed("path", "url")
    documents = parsed.withColumn("text", document_text()).drop("format", "sections")
    return chunk_texts(documents, rule, keep_empty=True)


def project_chunks(chunked_files: DataFrame) -> DataFrame:
    """Select ``url``, ``chunk_no`` and ``content`` from ``chunk_files`` rows that have content."""
    return chunked_files.filter(isnotnull("content")).select(
        "url", "chunk_no", "content"
    )
