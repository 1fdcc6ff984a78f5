"""Chunk documents of any length that are stored as sections.

A normal-sized document is assembled and chunked in one task. A longer one is split into parts that
are chunked in parallel, with an identical result:

1. Parts start at unit boundaries, and each overlaps the next by more than one chunk.
2. The start of a part's first chunk depends on all preceding text, but only a few units are
   candidates. For each candidate, the part precomputes its chunk count and the unit at which the
   next part would start.
3. A sequential pass over these small transition tables resolves each part's actual start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    left,
    lit,
    octet_length,
    substr,
    when,
    zeroifnull,
)

from citeloom.functions.arrow import apply_to_values, map_batches
from citeloom.functions.text import WHITE_SPACE, join_in_order
from citeloom.operators.chunking import (
    CHUNK_LIST_SCHEMA,
    ChunkConfig,
    chunk_texts,
    explode_chunks,
)
from citeloom.operators.extraction import SECTIONS_PER_RUN, collect_cleaned_sections
from citeloom.operators.relational import by_key, selective_join
from citeloom.sources.scratch import materialize, materialize_and_count

PART_BYTES = 1 << 20

_SENTENCE_END = re.compile(r"(?<![.!?])[.!?]++\s*+(?=.)", re.ASCII | re.DOTALL)
_WORD_START = re.compile(r"\s(?=\S)", re.ASCII)
_NON_WHITESPACE = re.compile(r"\S+", re.ASCII)
_UNITS_SCHEMA = (
    "struct<offsets: array<int>, totals: array<int>, n_owned: int,"
    " routes: array<struct<n_chunks: int, next_start: int>>>"
)
_PART_START_SCHEMA = (
    "url string, part_no bigint, first_unit bigint, first_chunk_no bigint"
)


def chunk_sections(
    sections: DataFrame, rule: ChunkConfig, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Clean, concatenate and chunk the sections of each ``url``, skipping nulls and duplicates.

    Returns ``url``, ``chunk_no``, ``content`` and ``n_tokens``. A document larger than
    ``part_bytes`` is split across tasks in parts of about that size.
    """
    run_length = max(1, SECTIONS_PER_RUN * part_bytes // PART_BYTES)
    run_no = floor(col("section_no") / run_length)
    sections = sections.dropna(subset="text").withColumn("run_no", run_no)
    long_doc_runs, n_long_doc_runs = materialize_and_count(
        _assign_runs_to_blocks(sections, part_bytes)
    )
    if n_long_doc_runs == 0:
        return _chunk_whole_documents(sections, rule)

    short_doc_sections = sections.join(long_doc_runs, ["url", "run_no"], "left_anti")
    parts = _build_overlapping_parts(
        _assemble_blocks(sections.join(long_doc_runs, ["url", "run_no"])), rule
    )
    return _chunk_whole_documents(short_doc_sections, rule).unionByName(
        _chunk_parts(parts, rule)
    )


def _chunk_whole_documents(sections: DataFrame, rule: ChunkConfig) -> DataFrame:
    text = array_join(collect_cleaned_sections(), "\n").alias("text")
    return chunk_texts(by_key(sections, "url").groupBy("url").agg(text), rule)


def _assign_runs_to_blocks(sections: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each long document's runs of sections to blocks of about ``block_bytes``.

    The per-document window holds only one size per run, not the text.
    """
    run_sizes = sections.groupBy("url", "run_no").agg(
        F.sum(octet_length("text") + 1).alias("size")
    )
    doc_window = Window.partitionBy("url")
    start_offset = F.sum("size").over(doc_window.orderBy("run_no")) - col("size")
    assigned_runs = run_sizes.withColumns(
        {
            "block_no": floor(start_offset / block_bytes),
            "total": F.sum("size").over(doc_window),
        }
    )
    return assigned_runs.filter(col("total") > block_bytes).select(
        "url", "run_no", "block_no"
    )


def _assemble_blocks(sections: DataFrame) -> DataFrame:
    """Build each block's text. Concatenating a document's blocks reproduces its text exactly."""
    separator = when(col("block_no") > 0, "\n").otherwise("")
    text = concat(separator, array_join(collect_cleaned_sections(), "\n"))
    return sections.groupBy("url", "block_no").agg(text.alias("text"))


def _find_offset_beyond_chunk(
    text: str, start: int | None, rule: ChunkConfig
) -> int | None:
    """Find an offset more than one chunk past ``start``, regardless of how the text is split.

    The span must have more words than the chunk size in tokens, or twice that many tokens. The
    margin allows for tokenizers that count a text slightly differently from the sum of its pieces.
    """
    stop = start
    while stop is not None and stop < len(text):
        stop += max(rule.size, (stop - start) // 4)
        span = text[start:stop]
        n_words, (n_tokens,) = len(span.encode().split()), rule.tokenizer.count([span])
        if max(n_words, n_tokens // 2) > rule.size + 1:
            return min(stop, len(text))
    return None


def _find_unit_boundary(text: str, start: int | None, rule: ChunkConfig) -> int | None:
    """Find an offset after ``start`` that is a unit boundary regardless of the surrounding text.

    If a sentence extends more than one chunk on each side of the offset, both sides split it into
    words. If a single word does, both sides split it into code points.
    """
    if start is None:
        return None
    if sentence_end := _SENTENCE_END.search(text, start):
        return sentence_end.end()
    if (min_offset := _find_offset_beyond_chunk(text, start, rule)) is None:
        return None
    word_start = _WORD_START.search(text, min_offset)
    if word_start and _find_offset_beyond_chunk(text, word_start.end(), rule):
        return word_start.end()
    middle = _find_offset_beyond_chunk(text, min_offset, rule)
    stop = _find_offset_beyond_chunk(text, middle, rule)
    return (
        middle if stop and _NON_WHITESPACE.fullmatch(text, min_offset, stop) else None
    )


def _find_overlap_range(text: str, rule: ChunkConfig) -> tuple[int, int] | None:
    """Find two unit boundaries more than one chunk apart, to use as the overlap of two parts."""
    start = _find_unit_boundary(text, 0, rule)
    stop = _find_unit_boundary(text, _find_offset_beyond_chunk(text, start, rule), rule)
    return None if stop is None else (start, stop)


def _build_overlapping_parts(blocks: DataFrame, rule: ChunkConfig) -> DataFrame:
    """Regroup blocks into parts whose last ``n_shared`` characters overlap the next part."""
    find_overlap = partial(_find_overlap_range, rule=rule)
    overlap = apply_to_values(find_overlap, "struct<start: int, stop: int>", "text")
    blocks = materialize(blocks.withColumn("shared", overlap))
    is_part_start = isnotnull("shared")

    doc_window = Window.partitionBy("url").orderBy("block_no")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    current_part_no = coalesce(
        F.max(when(is_part_start, col("block_no"))).over(preceding_window), lit(-1)
    )
    block_to_part = blocks.select("url", "block_no", current_part_no.alias("part_no"))

    continuations = blocks.join(block_to_part, ["url", "block_no"]).withColumns(
        {
            "text": coalesce(left("text", "shared.stop"), "text"),
            "n_shared": col("shared.stop") - col("shared.start"),
        }
    )
    part_heads = blocks.filter(is_part_start).withColumns(
        {"text": substr("text", col("shared.start") + 1), "part_no": col("block_no")}
    )
    segments = continuations.unionByName(part_heads, allowMissingColumns=True)
    grouped_segments = by_key(segments, "url", "part_no").groupBy("url", "part_no")
    return grouped_segments.agg(
        join_in_order("text", "block_no", "").alias("text"),
        zeroifnull(F.max("n_shared")).alias("n_shared"),
    )


def _pack_part_chunks(
    rule: ChunkConfig, text: str, units: dict[str, Any], first_unit: int
) -> tuple[list[tuple[str, int]], int]:
    """Return the chunks starting in a part from ``first_unit``, and the next part's first unit."""
    offsets = units["offsets"]
    cumulative_tokens = units["totals"]
    chunks = []
    for start, stop in rule.spans(cumulative_tokens, first_unit):
        if start >= units["n_owned"]:
            return chunks, start - units["n_owned"]
        if content := text[offsets[start] : offsets[stop]].strip(WHITE_SPACE):
            chunks.append((content, cumulative_tokens[stop] - cumulative_tokens[start]))
    return chunks, 0


def _resolve_part_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each part's first unit and first chunk number. Parts must be in document order."""
    url, unit, chunk_no = None, 0, 0
    for batch in batches:
        first_units, first_chunk_nos = [], []
        for part in batch.to_pylist():
            if part["url"] != url:
                url, unit, chunk_no = part["url"], 0, 0
            first_units.append(unit)
            first_chunk_nos.append(chunk_no)
            transition = part["routes"][unit]
            unit = transition["next_start"]
            chunk_no = chunk_no + transition["n_chunks"]
        part_starts = batch.drop_columns("routes").append_column(
            "first_unit", pa.array(first_units)
        )
        yield part_starts.append_column("first_chunk_no", pa.array(first_chunk_nos))


def _chunk_parts(parts: DataFrame, rule: ChunkConfig) -> DataFrame:
    """Tokenize each part once, resolve where its first chunk starts, then split it into chunks."""

    def tokenize_part(text: str, n_shared: int) -> dict[str, Any]:
        unit_texts, token_counts = rule.units(rule.sentences(text))
        offsets = list(accumulate(map(len, unit_texts), initial=0))
        cumulative_tokens = list(accumulate(token_counts, initial=0))
        n_owned = offsets.index(len(text) - n_shared)
        units = {"offsets": offsets, "totals": cumulative_tokens, "n_owned": n_owned}
        candidate_starts = [
            unit
            for unit, tokens_before in enumerate(cumulative_tokens)
            if tokens_before <= rule.size
        ]
        chunkings = (
            _pack_part_chunks(rule, text, units, first_unit)
            for first_unit in candidate_starts
        )
        return {
            **units,
            "routes": [(len(chunks), next_start) for chunks, next_start in chunkings],
        }

    def chunk_part(
        text: str, units: dict[str, Any], first_unit: int
    ) -> list[tuple[str, int]]:
        return _pack_part_chunks(rule, text, units, first_unit)[0]

    units = apply_to_values(tokenize_part, _UNITS_SCHEMA, "text", "n_shared")
    parts = materialize(parts.withColumn("units", units))
    transitions = parts.select("url", "part_no", "units.routes").repartition("url")
    part_starts = map_batches(
        transitions.sortWithinPartitions("url", "part_no"),
        _resolve_part_starts,
        _PART_START_SCHEMA,
    )
    chunks = apply_to_values(
        chunk_part, CHUNK_LIST_SCHEMA, "text", "units", "first_unit"
    ).alias("chunks")
    chunked_parts = selective_join(part_starts, parts, ["url", "part_no"]).select(
        "url", "first_chunk_no", chunks
    )
    chunk_no = (col("first_chunk_no") + col("chunk_no")).cast("int")
    return (
        explode_chunks(chunked_parts)
        .withColumn("chunk_no", chunk_no)
        .drop("first_chunk_no")
    )
