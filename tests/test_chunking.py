"""Tests for chunking texts, files and long multi-section documents, and for chunk statistics."""

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.models.tokenizers import WordTokenizer
from citeloom.operators import long_documents
from citeloom.operators.chunking import ChunkConfig
from citeloom.queries import chunks, documents
from citeloom.sources.datasets import SCHEMAS
from tests.support import brute_force
from tests.support.comparing import collect_sorted_rows
from tests.support.datasets import read_rows

TEXT_FRAGMENTS = [
    "a",
    "rule",
    "x7x7x7x7x7x7x7x7",
    "休😀",
    " ",
    " ",
    "  ",
    "\n",
    ".",
    "?!",
    ". ",
    "\u00a0",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join)


def expected_chunks(texts, *rule):
    return sorted(
        (key, chunk_no, *chunk)
        for key, text in texts
        for chunk_no, chunk in enumerate(brute_force.chunks(text, *rule))
    )


@pytest.mark.parametrize(
    ("text", "contents"),
    [
        ("a b c. d e. f g h. i.", ["a b c. d e.", "d e. f g h. i."]),
        ("a b c d. e f. g h i j k.", ["a b c d. e f.", "g h i j k."]),
        ("a b c d e f g h", ["a b c d e f", "e f g h"]),
        ("a b c d e f.", ["a b c d e f."]),
        (" ", []),
        (None, []),
    ],
)
def test_splits_text_into_expected_chunks(text, contents):
    assert [
        content for content, _ in ChunkConfig(WordTokenizer(), 6, 2).chunks(text)
    ] == contents


@pytest.mark.parametrize("overlap", [-1, 6, 7])
def test_rejects_invalid_overlap(overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkConfig(WordTokenizer(), 6, overlap)


@settings(max_examples=300)
@given(text=TEXTS, size=st.integers(6, 20), overlap=st.integers(0, 5))
def test_chunks_match_brute_force_and_preserve_all_text(subwords, text, size, overlap):
    token_counters = {
        subwords: brute_force.count_pieces,
        WordTokenizer(): brute_force.count_words,
    }
    for tokenizer, count_tokens in token_counters.items():
        actual = ChunkConfig(tokenizer, size, overlap).chunks(text)
        assert actual == brute_force.chunks(text, count_tokens, size, overlap)
        assert all(n_tokens <= size for _, n_tokens in actual)
        chunk_chars = iter("".join(content for content, _ in actual))
        assert all(char in chunk_chars for char in "".join(brute_force.words(text)))


def test_documents_are_chunked_by_subwords(spark, data_dir):
    texts = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert collect_sorted_rows(
        chunks.chunk_text_subword(spark, data_dir)
    ) == expected_chunks(texts)


def test_file_chunks_match_chunks_of_extracted_text(spark, data_dir):
    expected = expected_chunks(
        collect_sorted_rows(documents.extract_document_text(spark, data_dir))
    )
    assert collect_sorted_rows(chunks.explode_chunks(spark, data_dir)) == expected
    assert collect_sorted_rows(chunks.project_chunks(spark, data_dir)) == [
        row[:3] for row in expected
    ]


def test_section_chunks_match_chunks_of_assembled_text(spark, data_dir):
    expected = expected_chunks(
        collect_sorted_rows(documents.assemble_document(spark, data_dir), "url", "text")
    )
    actual = collect_sorted_rows(chunks.chunk_parsed_sections(spark, data_dir))
    assert sorted(row[1:] for row in actual) == [row[:3] for row in expected]
    assert len({row[0] for row in actual} - {None}) == len(actual)


def make_long_sections():
    """Generate section rows for prose, unpunctuated, edge-case and blank documents."""
    rng = random.Random(3)
    fragments_by_url = {
        "prose": ["one ", "two ", "three ", "ends. "],
        "endless": ["one ", "two ", "three"],
        "odd": [*TEXT_FRAGMENTS, " ."],
        "blank": [" ", ""],
    }
    rows = [
        (url, 3 * i - 50, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for url, fragments in fragments_by_url.items()
        for i in range(150)
    ]
    return [*rows, ("short", 0, "Alone."), ("prose", 2000, None)]


@pytest.mark.parametrize("by_subwords", [False, True])
def test_splitting_document_across_tasks_yields_same_chunks(
    spark, subwords, by_subwords
):
    rows = make_long_sections()
    sections_by_url = defaultdict(list)
    for url, _, text in rows[:-1]:
        sections_by_url[url].append(text)
    texts = [
        (url, brute_force.join_sections(sections))
        for url, sections in sections_by_url.items()
    ]
    count_tokens = brute_force.count_pieces if by_subwords else brute_force.count_words

    config = ChunkConfig(subwords if by_subwords else WordTokenizer(), 12, 4)
    duplicated_df = spark.createDataFrame(
        rows[::-1] + rows[::7], SCHEMAS["doc_sections"]
    )
    chunks_df = long_documents.chunk_sections(duplicated_df, config, part_bytes=700)
    assert collect_sorted_rows(chunks_df) == expected_chunks(texts, count_tokens, 12, 4)


def test_long_document_input_per_task_is_bounded_by_part_size(spark):
    class SizeLimitedTokenizer(WordTokenizer):
        def count(self, texts):
            assert sum(map(len, texts)) < 3 * 700
            return super().count(texts)

    rows = [row for row in make_long_sections() if row[0] in ("prose", "endless")]
    sections_df = spark.createDataFrame(rows, SCHEMAS["doc_sections"])
    config = ChunkConfig(SizeLimitedTokenizer(), 12, 4)
    assert (
        long_documents.chunk_sections(sections_df, config, part_bytes=700).count() > 200
    )


@pytest.mark.parametrize("section_length", [3, 40, 350])
def test_document_without_spaces_or_sentence_delimiters_is_split_across_tasks(
    spark, subwords, section_length
):
    class SizeLimitedTokenizer:
        def count(self, texts):
            assert sum(map(len, texts)) < 3 * 700
            return subwords.count(texts)

    rng = random.Random(0)
    n_sections = 7000 // (section_length + 1)
    texts = [
        "".join(rng.choices("休暇は二十五日です。", k=section_length))
        for _ in range(n_sections)
    ]
    rows = [("a", *section) for section in enumerate(texts)]
    sections_df = spark.createDataFrame(rows, SCHEMAS["doc_sections"])
    config = ChunkConfig(SizeLimitedTokenizer(), 24, 6)
    chunks_df = long_documents.chunk_sections(
        sections_df, config, part_bytes=700 * len("休".encode())
    )
    full_texts = [("a", "\n".join(texts))]
    assert collect_sorted_rows(chunks_df) == expected_chunks(
        full_texts, brute_force.count_pieces, 24, 6
    )


def test_counts_tokens_and_words(spark, data_dir):
    expected = [
        (
            (row["id"], None, None)
            if (text := row["content"]) is None
            else (
                row["id"],
                brute_force.count_pieces(text),
                brute_force.count_words(text),
            )
        )
        for row in read_rows(data_dir, "doc_chunks")
    ]
    assert collect_sorted_rows(chunks.count_tokens(spark, data_dir)) == sorted(expected)


def test_chunk_sizes_are_profiled_per_folder(spark, data_dir):
    sizes_by_folder = defaultdict(list)
    for row in read_rows(data_dir, "doc_chunks"):
        if row["content"] is not None:
            folder, slash, _ = (row["url"] or "").partition("/")
            sizes_by_folder[folder if slash else ""].append(
                brute_force.count_pieces(row["content"])
            )

    profile = collect_sorted_rows(chunks.chunk_size_quantiles(spark, data_dir))
    assert [row[0] for row in profile] == sorted(sizes_by_folder)
    for folder, n, total, n_oversized, *quantiles in profile:
        sizes = sorted(sizes_by_folder[folder])
        assert (n, total, n_oversized) == (
            len(sizes),
            sum(sizes),
            sum(size > 500 for size in sizes),
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            low = math.floor((probability - 0.01) * n)
            high = math.ceil((probability + 0.01) * n)
            assert quantile in sizes[max(low, 1) - 1 : high]
