"""Tests for word splitting, hashing and caching, and for packing numeric records for a shuffle."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from citeloom.llm import parcels
from citeloom.llm.kernels.arrays import HashIndex, distinct_pairs, mix64, stable_argsort
from citeloom.llm.kernels.words import (
    NON_WHITESPACE,
    LETTERS_OR_DIGITS,
    WordCache,
    Words,
)
from citeloom.llm.selection import select_texts
from citeloom.llm.tasks import MAX_BLOCK_ROWS, blocks

TEXTS = st.lists(
    st.none() | st.text(st.sampled_from("aaab1.  \n\x00é休"), max_size=40), max_size=6
)


@given(TEXTS)
def test_word_splitting_matches_regex_and_hashes_do_not_collide(texts):
    for rule, pattern in (
        (NON_WHITESPACE, r"[^ \n]+"),
        (LETTERS_OR_DIGITS, r"[abé休]+|1+"),
    ):
        words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], rule)
        expected = [re.findall(pattern, text or "") for text in texts]
        actual = words.strings().to_pylist()
        assert actual == [word for matches in expected for word in matches]
        assert words.counts.tolist() == list(map(len, expected))
        assert (
            len(set(zip(actual, words.hashes)))
            == len(set(actual))
            == len(set(words.hashes))
        )


def test_word_cache_computes_each_word_once_until_full():
    def compute_strings(words):
        computed.extend(words.strings().to_pylist())
        return words.strings()

    cache = WordCache(compute_strings, max_words=6)
    computed = []
    for text, n_computed in (
        ("a b a", 2),
        ("b c", 3),
        ("", 3),
        ("a b c d e f g h", 11),
    ):
        assert cache.values(Words.of(pa.array([text]))).to_pylist() == text.split()
        assert len(computed) == n_computed


def test_hash_index_finds_only_inserted_keys():
    keys = mix64(np.arange(60_000, dtype=np.uint64))
    index = HashIndex(40_000)
    index.add(keys[:10])
    index.add(keys[10:40_000])
    assert index.find(keys).tolist() == [*range(40_000), *[-1] * 20_000]


@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from([0, 1, 7, 2**59]))))
def test_stable_argsort_and_distinct_pairs_match_reference(pairs):
    major_keys, minor_keys = np.array(pairs, np.int64).reshape(-1, 2).T
    assert (
        stable_argsort(minor_keys).tolist()
        == np.argsort(minor_keys, kind="stable").tolist()
    )
    *distinct, inverse_indices = distinct_pairs(major_keys, minor_keys)
    assert list(zip(*distinct)) == sorted(set(pairs))
    assert [sorted(set(pairs))[index] for index in inverse_indices] == pairs


def test_blocks_respect_byte_and_row_limits_and_cover_all_rows():
    texts = pa.array([None] * 10_000 + ["x" * 300_000] * 9)
    text_blocks = [texts[block] for block in blocks(texts)]
    assert pa.concat_arrays(text_blocks) == texts
    assert max(map(len, text_blocks)) <= MAX_BLOCK_ROWS
    assert max(len(block.drop_null()) for block in text_blocks) <= 4


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1)), min_size=1)
)
def test_pack_and_unpack_round_trip_records_by_shuffle_key(records):
    shuffle_keys, values = map(np.array, zip(*sorted(records)))
    batch = pa.record_batch(parcels.pack(shuffle_keys, {"value": values}))
    unpacked = [
        (shuffle_key, value)
        for shuffle_key, payloads in parcels.unpack_parcels(
            iter([batch[:1], batch[1:]]), n_records=2
        )
        for payload in payloads
        for value in payload["value"]
    ]
    assert unpacked == sorted(records)


def test_select_texts_replaces_invalid_utf8(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert select_texts(docs_df).toArrow().to_pylist() == [
        {"doc_id": 1, "text": "a\ufffdb"}
    ]
