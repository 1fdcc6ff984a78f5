"""Tests for splitting documents into sequences with power-of-two lengths."""

import zlib
from collections import Counter

import numpy as np
import pytest

from citeloom.llm import queries
from citeloom.llm.packing import pack_by_powers_of_two
from tests.llm.corpora import make_documents_df, prose, read_rows
from tests.support.comparing import collect_sorted_rows


def pieces(token_ids, max_length):
    start = 0
    while start < len(token_ids):
        length = min(max_length, 1 << ((len(token_ids) - start).bit_length() - 1))
        yield start, length, zlib.crc32(
            np.array(token_ids[start : start + length], "<u4")
        ), len(token_ids)
        start += length


def test_each_token_is_in_one_chunk_and_each_chunk_fills_a_sequence(
    spark, corpus, plain_ids
):
    actual = sorted(
        queries.packed_sequences(spark, corpus).collect(), key=lambda r: r.sequence_id
    )
    assert Counter(row[:5] for row in actual) == Counter(
        (row["doc_id"], *chunk)
        for row in read_rows(corpus)
        for chunk in pieces(plain_ids(row["text"]), 4096)
    )
    assert [(row.sequence_id, row.offset) for row in actual] == [
        (n, 0) for n in range(len(actual))
    ]
    buckets = sorted(Counter(row.length for row in actual).items(), reverse=True)
    expected = [(length, slot) for length, size in buckets for slot in range(size)]
    assert [(row.length, row.bucket_slot) for row in actual] == expected


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(spark, [prose(seed, seed) for seed in range(30)])
    vocabulary = queries.training_vocabulary()
    packed = collect_sorted_rows(
        pack_by_powers_of_two(docs_df.coalesce(1), vocabulary, 16)
    )
    assert (
        collect_sorted_rows(
            pack_by_powers_of_two(docs_df.repartition(3, "text"), vocabulary, 16)
        )
        == packed
    )
    assert (
        collect_sorted_rows(pack_by_powers_of_two(docs_df, vocabulary, 16, seed=1))
        != packed
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(docs_df, vocabulary, 12)
