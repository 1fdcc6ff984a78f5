"""Tests for tokenization, rANS entropy coding and token file round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from citeloom.llm import queries
from citeloom.llm.kernels import rans
from citeloom.llm.token_files import read_token_files, write_token_files
from citeloom.llm.tokens import Encoder, get_vocabulary_path
from tests.llm.corpora import make_documents_df, prose, read_rows
from tests.support.comparing import collect_sorted_rows

TEXT_FRAGMENTS = [
    "The",
    "'s",
    " ",
    " ",
    "\n",
    "\x1c",
    " ",
    "́",
    "Σ",
    "İ",
    "12",
    "?!",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoder = Encoder(tokenizer.to_str(), 2, np.dtype("<u2"))
    text_strategy = st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.text("aZéß.,'") | st.text(max_size=3)
    ).map("".join)

    @given(st.lists(st.none() | text_strategy, max_size=4))
    def check_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [tokens.tolist() for tokens in np.split(ids, offsets)[1:-1]]
        reference_encodings = (
            tokenizer.encode(text or "", add_special_tokens=False) for text in texts
        )
        assert actual == [[*encoding.ids, 2] for encoding in reference_encodings]

    check_token_ids()


@pytest.mark.parametrize("n_symbols", [0, 1, 255, 513, 70_001])
def test_rans_round_trips_full_block_and_subranges(n_symbols):
    symbols = np.random.default_rng(0).zipf(1.3, n_symbols) % 70_000
    table = rans.FrequencyTable.from_counts(np.bincount(symbols[::2], minlength=70_000))
    block = rans.encode(symbols, table)
    assert (rans.decode(block, table) == symbols).all()
    for start, stop in ((n_symbols // 3, n_symbols // 2), (n_symbols, n_symbols)):
        assert (rans.decode(block, table, start, stop) == symbols[start:stop]).all()


def test_block_size_is_near_entropy_and_corruption_is_isolated_to_one_segment():
    symbols = np.random.default_rng(1).zipf(1.2, 1 << 21) % 50_000
    counts = np.bincount(symbols)
    table = rans.FrequencyTable.from_counts(counts)
    block = bytearray(rans.encode(symbols, table))
    assert 8 * len(block) < 1.04 * -np.log2(counts[symbols] / len(symbols)).sum()

    # Flip one bit to simulate a corrupt block.
    block[-5000] ^= 1
    assert (rans.decode(block, table, 0, 999) == symbols[:999]).all()
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(block, table)


def test_corpus_round_trips_in_doc_id_order(spark, corpus, plain_ids):
    rows = sorted(
        read_rows(corpus), key=lambda row: (row["doc_id"] is not None, row["doc_id"])
    )
    token_arrays = [np.array(plain_ids(row["text"]), "<u4") for row in rows]
    starts = accumulate(map(len, token_arrays), initial=0)
    assert collect_sorted_rows(queries.stored_token_ids(spark, corpus)) == [
        (row["doc_id"], start, len(tokens), zlib.crc32(tokens))
        for row, tokens, start in zip(rows, token_arrays, starts)
    ]


def test_multi_block_files_support_range_reads_and_detect_corruption(
    spark, tmp_path, plain_ids
):
    texts = [prose(seed, seed) for seed in range(120)]
    path = str(tmp_path / "my tokens")
    docs_df = make_documents_df(spark, texts)
    vocabulary = queries.training_vocabulary()
    write_token_files(docs_df, path, vocabulary, block_tokens=700, blocks_per_file=2)
    files = sorted(tmp_path.glob("my tokens/*.rans"))
    assert len(files) > 8
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, vocabulary)

    token_arrays = [np.array(plain_ids(text), "<u2") for text in texts]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (*id_and_start, len(tokens), tokens.tobytes())
        for id_and_start, tokens in zip(enumerate(starts), token_arrays)
    ]
    assert collect_sorted_rows(read_token_files(spark, path)) == expected

    # Truncate the last file to simulate corruption.
    files[-1].write_bytes(files[-1].read_bytes()[:-1])
    assert (
        collect_sorted_rows(read_token_files(spark, path, between=(17, 61)))
        == expected[17:62]
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, path).collect()
