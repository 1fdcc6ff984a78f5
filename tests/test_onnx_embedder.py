"""Tests for the local ONNX embedder, using a synthetic model that one-hot encodes each word."""

import numpy as np
import pytest

from citeloom.models.configured import get_embedder
from citeloom.models.onnx_embedder import OnnxEmbedder
from citeloom.operators.embedding import embed
from tests.support.comparing import collect_sorted_rows

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

WORDS = ["unknown", "leave", "pay"]


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number, *parts):
    """Encode one field of a Protocol Buffers message, the serialization format of ONNX files."""
    if isinstance(parts[0], int):
        return encode_varint(8 * field_number) + encode_varint(parts[0])
    return (
        encode_varint(8 * field_number + 2)
        + encode_varint(len(b"".join(parts)))
        + b"".join(parts)
    )


def make_lookup_model(embedding_table):
    """Build a serialized ONNX model with one Gather node that looks up each token's embedding."""
    node = field(
        1, field(1, b"t"), field(1, b"input_ids"), field(2, b"out"), field(4, b"Gather")
    )
    shape = [field(1, size) for size in embedding_table.shape]
    weights = field(
        5,
        *shape,
        field(2, 1),
        field(8, b"t"),
        field(9, embedding_table.astype("<f4").tobytes()),
    )
    graph_input = field(11, field(1, b"input_ids"), field(2, field(1, field(1, 7))))
    graph_output = field(12, field(1, b"out"), field(2, field(1, field(1, 1))))
    graph = field(7, node, field(2, b"lookup"), weights, graph_input, graph_output)
    return field(1, 8) + graph + field(8, field(2, 13))


@pytest.fixture
def folder(tmp_path):
    vocabulary = {word: token_id for token_id, word in enumerate(WORDS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "unknown"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(make_lookup_model(np.eye(len(WORDS))))
    return str(tmp_path)


def test_pools_all_windows_of_long_text_and_ignores_padding(folder):
    embedder = OnnxEmbedder(folder, "lookup", 3, window_tokens=2, batch_size=3)
    vectors = embedder.embed(["leave leave leave pay pay pay pay", " ", "pay"])
    np.testing.assert_allclose(vectors, [[0, 0.6, 0.8], [0, 0, 0], [0, 0, 1]])


def test_configured_model_runs_in_spark_tasks(spark, folder):
    session = spark.newSession()
    for name, value in {"folder": folder, "model": "lookup", "dimension": "3"}.items():
        session.conf.set(f"spark.citeloom.embedding.{name}", value)
    texts_df = spark.createDataFrame([("leave",), ("",)], "text string")
    embedded_df = embed(texts_df, "text", get_embedder(session))
    assert collect_sorted_rows(embedded_df) == [("", None), ("leave", [0, 1, 0])]
