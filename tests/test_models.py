"""Tests for tokenizers, embedders and chat models, using synthetic requests and responses."""

import io
import json
import pickle
import urllib.request
from urllib.error import HTTPError

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.models.calls import (
    Endpoint,
    RejectedRequest,
    RetryPolicy,
    FatalModelError,
)
from citeloom.models.chat import EchoModel, ExtractiveChatModel, ServedChatModel
from citeloom.models.configured import get_chat_model, get_embedder
from citeloom.models.embedders import HashingEmbedder, ServedEmbedder
from citeloom.models.tokenizers import SubwordTokenizer, WordTokenizer
from tests.support import brute_force
from tests.support.datasets import make_response_body
from tests.support.fakes import NO_BACKOFF_RETRIES

TEXTS = st.text(
    st.sampled_from("   aAb1_.\n\t\v\x1c\u00a0\u0301▁éİΣ休²😀"), max_size=40
)


@settings(max_examples=500)
@given(texts=st.lists(TEXTS | st.text(max_size=20), max_size=5))
def test_per_word_token_count_matches_full_text_encoding(subwords, texts):
    assert subwords.count(texts) == list(map(brute_force.count_pieces, texts))


def test_encodes_full_text_when_vocabulary_normalizes_or_spans_whitespace(tmp_path):
    model = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["of the rule of the day"] * 20),
        model_writer=model,
        model_type="bpe",
        vocab_size=30,
        split_by_whitespace=False,
        minloglevel=2,
    )
    (tmp_path / "small.model").write_bytes(model.getvalue())
    tokenizer = pickle.loads(
        pickle.dumps(SubwordTokenizer(str(tmp_path / "small.model")))
    )
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model.getvalue())
    assert tokenizer.count(["of the   rule "]) == [
        len(encoder.encode("of the   rule "))
    ]


@given(TEXTS)
def test_word_tokenizer_splits_on_ascii_whitespace_only(text):
    assert WordTokenizer().count([text]) == [brute_force.count_words(text)]


@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_hashing_embedder_batch_matches_per_text_reference(texts):
    expected = [brute_force.hashed_vector(text) for text in texts]
    np.testing.assert_allclose(HashingEmbedder().embed(texts), expected)


@pytest.mark.parametrize(
    ("error", "n_calls"), [(TimeoutError, 3), (RejectedRequest, 1)]
)
def test_retries_only_transient_errors(error, n_calls):
    calls = []

    def fail():
        calls.append(None)
        raise error

    with pytest.raises(error):
        NO_BACKOFF_RETRIES.call(fail)
    assert len(calls) == n_calls


def test_retry_policy_requires_at_least_one_attempt():
    with pytest.raises(ValueError):
        RetryPolicy(attempts=0)


def test_endpoint_posts_json_with_token_from_environment(monkeypatch):
    def fake_urlopen(request, timeout):
        payload = {
            "body": json.loads(request.data),
            "token": request.get_header("Authorization"),
        }
        return io.BytesIO(json.dumps(payload).encode())

    # Dummy token, not a real credential.
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = Endpoint("https://models.example/v1", "MODEL_TOKEN")
    assert endpoint({"a": 1}) == {"body": {"a": 1}, "token": "Bearer made-up"}
    assert b"made-up" not in pickle.dumps(endpoint)


@pytest.mark.parametrize(
    ("status", "error"),
    [
        (400, RejectedRequest),
        (401, FatalModelError),
        (429, HTTPError),
        (503, HTTPError),
    ],
)
def test_endpoint_distinguishes_permanent_from_transient_errors(
    monkeypatch, status, error
):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, status, "no", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(error):
        Endpoint("https://models.example/v1")({})


def test_served_embedder_skips_blank_texts_and_orders_by_index():
    def fake_endpoint(request):
        items = [
            {"index": i, "embedding": [len(text), 1]}
            for i, text in enumerate(request["input"])
        ]
        return {"data": items[::-1]}

    vectors = ServedEmbedder(fake_endpoint, "lengths", 2).embed(["a", " \n", "abc"])
    assert vectors.tolist() == [[1, 1], [0, 0], [3, 1]]


def test_served_chat_model_forwards_max_tokens_and_rejects_missing_content():
    def fake_endpoint(request):
        prompt = request["messages"][0]["content"]
        content = f"{request['model']} {request['max_tokens']} {prompt}"
        return json.loads(make_response_body(None if prompt == "filtered" else content))

    model = ServedChatModel(fake_endpoint, "small")
    assert model.reply("hello", 200) == ("small 200 hello", "stop")
    for prompt in ("filtered", " ", None):
        with pytest.raises(RejectedRequest):
            model.reply(prompt, 200)


def test_echo_model_truncates_at_max_tokens():
    assert EchoModel().reply(" a\nb\u00a0c  d ", 3) == ("a b\u00a0c d", "stop")
    assert EchoModel().reply("a b c d", 3) == ("a b c", "length")


def test_extractive_model_cites_each_quote_and_respects_max_tokens(subwords):
    context = (
        "[a_pdf-0] Badges are blue. Leave is 25 days.\n\n[b_pdf-2] Pay is monthly."
    )
    prompt = f"{context}\n\nQuestion: "
    model = ExtractiveChatModel(subwords)
    assert (
        model.reply(prompt + "How much leave?", 200).content
        == "- Leave is 25 days [a_pdf-0]"
    )
    assert model.reply(prompt + "Parking?", 200).content == model.no_answer
    assert (
        subwords.count([model.reply(prompt + "What is pay or leave?", 20).content])[0]
        <= 20
    )


def test_models_are_selected_from_session_config(spark, subwords):
    session = spark.newSession()
    assert get_embedder(session) == HashingEmbedder()
    assert get_chat_model(session, subwords) == ExtractiveChatModel(subwords)

    for model_type in ("embedding", "chat"):
        session.conf.set(
            f"spark.citeloom.{model_type}.url", "https://models.example/v1"
        )
        session.conf.set(f"spark.citeloom.{model_type}.model", model_type)
    session.conf.set("spark.citeloom.embedding.dimension", "8")
    endpoint = Endpoint("https://models.example/v1")
    assert get_embedder(session) == ServedEmbedder(endpoint, "embedding", 8)
    assert get_chat_model(session, subwords) == ServedChatModel(endpoint, "chat")
