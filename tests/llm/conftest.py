"""Shared fixtures for the corpus preparation tests."""

import pytest
from tokenizers import Tokenizer

from citeloom.llm.tokens import get_vocabulary_path
from tests.llm.corpora import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd corpus"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"), {})


@pytest.fixture(params=["sample_data", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that runs ``tokenizers`` on the full text and appends the EOS id."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
