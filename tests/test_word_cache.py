"""Tests for cached subword token counting as the number of distinct words grows. All words are synthetic."""

import os

from sentencepiece import SentencePieceProcessor

from citeloom.models import tokenizers


def test_cache_stays_bounded_and_token_counts_are_exact():
    model_file = os.path.join(
        os.environ["TOKENIZER_DIR"], tokenizers.DEFAULT_VOCABULARY
    )
    processor = SentencePieceProcessor(model_file=model_file)
    cache = tokenizers._CachedPieceCounter(processor)
    for start in range(0, 520_000, 100):
        text = " ".join(["x" * 41, *map(str, range(start, start + 100))])
        assert cache.total(text) == len(processor.encode(text))
        assert len(cache) <= 500_000
    assert max(map(len, cache)) <= 40
