"""Tests for Elias-Fano encoding and n-gram scoring against a dict-based reference model."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm import language_model, parcels, queries, queries_sql
from citeloom.llm.kernels import elias_fano
from citeloom.llm.kernels.ngram_trie import NgramTrie, write_trie
from citeloom.llm.language_model import (
    LanguageModel,
    NgramSettings,
    train_language_model,
)
from citeloom.llm.word_ids import WordIdEncoder, assign_word_ids
from citeloom.sources.scratch import materialize
from tests.llm.corpora import make_documents_df, prose
from tests.support.comparing import assert_matches_sql, collect_sorted_rows


@pytest.mark.parametrize(
    ("count", "mean_gap"), [(0, 1), (1, 1), (40_000, 0.3), (32_768, 700), (9, 2**50)]
)
def test_elias_fano_is_compact_and_matches_uncompressed_array(count, mean_gap):
    values = np.random.default_rng(0).exponential(mean_gap, count).cumsum().astype(int)
    encoded = elias_fano.encode(values)
    assert len(encoded) <= 64 + count * (2.1 + max(math.log2(mean_gap), 0)) / 8
    assert (elias_fano.EliasFano(encoded).take(np.arange(count)) == values).all()
    targets = np.unique(
        [0, *values[::7], *(values[::5] + 1), values.max(initial=0) + 1]
    )
    indices, successors = elias_fano.EliasFano(encoded).successors(targets)
    assert (indices == np.searchsorted(values, targets)).all()
    assert (successors == np.append(values, -1)[indices]).all()


def test_conditional_probabilities_sum_to_one_for_every_context():
    trigrams = list(np.random.default_rng(0).zipf(1.5, (3, 3000)) % 20)
    stream = pa.BufferOutputStream()
    write_trie(
        stream, trigrams, np.ones(3000), lambda ids: np.full(len(ids), 1 / 22), 0.85
    )
    all_trigrams = list(np.indices((22, 22, 22)).reshape(3, -1))
    uniform_log_probs = np.full(22**3, -math.log10(22))
    log_probs = NgramTrie(stream.getvalue()).log_probabilities(
        all_trigrams, uniform_log_probs
    )
    assert (10**log_probs).reshape(22, -1).sum(axis=0) == pytest.approx(
        np.ones(22**2), abs=0.02
    )


def ngrams(text, order):
    tokens = [*[None] * (order - 1), *text.encode().lower().split(), None]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_model(texts, order, discount=0.85):
    """Fit interpolated Kneser-Ney over add-one unigrams and return a log10 scoring function."""
    counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
    unigram_counts = Counter(ngram[-1] for ngram in counts.elements())
    counts_by_context = defaultdict(Counter)
    for _ in range(order - 1):
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts = Counter(ngram[1:] for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (unigram_counts[ngram[0]] + 1) / (
                unigram_counts.total() + len(unigram_counts) + 1
            )
        if not (next_counts := counts_by_context.get(ngram[:-1])):
            return probability(ngram[1:])
        discounted_count = max(next_counts[ngram[-1]] - discount, 0)
        return (
            discounted_count + discount * len(next_counts) * probability(ngram[1:])
        ) / next_counts.total()

    return lambda text: sum(
        math.log10(probability(ngram)) for ngram in ngrams(text, order)
    )


@pytest.mark.parametrize(("order", "max_broadcast_words"), [(3, 10**6), (4, 25)])
def test_saved_sharded_model_matches_reference_scores(
    spark, tmp_path, order, max_broadcast_words
):
    train_texts = [*(prose(seed % 35, 60) for seed in range(40)), "", "Ka É"]
    eval_texts = [
        *train_texts[30:],
        *(prose(seed, 30) for seed in range(50, 55)),
        "new ka é mi",
    ]
    model_path = str(tmp_path / "my model")
    settings = NgramSettings(order, shard_tokens=300)
    train_language_model(
        make_documents_df(spark, train_texts), model_path, settings, max_broadcast_words
    )
    assert len(list(tmp_path.glob("my model/*.trie"))) == 9

    model = LanguageModel(spark, model_path, max_broadcast_words)
    reference_scorer = fit_reference_model(train_texts, order)
    actual = collect_sorted_rows(
        model.score(make_documents_df(spark, eval_texts)), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(reference_scorer, eval_texts)), abs=0.06
    )


def test_hot_word_is_split_across_shards(spark, tmp_path):
    texts = [prose(seed, 100).replace(" ", " the ") for seed in range(61)]
    docs_df = make_documents_df(spark, texts)
    settings = NgramSettings(shard_tokens=1500)
    model = train_language_model(
        docs_df.filter("doc_id > 0"), str(tmp_path / "model"), settings
    )
    shard_sizes = [file.stat().st_size for file in tmp_path.glob("model/*.trie")]
    assert len(shard_sizes) == 9 and max(shard_sizes) < 1.5 * np.mean(shard_sizes)
    held_out_row, *train_rows = collect_sorted_rows(
        model.score(docs_df), "doc_id", "score", "base_score"
    )
    assert min(score for _, score, _ in train_rows) > held_out_row[1] > held_out_row[2]


@pytest.mark.parametrize(("order", "shard_tokens"), [(3, 300), (4, 35)])
def test_words_split_across_shards_match_reference_scores(
    spark, tmp_path, order, shard_tokens
):
    texts = [prose(seed, 25).replace(" ", " the ") for seed in range(50)]
    train_texts = texts[:45]
    eval_texts = [*texts[40:], "new the new the the", ""]
    settings = NgramSettings(order, shard_tokens=shard_tokens)
    model = train_language_model(
        make_documents_df(spark, train_texts), str(tmp_path / "model"), settings
    )
    reference_scorer = fit_reference_model(train_texts, order)
    actual = collect_sorted_rows(
        model.score(make_documents_df(spark, eval_texts)), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(reference_scorer, eval_texts)), abs=0.06
    )


def test_hot_bigram_continuations_are_pre_aggregated_before_reaching_shard(spark):
    docs_df = make_documents_df(spark, [f"of the {'abcde'[i % 5]}" for i in range(400)])
    settings = NgramSettings(shard_tokens=100)
    encoder = WordIdEncoder(materialize(assign_word_ids(docs_df)))
    packed = language_model._count_ngrams_by_shard(
        docs_df.repartition(4), encoder, settings
    ).toArrow()
    payloads = (
        payload
        for _, group in parcels.unpack_parcels(iter(packed.to_batches()), 99)
        for payload in group
    )
    counts = Counter(
        count for payload in payloads for count in payload["count"].tolist()
    )
    assert (counts[400], counts[80], sum(counts.elements())) == (2, 5, 1600)


def test_counts_match_sql_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, corpus
):
    scores_df = spark.createDataFrame(
        queries.language_model_scores(spark, corpus).toArrow()
    )
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), queries_sql.UNIGRAM_SCORES, corpus
    )
    rows = scores_df.collect()
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in rows
    )
    assert (
        np.median([row.score - row.base_score for row in rows if not row.held_out]) > 0
    )
    if len(rows) >= 1000:
        assert (
            np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
        )


def test_rare_words_do_not_leak_between_rows_with_duplicate_ids(spark):
    docs_df = make_documents_df(spark, [f"common left{i} right{i}" for i in range(50)])
    docs_df = docs_df.selectExpr("nullif(doc_id % 2, 0) AS doc_id", "text")
    prepared_df = WordIdEncoder(
        materialize(assign_word_ids(docs_df)), max_broadcast=1
    ).prepare(docs_df)
    assert [len(row.rare) for row in prepared_df.collect()] == [2] * 50
