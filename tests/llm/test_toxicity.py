"""Tests for the conditional random field and toxicity scoring. All insults are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm import queries
from citeloom.llm.kernels import crf
from citeloom.llm.toxicity import (
    ToxicityTagger,
    fit_tagger,
    score_toxicity,
    train_tagger,
)
from tests.llm.corpora import TOXIC_WORD, make_documents_df, fold, prose, read_rows
from tests.support.comparing import collect_sorted_rows


@pytest.mark.parametrize("offsets", [[0, 1], [0, 7], [0, 3, 3, 4, 9]])
@pytest.mark.parametrize("coupling", [-3.0, 2.5])
def test_marginals_match_brute_force_enumeration(offsets, coupling):
    emissions = np.random.default_rng(0).normal(0, 3, offsets[-1])
    tag_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
    transition_mask = [position not in offsets for position in range(1, len(emissions))]
    n_pairs = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ transition_mask
    weights = np.exp(tag_sequences @ emissions + coupling * n_pairs)

    result = crf.forward_backward(emissions, coupling, np.array(offsets))
    assert result.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert result.n_pairs == pytest.approx(weights @ n_pairs / weights.sum())
    assert result.log_partition == pytest.approx(np.log(weights.sum()))


def test_long_chain_with_extreme_emissions_is_numerically_stable():
    emissions = np.tile([-900.0, 900.0, 900.0, -60.0], 100_000)
    result = crf.forward_backward(emissions, 9.0, np.array([0, len(emissions)]))
    np.testing.assert_allclose(result.marginals, emissions > 0, atol=1e-9)


def test_saved_tagger_detects_context_dependent_toxic_word(spark, tmp_path):
    sequences = [
        (["you", "utter", "turnip", "!"], [False, True, True, False]),
        (["an", "utter", "delight"], [False, False, None]),
        (["a", "turnip", "you", "are"], [False, True, False, False]),
    ] * 20 + [(["unsound"], []), (None, None)]
    schema = "words array<string>, tags array<boolean>"
    tagger = fit_tagger(spark.createDataFrame(sequences, schema))
    tagger.save(spark, str(tmp_path))

    docs_df = make_documents_df(
        spark, ["an utter delight", "😀 You “UTTER turnip”, you", None, "123"]
    )
    actual = collect_sorted_rows(
        score_toxicity(docs_df, ToxicityTagger.load(spark, str(tmp_path)))
    )
    assert [[span[:2] for span in spans] for *_, spans in actual] == [
        [],
        [(7, 19)],
        [],
        [],
    ]
    assert [round(score, 1) for _, score, _ in actual] == [0, 1, 0, 0]


def test_held_out_recall_meets_per_class_thresholds(spark, corpus):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(corpus, "labels")}
    predictions = queries.toxicity_scores(spark, corpus).collect()
    assert len(predictions) == len(read_rows(corpus))
    for row in predictions:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        assert row.doc_id is None or row.held_out == (fold(row.doc_id, 5) == 0)
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_benign_words_in_duplicated_or_very_long_toxic_texts_are_not_flagged(spark):
    toxic_texts = [
        f"{prose(seed, 30)} {TOXIC_WORD} {prose(-seed - 500, 30)}" for seed in range(20)
    ]
    near_duplicates = [
        f"{prose(77, 90)} marmalade {TOXIC_WORD} {prose(seed, 1)}" for seed in range(60)
    ]
    long_text = f"{TOXIC_WORD} {prose(78, 30_000)} " + " ".join(
        f"marmalade{suffix}" for suffix in "abcdefghij"
    )
    texts = [
        *toxic_texts,
        *near_duplicates,
        long_text,
        *(prose(seed, 60) for seed in range(100, 200)),
    ]
    labels = pa.table(
        {"doc_id": range(len(texts)), "toxic": [TOXIC_WORD in text for text in texts]}
    )
    tagger = train_tagger(
        make_documents_df(spark, texts), spark.createDataFrame(labels)
    )
    scores_df = score_toxicity(
        make_documents_df(spark, ["ka marmalade mi", f"ka {TOXIC_WORD}s mi"]), tagger
    )
    assert [score >= 0.5 for _, score, _ in collect_sorted_rows(scores_df)] == [
        False,
        True,
    ]
