"""Tests for language identification: segmentation lattice sums and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm import queries
from citeloom.llm.kernels.lattice import PieceTrie
from citeloom.llm.kernels.words import Words
from citeloom.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    make_documents_df,
    fold,
    make_edge_case_tables,
    prose,
    read_rows,
    write_corpus,
)
from tests.support.comparing import collect_sorted_rows

PIECES = [
    b" a",
    b"ab",
    b"aba",
    b"ba",
    b" bab",
    "é".encode(),
    *(bytes([b]) for b in range(256)),
]


def enumerate_segmentations(remaining):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


def test_forward_backward_matches_brute_force_segmentation():
    words = ["a", "ababa", "babé", "xaba"]
    probs = np.random.default_rng(0).random(len(PIECES))
    (lattice,) = PieceTrie(PIECES).lattices(
        Words.of(pa.array(["\n".join(words)])), 1000
    )
    weights = np.log(probs[lattice.pieces])
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in words:
        paths = list(enumerate_segmentations(f" {word}".encode()))
        likelihoods.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected_counts, path, probs[path].prod() / likelihoods[-1])
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    posteriors = lattice.edge_shares(weights)
    assert np.bincount(
        lattice.pieces, posteriors, len(expected_counts)
    ) == pytest.approx(expected_counts)


def test_long_word_is_not_truncated():
    lattices = PieceTrie(PIECES).lattices(Words.of(pa.array(["x" * 2047])), 600)
    assert (
        sum(
            lattice.log_likelihoods(np.ones(len(lattice.pieces))).sum()
            for lattice in lattices
        )
        == 2048
    )


def test_predicts_held_out_languages_and_und_for_texts_without_letters(spark, corpus):
    rows = read_rows(corpus)
    predictions = collect_sorted_rows(queries.predicted_languages(spark, corpus))
    rows_by_id = {row["doc_id"]: row for row in rows}
    is_correct = []
    assert len(predictions) == len(rows)
    for doc_id, held_out, lang_pred, score in predictions:
        has_letter = any(map(str.isalpha, rows_by_id[doc_id]["text"] or ""))
        assert (lang_pred != "und") == has_letter == (0 < score <= 1)
        assert held_out == (None if doc_id is None else fold(doc_id, 5) == 0)
        if held_out and rows_by_id[doc_id]["lang"]:
            is_correct.append(lang_pred == rows_by_id[doc_id]["lang"])
    assert np.mean(is_correct) >= 0.98


def test_saved_model_excludes_held_out_labels_and_filters_by_language(spark, tmp_path):
    documents = [
        {**row, "lang": "secret" if fold(row["doc_id"], 5) == 0 else row["lang"]}
        for row in make_edge_case_tables()["documents"][:-1]
    ]
    fitted_model = queries.fit_language_identifier(
        spark, write_corpus(tmp_path, {"documents": documents})
    )
    fitted_model.save(spark, str(tmp_path / "model"))
    model = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    assert model.languages == ["aa", "bb"]

    mixed_language_text = f"{prose(2, 3_000)} {prose(3, 9_000, 'bb')}"
    docs_df = make_documents_df(
        spark, [prose(0, 9), prose(1, 9, "bb").upper(), mixed_language_text, None]
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, ["bb"]), "doc_id"
    ) == [(1,), (2,)]


def test_tie_resolves_to_first_language(spark):
    model = LanguageIdentifier(
        PIECES, ["aa", "bb"], np.zeros(2), -np.ones((len(PIECES), 2))
    )
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["abba"]), model)
    ) == [(0, "aa", 0.5)]
