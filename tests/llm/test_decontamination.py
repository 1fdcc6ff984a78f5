"""Tests for benchmark contamination detection. The questions are synthetic."""

import re

import pytest

from citeloom.llm import queries, selection
from citeloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import make_documents_df, prose, read_rows
from tests.support.comparing import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market while {b} rides {m} {unit} to the harbour. If {c} then "
    "turns back and covers the same {o} {unit} again, how much farther does {b} still travel?"
)
ORIGINAL_VALUES = {
    "a": "Alice",
    "b": "Bob",
    "c": "Alice",
    "n": "3",
    "m": "12",
    "o": "3",
    "unit": "miles",
}
SUBSTITUTED_VALUES = dict(
    zip(ORIGINAL_VALUES, ["Li Wei", "Zoë", "Li Wei", "2.5", "forty-two", "2.5", "km"])
)


def test_detects_substituted_values_only_when_consistent(spark):
    item = QUESTION_TEMPLATE.format(**ORIGINAL_VALUES)
    passages = [
        item,
        item.upper().replace(" ", "\n“"),
        QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES),
        item.replace("If", "Well, then if"),
        QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES | {"c": "Carol"}),
        QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES | {"o": "7"}),
        "Alice walks 3 miles to the market while Bob rides 12 miles.",
        "What is the capital of Peru?",
        "Yes it is. 1 Ann 2 Ben 3 Cy 4 Di 5 Ed 6",
    ]
    items = [
        item,
        "What is the capital of France?",
        "Yes it is.",
        "9 Al 8 Bo 7 Cal 6 Dee 5 Eve 4",
    ]
    docs = make_documents_df(
        spark, [f"{prose(0, 40)} {passage} {prose(1, 40)}" for passage in passages]
    )
    matches_df = find_contamination(docs, make_documents_df(spark, items, "item_id"))
    assert collect_sorted_rows(matches_df) == [
        (0, 0, 1.0, False),
        (1, 0, 1.0, False),
        (2, 0, 1.0, True),
        (3, 0, 1.0, False),
        (7, 1, 1.0, True),
    ]


def test_detects_substitutions_in_items_of_mostly_names_and_numbers(spark):
    race_template = "{} runs {} {u} in {} minutes. " * 3 + "Who is fastest?"
    sum_template = "Add {} {u}, {} {u}, {} {u} and {} {u}."
    items = [
        race_template.format("Alice", 3, 20, "Bob", 5, 40, "Carol", 4, 30, u="miles"),
        sum_template.format(1, 2, 3, 4, u="kg"),
    ]
    passages = [
        race_template.format("Dora", 7, 25, "Emil", 9, 55, "Femi", 8, 35, u="km"),
        sum_template.format(9, 8, 7, 6, u="oz"),
        "Add 9 oz, 8 kg, 7 lb and 6 g.",
        "Add 9 oz, 8 oz, 7 oz and stir.",
    ]
    docs = make_documents_df(
        spark, [f"{prose(0, 40)} {passage} {prose(1, 40)}" for passage in passages]
    )
    matches_df = find_contamination(docs, make_documents_df(spark, items, "item_id"))
    assert collect_sorted_rows(matches_df) == [(0, 0, 1.0, True), (1, 1, 1.0, True)]


def test_shared_instruction_matches_only_with_item_specific_text(spark, monkeypatch):
    instruction = "choose the best answer to the following question from those below"
    items = [f"{instruction} {prose(seed, 19)}" for seed in range(20)]
    docs = make_documents_df(
        spark, [instruction, f"{instruction} {prose(7, 5)}", prose(8, 9)]
    )
    benchmark = make_documents_df(spark, items, "item_id")
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == [
        (1, 7, 16 / 30, False)
    ]
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 0)
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (0,),
        (2,),
    ]


def test_13_gram_overlap_matches_unless_shared_by_many_items(spark):
    instruction = prose(99, 15)
    words = prose(7, 45).split()
    items = [f"{instruction} {prose(seed, 45)}" for seed in range(20)]
    excerpts = [
        words[10:23],
        words[10:22],
        [*words[:8], "gap", *words[8:16]],
        [instruction],
    ]
    docs = make_documents_df(spark, list(map(" ".join, excerpts)))
    matches_df = find_contamination(docs, make_documents_df(spark, items, "item_id"))
    assert collect_sorted_rows(matches_df) == [(0, 7, 13 / 60, False)]


@pytest.mark.parametrize("n_items", [8, 20])
def test_shared_instruction_counts_toward_overlap_regardless_of_offset_and_item_count(
    spark, n_items
):
    instruction = "choose the best answer to the following question from those below"
    items = [f"{instruction} {prose(seed, 29)}" for seed in range(n_items)]
    docs = make_documents_df(spark, [f"{instruction} please {prose(7, 10)}"])
    matches_df = find_contamination(docs, make_documents_df(spark, items, "item_id"))
    assert collect_sorted_rows(matches_df) == [(0, 7, 21 / 40, False)]


def test_contamination_flags_agree_with_reference_ngram_overlap(spark, corpus):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    item_ngrams = [
        ngrams
        for row in read_rows(corpus, "benchmark")
        if (ngrams := extract_ngrams(row["text"]))
    ]
    ngrams = {row["doc_id"]: extract_ngrams(row["text"]) for row in read_rows(corpus)}
    overlaps = {
        doc_id: max(len(doc_ngrams & item) / len(item) for item in item_ngrams)
        for doc_id, doc_ngrams in ngrams.items()
    }
    flags = collect_sorted_rows(
        queries.contaminated_documents(spark, corpus), "doc_id", "contaminated"
    )
    assert len(flags) == len(overlaps) and any(flag for _, flag in flags)
    assert all(
        overlaps[doc_id] > 0 if flag else overlaps[doc_id] < 0.5
        for doc_id, flag in flags
    )


def test_texts_with_same_doc_id_are_matched_independently(spark):
    first_variant = QUESTION_TEMPLATE.format(**SUBSTITUTED_VALUES)
    second_variant = QUESTION_TEMPLATE.format(
        **SUBSTITUTED_VALUES | {"b": "Omar", "m": "9"}
    )
    words = prose(5, 30).split()
    texts = [first_variant, second_variant, " ".join(words[:9]), " ".join(words[-9:])]
    docs = make_documents_df(spark, texts).selectExpr("doc_id DIV 2 AS doc_id", "text")
    benchmark = make_documents_df(
        spark, [QUESTION_TEMPLATE.format(**ORIGINAL_VALUES), " ".join(words)], "item_id"
    )
    assert collect_sorted_rows(find_contamination(docs, benchmark)) == [
        (0, 0, 1.0, True)
    ]
