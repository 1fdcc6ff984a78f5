"""Measure how well each line of an answer is grounded in its retrieved chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from citeloom.functions.text import cited_labels, source_label, terms, strip_citations


def _term_bigrams(text: Column | str) -> Column:
    """Return the distinct term bigrams. The outer array makes Spark tokenize the text only once."""

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(
            next_words, lambda word, i: concat_ws(" ", get(words, i), word)
        )

    return array_distinct(transform(array(terms(text)), to_bigrams)[0])


def score_answer_grounding(answers: DataFrame, hits: DataFrame) -> DataFrame:
    """Score each line of each ``answer`` against its question's few top-ranked ``hits``.

    A hit's support is the fraction of the line's term bigrams that also occur in its ``content``.
    Each line with at least one bigram yields a row with ``line_no``, ``n_pairs`` (the bigram
    count), the maximum ``support``, the ``source_id`` of the top-ranked hit with that support, and
    ``cited_support``, the maximum support among the hits that the line cites.
    """
    lines = answers.select(
        "qid", posexplode(split("answer", "\n")).alias("line_no", "line")
    )
    features = struct(_term_bigrams(strip_citations("line")), cited_labels("line"))
    lines = lines.select(
        "qid", "line_no", inline(array(features)).alias("pairs", "cited")
    )

    # Match bigrams by substring search to avoid building a bigram array for each chunk.
    padded_terms = concat(lit(" "), array_join(terms("content"), " "), lit(" "))
    hit_terms = hits.select(
        "qid", "rank", "id", source_label().alias("label"), padded_terms.alias("held")
    )
    matched_bigrams = expr(
        "filter(pairs, pair -> contains(held, concat(' ', pair, ' ')))"
    )
    scores = lines.filter("size(pairs) > 0").join(hit_terms, "qid", "left")
    scores = scores.withColumn("share", size(matched_bigrams) / size("pairs"))

    support = col("share")
    best_hit = F.max(when(support > 0, struct(support, -col("rank"), "id")))
    return scores.groupBy("qid", "line_no", size("pairs").alias("n_pairs")).agg(
        F.max(support).alias("support"),
        best_hit["id"].alias("source_id"),
        F.max(when(array_contains("cited", col("label")), support)).alias(
            "cited_support"
        ),
    )
