"""Evaluate retrieval against human relevance judgements of (question, chunk) pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, log2, zeroifnull

from citeloom.operators.neighbours import DEFAULT_HITS
from citeloom.operators.ordering import running_totals
from citeloom.operators.relational import top_per_group

# Rounding precision for nDCG. Floating-point sums depend on order, so DCG could exceed ideal DCG.
_DECIMALS = 12


def aggregate_judgements(labels: DataFrame) -> DataFrame:
    """Return the maximum ``grade`` and a ``relevant`` flag for each graded pair."""
    graded = labels.filter(col("grade").isNotNull())
    max_grades = graded.groupBy("qid", "id").agg(F.max("grade").alias("grade"))
    return max_grades.withColumn("relevant", col("grade") >= 1)


def _dcg() -> Column:
    return F.sum(col("grade") / log2(col("rank") + 1))


def compute_ranking_metrics(
    hits: DataFrame, labels: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Compute recall, reciprocal rank and nDCG at ``k`` for each question with a relevant chunk."""
    relevant = aggregate_judgements(labels).filter("relevant")
    relevant_counts = relevant.groupBy("qid").agg(
        count("*").cast("int").alias("n_relevant")
    )
    ideal_ranking = top_per_group(relevant, ["qid"], [desc("grade")], k)
    ideal_dcg = ideal_ranking.groupBy("qid").agg(_dcg().alias("ideal_gain"))
    hit_stats = (
        hits.join(relevant, ["qid", "id"])
        .groupBy("qid")
        .agg(
            count("*").alias("n_found"),
            F.min("rank").alias("first_rank"),
            _dcg().alias("gain"),
        )
    )
    return (
        relevant_counts.join(ideal_dcg, "qid")
        .join(hit_stats, "qid", "left")
        .select(
            "qid",
            "n_relevant",
            zeroifnull(col("n_found") / col("n_relevant")).alias("recall"),
            zeroifnull(1 / col("first_rank")).alias("reciprocal_rank"),
            F.round(zeroifnull(col("gain") / col("ideal_gain")), _DECIMALS).alias(
                "ndcg"
            ),
        )
    )


def compute_precision_recall_curve(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 over the judged hits at each distance ``threshold``."""
    threshold_counts = (
        hits.join(aggregate_judgements(labels), ["qid", "id"])
        .groupBy(col("distance").alias("threshold"))
        .agg(count("*").alias("pairs"), count_if("relevant").alias("relevant"))
    )
    curve, totals = running_totals(
        threshold_counts, ["threshold"], kept="pairs", relevant_kept="relevant"
    )
    n_pairs = totals["kept"]
    n_relevant = totals["relevant_kept"]
    predicted_positives = col("kept")
    true_positives = col("relevant_kept")
    return curve.filter(lit(n_relevant > 0)).select(
        "threshold",
        (true_positives / predicted_positives).alias("precision"),
        (true_positives / n_relevant).alias("recall"),
        (2 * true_positives / (predicted_positives + n_relevant)).alias("f1"),
        lit(n_pairs).cast("bigint").alias("n_pairs"),
    )


def find_best_threshold(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the precision-recall curve row with the highest F1; empty if no hit is relevant."""
    return (
        compute_precision_recall_curve(hits, labels)
        .orderBy(desc("f1"), "threshold")
        .limit(1)
    )
