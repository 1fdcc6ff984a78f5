"""Build the labelled context for a chat model from search hits.

One chunk may be a hit for most questions, which skews ``id``. Every join on ``id`` here therefore
has the hits on the left and a plain scan or a ``lookup_join`` on the right, which lets adaptive
query execution (AQE) split the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citeloom.functions.text import join_in_order, source_label
from citeloom.models.tokenizers import Tokenizer
from citeloom.operators.chunking import token_count
from citeloom.operators.neighbours import DEFAULT_HITS
from citeloom.operators.relational import (
    by_key,
    lookup_join,
    get_shuffle_partitions,
    spread,
    top_per_group,
)
from citeloom.sources.scratch import materialize, observe_metrics

# A selective fetch writes, reads and shuffles its chunks; a full scan only reads and shuffles.
_MAX_SELECTIVE_FETCH_RATIO = 2 / 3
# A window buffers this many rows per partition before it switches to a spillable buffer.
_MAX_UNSALTED_HITS = 4096
_MAX_LISTED_QUESTIONS = 1000


def get_scored_hits(logged_hits: DataFrame) -> DataFrame:
    """Return the distinct logged (``qid``, ``id``, ``distance``) rows with a finite distance."""
    return (
        logged_hits.filter(F.abs("distance") < float("inf"))
        .select("qid", "id", "distance")
        .distinct()
    )


def get_valid_hits(logged_hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the scored hits on chunks with non-null content, adding ``url`` and ``chunk_no``."""
    valid_chunks = chunks.filter(col("content").isNotNull()).select(
        "id", "url", "chunk_no"
    )
    return get_scored_hits(logged_hits).join(valid_chunks, "id")


def top_hits(
    logged_hits: DataFrame, chunks: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Return each question's ``k`` nearest valid hits with ``rank``, breaking ties by lowest id."""
    return top_per_group(
        get_valid_hits(logged_hits, chunks), ["qid"], ["distance", "id"], k
    )


def join_chunks(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add the chunk columns missing from the hits. Text is joined last, after hits are filtered."""
    missing_cols = [
        name for name in ("url", "chunk_no", "content") if name not in hits.columns
    ]
    return hits.join(chunks.select("id", *missing_cols), "id")


def fetch_chunks(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Like ``join_chunks``, for hits that may be far fewer than chunks; see ``selective_join``."""
    return join_chunks(materialize(hits), chunks)


def _aggregate_contexts(hits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each question's top-ranked hits into the columns that ``build_context`` adds."""
    passage = concat(lit("["), "label", lit("] "), "content").alias("passage")
    location = concat_ws("#", "url", "chunk_no").alias("place")
    hit = struct(
        "rank", col("id").cast("string").alias("id"), "label", location, passage
    )
    sorted_hits = sort_array(collect_list(hit)).alias("hits")
    labelled_hits = by_key(hits, "qid").withColumn("label", source_label())
    context_cols = {
        "context": array_join("hits.passage", "\n\n"),
        "sources": array_join("hits.label", ","),
        "hit_ids": array_join("hits.id", ","),
        "hit_places": array_join("hits.place", "\n"),
        "n_hits": size("hits"),
    }
    return (
        labelled_hits.groupBy("qid")
        .agg(sorted_hits, *extra_aggs)
        .withColumns(context_cols)
        .drop("hits")
    )


def build_context(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``context``, ``sources``, ``hit_ids`` and ``n_hits`` to each distinct question.

    Also adds ``hit_places``, with one "<url>#<chunk_no>" line per hit. ``hits`` should hold only a
    few ranked chunks per question. Questions without hits get empty strings.
    """
    defaults = {
        "context": "",
        "sources": "",
        "hit_ids": "",
        "hit_places": "",
        "n_hits": 0,
    }
    return (
        by_key(questions, "qid")
        .join(_aggregate_contexts(hits), "qid", "left")
        .fillna(defaults)
    )


def expand_hits_with_neighbours(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``passage``, each hit concatenated with its adjacent chunks, and the count ``n_chunks``.

    If a document was chunked twice, duplicate positions resolve to the chunk with the lowest id.
    """
    valid_chunks = chunks.filter(isnotnull("content"))
    position = col("chunk_no").cast("bigint")
    ids_by_position = valid_chunks.groupBy("url", position.alias("place")).agg(
        F.min("id").alias("part_id")
    )

    expanded_hits = hits.withColumn("step", explode(lit([-1, 0, 1])))
    expanded_hits = expanded_hits.withColumn("place", position + col("step"))
    part_id = when(col("step") == 0, col("id")).otherwise(col("part_id"))
    parts = lookup_join(
        expanded_hits, ids_by_position, ["url", "place"], "left"
    ).withColumn("part_id", part_id)
    return (
        parts.join(
            valid_chunks.selectExpr("id AS part_id", "content AS part"), "part_id"
        )
        .groupBy(*hits.columns)
        .agg(
            join_in_order("part", "step", "\n").alias("passage"),
            count("*").cast("int").alias("n_chunks"),
        )
    )


def _is_hot_question(hit_counts: DataFrame) -> Column:
    """Match questions with a very high ``count``, or all questions if too many qualify to list."""
    hot_questions = hit_counts.filter(col("count") > _MAX_UNSALTED_HITS).dropna()
    hot_qids = [row["qid"] for row in hot_questions.take(_MAX_LISTED_QUESTIONS + 1)]
    return (
        col("qid").isin(hot_qids)
        if len(hot_qids) <= _MAX_LISTED_QUESTIONS
        else lit(True)
    )


def _filter_within_budget(hits: DataFrame, budget: int, is_hot: Column) -> DataFrame:
    """Rank each question's hits and keep those whose cumulative ``cost`` fits the budget.

    Hot questions, those with very many hits, are salted. Each salt bucket first drops the hits
    whose better-ranked predecessors already exceed the budget, so few reach the question's window.
    """
    salt = pmod(xxhash64("id"), lit(get_shuffle_partitions(hits)))
    salted_window = Window.partitionBy("qid", salt).orderBy("distance", "id")
    question_window = Window.partitionBy("qid").orderBy("distance", "id")
    pruned_hot_hits = (
        hits.filter(is_hot)
        .withColumn("before", F.sum("cost").over(salted_window) - col("cost"))
        .filter(col("before") <= budget)
        .drop("before")
    )
    return (
        hits.filter(~is_hot)
        .union(pruned_hot_hits)
        .withColumn("total", F.sum("cost").over(question_window))
        .withColumn("rank", row_number().over(question_window))
        .filter(col("total") <= budget)
    )


def _get_chunks_and_token_costs(
    hits: DataFrame, n_hit_chunks: int, chunks: DataFrame, tokenizer: Tokenizer
) -> tuple[DataFrame, DataFrame]:
    """Return a table covering at least the hit chunks, and the token ``cost`` of each of its ids.

    If most chunks are hit, all are tokenized in place, since a semi join would shuffle every text
    to skip only a few. Otherwise the hit chunks are materialized once and the rest is not reread.
    """
    # Invalid UTF-8 in a chunk that no question needs must not fail the job.
    cost = token_count(make_valid_utf8("content"), tokenizer).alias("cost")
    partitioned_chunks = spread(chunks, "id")
    if n_hit_chunks > _MAX_SELECTIVE_FETCH_RATIO * chunks.count():
        return chunks, materialize(partitioned_chunks.select("id", cost))
    hit_chunks = partitioned_chunks.join(
        hits.select("id").distinct(), "id", "left_semi"
    )
    required_cols = join_chunks(hits, chunks).drop(*hits.columns).columns
    chunks_with_cost = materialize(hit_chunks.select("id", *required_cols, cost))
    return chunks_with_cost, chunks_with_cost.select("id", "cost")


def fit_to_budget(
    questions: DataFrame,
    hits: DataFrame,
    chunks: DataFrame,
    tokenizer: Tokenizer,
    budget: int,
) -> DataFrame:
    """Build each question's context from its top hits, up to a total of ``budget`` tokens.

    ``hits`` holds all valid hits; each chunk is tokenized once, however often it is hit. Adds
    ``context``, ``n_kept``, ``n_dropped`` and ``n_tokens``.
    """
    hits, observation = observe_metrics(hits, n_chunks="approx_count_distinct(id)")
    hits = materialize(hits)
    chunk_texts, costs = _get_chunks_and_token_costs(
        hits, observation.get["n_chunks"], chunks, tokenizer
    )
    hit_counts = materialize(hits.groupBy("qid").count())
    selected_hits = _filter_within_budget(
        hits.join(costs, "id"), budget, _is_hot_question(hit_counts)
    )
    contexts = _aggregate_contexts(
        join_chunks(selected_hits, chunk_texts), F.sum("cost").alias("n_tokens")
    )
    return (
        questions.join(hit_counts, "qid", "left")
        .join(contexts, "qid", "left")
        .fillna({"context": "", "count": 0, "n_hits": 0, "n_tokens": 0})
        .select(
            *questions.columns,
            "context",
            col("n_hits").alias("n_kept"),
            (col("count") - col("n_hits")).cast("int").alias("n_dropped"),
            col("n_tokens").cast("int"),
        )
    )
