"""Regression tests for the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from citeloom.models.tokenizers import WordTokenizer
from citeloom.operators import keywords
from citeloom.operators.changes import diff_documents
from citeloom.operators.hits import fit_to_budget, top_hits, get_valid_hits
from citeloom.operators.relational import selective_join, lookup_join, spread
from citeloom.plans.answering import make_logged_retriever
from citeloom.queries import (
    answers,
    changes,
    chunks,
    documents,
    indexing,
    quality,
    search,
)
from citeloom.sources.scratch import materialize

UNSCALABLE_OPERATORS = "Cartesian|NestedLoop|SinglePartition|RoundRobin|BatchEvalPython"


@pytest.fixture
def plan_of(capsys):
    """Return a function that gets a DataFrame's physical plan (the final AQE plan if collected)."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def stored_plans(monkeypatch, plan_of):
    """Capture the final AQE plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        writer._df.toArrow()
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def cluster_like(spark):
    """Return a session with low broadcast and skew thresholds, so small data is planned as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


@pytest.fixture
def planned_writes(monkeypatch, plan_of):
    """Capture the initial plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        documents.extract_document_text,
        chunks.chunk_text_subword,
        indexing.sync_index,
        search.knn_exact,
        search.knn_within_distance,
        search.hybrid_search,
        search.search_corpus,
        answers.widen_hits,
        answers.render_prompt,
        answers.generate,
        answers.parse_output,
        answers.check_grounding,
        answers.rag_answer,
        answers.rag_answer_indexed,
        changes.change_feed,
        quality.stale_hits,
        quality.graded_retrieval_quality,
    ],
)
def test_plans_avoid_unscalable_operators(
    spark, odd_data, plan_of, planned_writes, query
):
    plans = plan_of(query(spark, odd_data)) + "".join(planned_writes)
    assert not re.search(UNSCALABLE_OPERATORS, plans)


def test_change_detection_does_not_read_stored_file_content(
    spark, odd_data, planned_writes
):
    changes.rechunk_changed_files(spark, odd_data)
    assert not re.search(
        r"ReadSchema: \S*content:binary\S*deleted", "".join(planned_writes)
    )
    assert "ReadSchema: struct<path:string,content_md5:string,deleted" in "".join(
        planned_writes
    )


def test_keyword_search_scans_content_once(
    spark, odd_data, plan_of, planned_writes, monkeypatch
):
    hits_df = search.keyword_search(spark, odd_data)
    assert (plan_of(hits_df) + "".join(planned_writes)).count("content:string") == 1
    monkeypatch.setattr(keywords, "MAX_LISTED_TERMS", 0)
    assert sorted(search.keyword_search(spark, odd_data).collect()) == sorted(
        hits_df.collect()
    )


@pytest.mark.parametrize(
    ("query", "n_steps"),
    [
        (documents.extract_sections, 1),
        (chunks.project_chunks, 2),
        (indexing.embed_text, 1),
    ],
)
def test_expensive_python_udfs_are_evaluated_once(
    spark, odd_data, plan_of, query, n_steps
):
    assert plan_of(query(spark, odd_data)).count("ArrowEvalPython") == n_steps


@pytest.mark.parametrize(
    "query", [search.knn_exact, answers.top_hit, changes.net_chunk_changes]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_data, plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query(spark, odd_data)))


def test_filters_and_projections_are_pushed_down_to_scan(spark, odd_data, plan_of):
    preview_plan = plan_of(chunks.preview(spark, odd_data))
    assert (
        "StringEndsWith(url,.pdf)" in preview_plan
        and "TakeOrderedAndProject" in preview_plan
    )
    assert "struct<id:bigint,content:string>" in plan_of(
        chunks.count_tokens(spark, odd_data)
    )
    assert "embedding" not in plan_of(answers.render_prompt(spark, odd_data))


def test_spread_repartitions_only_scans_with_few_splits(spark, plan_of):
    multi_file_df = materialize(spark.range(100, numPartitions=4))
    assert "Exchange" not in plan_of(spread(multi_file_df, "id"))
    assert "Exchange" not in plan_of(spread(spark.range(100, numPartitions=40), "id"))
    repartitioned_df = spread(spark.range(100, numPartitions=1), "id", n_tasks=6)
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == 6


def make_skewed_hits(session):
    df = session.range(60_000, numPartitions=8)
    return df.selectExpr("id AS qid", "if(id % 3 = 0, 0, id) AS id", "0.5D AS distance")


def make_chunks_df(session):
    df = session.range(60_000, numPartitions=8)
    return df.selectExpr(
        "id", "string(id) AS url", "int(id) AS chunk_no", "'text' AS content"
    )


def test_top_hits_uses_skew_join_for_hot_chunk(cluster_like, plan_of):
    chunks_df = make_chunks_df(cluster_like)
    hit_count_df = top_hits(make_skewed_hits(cluster_like), chunks_df).agg(count("url"))
    assert hit_count_df.collect()[0][0] == 60_000
    assert "skew=true" in plan_of(hit_count_df)


def test_lookup_join_handles_skew_between_aggregations_on_join_key(
    cluster_like, plan_of
):
    hits_df = make_skewed_hits(cluster_like)
    joined_df = lookup_join(hits_df, hits_df.groupBy("id").count(), "id")
    result_df = joined_df.groupBy("id").agg(F.max("count"), F.max("qid").alias("last"))
    result_df = result_df.filter("last = 59997")
    assert list(map(tuple, result_df.collect())) == [(0, 20_000, 59_997)]
    assert "skew=true" in plan_of(result_df)


def test_logged_hits_are_limited_to_top_k_before_joining_questions(
    cluster_like, stored_plans
):
    hits_df = make_skewed_hits(cluster_like).toDF("id", "qid", "distance")
    make_logged_retriever(hits_df, make_chunks_df(cluster_like))(
        cluster_like.range(60_000).toDF("qid"), 4
    )
    assert re.search("LeftSemi.*WindowGroupLimit.*Partial", stored_plans[-1], re.DOTALL)


def build_budgeted_contexts(logged_hits_df, chunks_df):
    questions_df = logged_hits_df.select("qid").distinct()
    return fit_to_budget(
        questions_df,
        get_valid_hits(logged_hits_df, chunks_df),
        chunks_df,
        WordTokenizer(),
        3,
    )


def test_token_counting_avoids_shuffle_when_most_chunks_are_hit(
    cluster_like, planned_writes
):
    chunks_df = materialize(make_chunks_df(cluster_like))
    build_budgeted_contexts(
        chunks_df.selectExpr("id DIV 9 AS qid", "id", "0.5D AS distance"), chunks_df
    )
    (token_count_plan,) = (plan for plan in planned_writes if "count_tokens" in plan)
    assert "Exchange" not in token_count_plan


def test_unmatched_chunks_are_not_tokenized_or_rescanned_when_few_are_hit(
    cluster_like, planned_writes
):
    chunks_df = materialize(make_chunks_df(cluster_like))
    contexts_df = build_budgeted_contexts(
        make_skewed_hits(cluster_like).filter("qid < 900"), chunks_df
    )
    (token_count_plan,) = (plan for plan in planned_writes if "count_tokens" in plan)
    assert re.search("count_tokens.*LeftSemi", token_count_plan, re.DOTALL)
    assert not set(contexts_df.inputFiles()) & set(chunks_df.inputFiles())


def test_questions_with_few_hits_are_ranked_in_one_window(cluster_like, plan_of):
    contexts_df = build_budgeted_contexts(
        make_skewed_hits(cluster_like), make_chunks_df(cluster_like)
    )
    assert plan_of(contexts_df).count("Window [") == 1


@pytest.mark.parametrize("max_listed", [0, 1])
def test_skewed_question_hits_are_pruned_before_ranking(
    cluster_like, plan_of, monkeypatch, max_listed
):
    monkeypatch.setattr("citeloom.operators.hits._MAX_LISTED_QUESTIONS", max_listed)
    chunks_df = make_chunks_df(cluster_like)
    qid_expr = "CASE WHEN id < 5 THEN 1L WHEN id < 30000 THEN 2L END AS qid"
    contexts_df = build_budgeted_contexts(
        chunks_df.selectExpr(qid_expr, "id", "double(-id) AS distance"), chunks_df
    )
    assert plan_of(contexts_df).count("Window [") == 2
    assert {row["qid"]: tuple(row)[1:] for row in contexts_df.collect()} == {
        None: ("", 0, 0, 0),
        1: ("[4-4] text\n\n[3-3] text\n\n[2-2] text", 3, 2, 3),
        2: (
            "[29999-29999] text\n\n[29998-29998] text\n\n[29997-29997] text",
            3,
            29_992,
            3,
        ),
    }


def test_diff_documents_uses_skew_join_for_large_staged_document(
    cluster_like, stored_plans
):
    chunks_df = make_chunks_df(cluster_like).withColumn(
        "url", expr("if(id % 3 = 0, 'long', url)")
    )
    diff_documents(chunks_df, chunks_df)
    assert "skew=true" in stored_plans[-1]


def test_selective_join_on_few_keys_does_not_shuffle_table(cluster_like, plan_of):
    table_df = materialize(cluster_like.range(60_000).withColumn("text", F.hex("id")))
    joined_df = selective_join(
        table_df.filter("xxhash64(id) % 10000 = 0").select("id"), table_df, "id"
    )
    assert "hashpartitioning" not in plan_of(joined_df)
