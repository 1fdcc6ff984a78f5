"""Queries that build contexts, prompts and answers from search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from citeloom.evaluation.grounding import score_answer_grounding
from citeloom.functions.prompts import fill_template
from citeloom.functions.text import source_label
from citeloom.models.chat import EchoModel
from citeloom.models.configured import get_chat_model
from citeloom.models.tokenizers import SubwordTokenizer
from citeloom.operators import hits, replies
from citeloom.plans.answering import (
    Assistant,
    import_logged_answers,
    open_answer_table,
    make_logged_retriever,
)
from citeloom.plans.inference import generate_cached
from citeloom.queries.inputs import Dataset

CONTEXT_BUDGET = 2000


def _answer_and_read(
    data: Dataset, assistant: Assistant, questions: DataFrame
) -> DataFrame:
    answers = open_answer_table(data.spark, data.scratch("answers"))
    assistant.answer_into(answers, questions)
    return answers.read()


def top_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked logged hit for each question."""
    data = Dataset(spark, data_dir)
    chunks = data.table("doc_chunks")
    top_hits = hits.join_chunks(
        hits.top_hits(data.table("search_hits"), chunks, k=1), chunks
    )
    return top_hits.select("qid", "id", "url", "content", "distance")


def source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a citation label for each of a question's top four logged hits."""
    top_hits = Dataset(spark, data_dir).top_hits()
    return top_hits.select("qid", "rank", "id", source_label().alias("label"))


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each logged question's context from the labelled text of its top hits."""
    data = Dataset(spark, data_dir)
    top_hits = hits.join_chunks(data.top_hits(), data.table("doc_chunks"))
    return hits.build_context(data.questions(), top_hits).select(
        "qid", "question", "context", "n_hits"
    )


def widen_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each top hit with the chunks immediately before and after it."""
    data = Dataset(spark, data_dir)
    expanded = hits.expand_hits_with_neighbours(
        data.top_hits(), data.table("doc_chunks")
    )
    return expanded.select("qid", "rank", "id", "passage", "n_chunks")


def fit_context_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each logged question's context from the top hits that fit in 2,000 subword tokens."""
    data = Dataset(spark, data_dir)
    chunks = data.table("doc_chunks")
    valid_hits = hits.get_valid_hits(data.table("search_hits"), chunks)
    qids = data.table("questions").select("qid").distinct()
    return hits.fit_to_budget(
        qids, valid_hits, chunks, SubwordTokenizer(), CONTEXT_BUDGET
    )


def render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the prompt for each logged question."""
    return build_context(spark, data_dir).select("qid", fill_template().alias("prompt"))


def generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and cache the stub model's reply to each logged question, without retrieval."""
    data = Dataset(spark, data_dir)
    prompts = data.table("questions").withColumnRenamed("question", "prompt")
    return generate_cached(prompts, data.scratch("replies"), EchoModel())


def parse_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged model response into an answer or a failure reason."""
    parsed = replies.parse_responses(Dataset(spark, data_dir).responses())
    outcomes = parsed.select(
        "qid", "attempt", "outcome", "answer", "finish_reason", "error_code"
    )
    return outcomes.distinct()


def check_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each logged answer has citations and cites only sources retrieved for it."""
    data = Dataset(spark, data_dir)
    logged_answers = replies.get_logged_answers(data.responses())
    return replies.check_citations(logged_answers, data.top_hits())


def check_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each logged answer's lines are grounded in its top hits and its cited hits."""
    data = Dataset(spark, data_dir)
    top_hits = hits.join_chunks(data.top_hits(), data.table("doc_chunks"))
    return score_answer_grounding(
        replies.get_logged_answers(data.responses()), top_hits
    )


def rag_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store a stub model answer per test question, using a persisted text index."""
    data = Dataset(spark, data_dir)
    assistant = Assistant(data.build_text_index().search, EchoModel())
    answers = _answer_and_read(
        data, assistant, data.table("test_questions").drop("embedding")
    )
    return answers.select("qid", "question", "answer", "sources")


def rag_answer_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store a stub model answer per logged question, using a persisted cell index."""
    data = Dataset(spark, data_dir)
    assistant = Assistant(data.build_cell_retriever(), EchoModel())
    answers = _answer_and_read(data, assistant, data.table("questions"))
    return answers.select("qid", "question", "n_hits", "hit_ids", "sources", "answer")


def resume_failed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one answer per logged question, reusing logged answers and generating the rest."""
    data = Dataset(spark, data_dir)
    answers = open_answer_table(spark, data.scratch("answers"))
    import_logged_answers(answers, data.questions(), data.responses())
    retriever = make_logged_retriever(
        data.table("search_hits"), data.table("doc_chunks")
    )
    Assistant(retriever, EchoModel()).answer_into(answers, data.questions())
    return answers.read().select("qid", "answer", "origin")


def answer_with_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cited answer or an error for each logged question, using the session's chat model.

    See ``citeloom.models.configured`` for how to configure the model.
    """
    data = Dataset(spark, data_dir)
    retriever = make_logged_retriever(
        data.table("search_hits"), data.table("doc_chunks")
    )
    assistant = Assistant(retriever, get_chat_model(spark, SubwordTokenizer()))
    answers = _answer_and_read(data, assistant, data.questions())
    failed = isnotnull("error").alias("failed")
    return answers.select(
        "qid", "question", "answer", "sources", "finish_reason", failed, "error"
    )
