"""Batch question answering: retrieve chunks, render the prompt, call the model, store the answer.

Model calls are expensive, so every job here persists its results and skips those already stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from citeloom.functions.prompts import DEFAULT_TEMPLATE, fill_template
from citeloom.functions.vectors import filter_valid_vectors
from citeloom.indexes.cell_index import CellIndex
from citeloom.models.calls import RetryPolicy
from citeloom.models.chat import MAX_REPLY_TOKENS, ChatModel
from citeloom.models.embedders import Embedder
from citeloom.operators.embedding import embed_questions
from citeloom.operators.hits import build_context, fetch_chunks, top_hits
from citeloom.operators.instalments import ROWS_PER_COMMIT, split_into_batches
from citeloom.operators.neighbours import DEFAULT_HITS
from citeloom.operators.relational import by_key
from citeloom.operators.replies import generate, get_logged_answers, request_digest
from citeloom.sources.scratch import materialize, observe_metrics, scratch_scope
from citeloom.sources.tables import KeyedTable

ProbeCount = int | Literal["auto"] | None

Retriever = Callable[[DataFrame, int], DataFrame]
"""Takes distinct questions and a hit count ``k``; returns ranked hits with their chunk columns."""

# ``request`` is the hash of the model request. ``basis`` is the hash of the settings and index
# version that the row was last validated against.
_ANSWER_SCHEMA = (
    "qid bigint, question string, n_hits int, hit_ids string, hit_places string, sources string,"
    " answer string, finish_reason string, error string, origin string, request string,"
    " basis string"
)


def open_answer_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open or create a table with one answer, or the last attempt's error, per ``qid``."""
    return KeyedTable(spark, location, _ANSWER_SCHEMA, key=["qid"])


def make_cell_retriever(
    index: CellIndex,
    chunks: DataFrame,
    n_probe: ProbeCount = None,
    embedder: Embedder | None = None,
) -> Retriever:
    """Create a retriever backed by an approximate nearest neighbour index.

    Questions are embedded with ``embedder`` if given; otherwise their ``embedding`` column is used.
    If ``n_probe`` is "auto", ``tuned_probes`` tunes it on the first sufficiently large batch.
    """

    def retrieve(questions: DataFrame, k: int) -> DataFrame:
        if embedder is not None:
            questions = materialize(embed_questions(by_key(questions, "qid"), embedder))
        vectors = filter_valid_vectors(questions, index.dimension)
        n_cells = index.tuned_probes(vectors, k) if n_probe == "auto" else n_probe
        return fetch_chunks(index.search(vectors, k, n_cells), chunks)

    return retrieve


def make_logged_retriever(logged_hits: DataFrame, chunks: DataFrame) -> Retriever:
    """Create a retriever that reuses a search service's logged hits instead of searching again."""

    def retrieve(questions: DataFrame, k: int) -> DataFrame:
        top_k_hits = top_hits(logged_hits, chunks, k).join(
            questions, "qid", "left_semi"
        )
        return fetch_chunks(top_k_hits, chunks)

    return retrieve


def _get_unanswered_questions(
    questions: DataFrame, answers: KeyedTable, config_hash: str | None = None
) -> DataFrame:
    """Return the distinct questions whose stored answer is missing, failed or stale.

    An answer is stale if the question text changed, or if ``config_hash`` is given and differs
    from the stored ``basis``. The ``stored`` column holds the existing row, or null. Only answers
    in the questions' ``qid`` range are read, so a batch of new questions avoids a full table scan.
    """
    deduplicated = questions.dropDuplicates(["qid"])
    existing = answers.read()
    if answers.state().parts:
        min_qid, max_qid = questions.agg(F.min("qid"), F.max("qid")).first()
        existing = existing.filter(col("qid").between(lit(min_qid), lit(max_qid)))
    stored_row = struct(
        "question", "answer", "finish_reason", "error", "request", "basis"
    )
    config_changed = col("stored.basis") != lit(config_hash)
    question_changed = ~col("stored.question").eqNullSafe(col("question"))
    needs_answer = isnull("stored") | isnotnull("stored.error") | question_changed
    joined = deduplicated.join(
        existing.select("qid", stored_row.alias("stored")), "qid", "left"
    )
    return joined.filter(needs_answer | config_changed)


@dataclass(frozen=True)
class Assistant:
    """Answers each question from the top ``k`` chunks returned by ``retriever``.

    Use ``TextIndex.search`` as the retriever, or create one with ``make_cell_retriever`` or
    ``make_logged_retriever``. ``edition`` is a version string that must change whenever the
    retriever could return different chunks.
    """

    retriever: Retriever
    model: ChatModel
    k: int = DEFAULT_HITS
    template: str = DEFAULT_TEMPLATE
    max_tokens: int = MAX_REPLY_TOKENS
    retries: RetryPolicy = RetryPolicy()
    answers_per_commit: int = ROWS_PER_COMMIT
    edition: str = ""

    def answer_into(self, answers: KeyedTable, questions: DataFrame) -> int:
        """Upsert answers for new, failed or stale questions and return the number processed.

        When ``edition`` or a setting changes, retrieval is rerun for stored questions. An answer is
        then reused, with ``origin`` "kept", if and only if the prompt, model and ``max_tokens`` are
        unchanged.

        A question without hits is answered from an empty context. A failed call is stored with its
        ``error`` and retried on the next run. Large inputs are committed in batches, so an
        interrupted job loses only about ``answers_per_commit`` paid calls.
        """
        prompt = fill_template(self.template)
        settings = (
            self.edition,
            self.model.name,
            self.k,
            self.template,
            self.max_tokens,
        )
        config_hash = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
        unanswered = _get_unanswered_questions(questions, answers, config_hash)
        pending, metrics = observe_metrics(
            unanswered, n_rows="count(*)", n_stored="count(stored)"
        )
        with scratch_scope():
            pending = materialize(pending)
            write = answers.merge if metrics.get["n_stored"] else answers.append
            for batch, _ in split_into_batches(
                pending, metrics.get["n_rows"], self.answers_per_commit, "qid"
            ):
                with scratch_scope():
                    write(
                        self._answers(batch, prompt).withColumn(
                            "basis", lit(config_hash)
                        )
                    )
        return metrics.get["n_rows"]

    def _answers(self, questions: DataFrame, prompt: Column) -> DataFrame:
        hits = self.retriever(questions.drop("stored"), self.k)
        contexts = build_context(questions.select("qid", "question", "stored"), hits)
        prompts = contexts.withColumn("prompt", prompt).drop("context")
        prompts = prompts.withColumn(
            "request", request_digest(self.model, self.max_tokens)
        )
        is_cached = isnull("stored.error") & col("stored.request").eqNullSafe(
            col("request")
        )
        prompts = prompts.withColumn("same", is_cached)
        replies = generate(
            prompts, self.model, self.max_tokens, self.retries, skip=col("same")
        )
        return replies.withColumns(
            {
                "answer": expr("if(same, stored.answer, content)"),
                "finish_reason": expr("if(same, stored.finish_reason, finish_reason)"),
                "origin": expr("if(same, 'kept', 'new')"),
            }
        )


def import_logged_answers(
    answers: KeyedTable, questions: DataFrame, responses: DataFrame
) -> int:
    """Upsert the answers logged by an interrupted run and return the number imported.

    Their prompts are unknown, so they remain valid as long as the question text is unchanged.
    """
    pending = _get_unanswered_questions(questions.select("qid", "question"), answers)
    logged_answers = pending.join(get_logged_answers(responses), "qid")
    return answers.merge(logged_answers.withColumn("origin", lit("logged")))
