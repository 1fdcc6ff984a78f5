"""Streaming question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citeloom.plans.answering import Assistant
from citeloom.sources.tables import KeyedTable
from citeloom.streaming.drain import run_foreach_batch


def answer_question_stream(
    assistant: Assistant,
    questions: DataFrame,
    answers: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Answer each micro-batch of a question stream.

    Questions are deduplicated against the answer table, so a redelivered question triggers no
    search or model call, however late it arrives.
    """
    run_foreach_batch(
        questions,
        checkpoint,
        lambda batch_df: assistant.answer_into(answers, batch_df),
        every,
    )
