"""Track the response latency of each question.

A stream-stream join would need a watermark, which drops late rows and delays output for the newest
questions. Instead, event times from both streams are stored in a table. Each micro-batch reads
only the time range it can affect, using Parquet statistics to avoid a full scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citeloom.operators.relational import lookup_join
from citeloom.operators.replies import get_successful_responses
from citeloom.sources.scratch import observe_metrics
from citeloom.sources.tables import KeyedTable
from citeloom.streaming.drain import run_foreach_batch

DEFAULT_REPLY_TIMEOUT = timedelta(minutes=10)

_LATENCY_SCHEMA = (
    "qid bigint, asked_at timestamp, answered_at timestamp, latency_ms bigint"
)
_EVENT_SCHEMA = "qid bigint, micros bigint, is_reply boolean"


def open_latency_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open or create the latency table, with one row per question."""
    return KeyedTable(spark, location, _LATENCY_SCHEMA, key=["qid"])


def track_latency(
    questions: DataFrame,
    responses: DataFrame,
    latencies: KeyedTable,
    checkpoint: str,
    reply_timeout: timedelta = DEFAULT_REPLY_TIMEOUT,
    every: str | None = None,
) -> None:
    """Match questions to responses, regardless of arrival order, and upsert their latencies.

    A question is written immediately and updated whenever a successful reply arrives. Only replies
    within ``reply_timeout`` count. The event table is stored under ``checkpoint``.
    """
    key = ["qid", "micros", "is_reply"]
    events = KeyedTable(latencies.spark, f"{checkpoint}/events", _EVENT_SCHEMA, key)
    timeout_micros = reply_timeout // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame) -> None:
        previous_version = events.state().version
        batch_df, observation = observe_metrics(
            batch_df, earliest="min(micros)", latest="max(micros)"
        )
        if not events.append(batch_df):
            return
        min_micros = observation.get["earliest"]
        max_micros = observation.get["latest"]
        in_range_df = events.read().filter(
            col("micros").between(
                min_micros - timeout_micros, max_micros + timeout_micros
            )
        )
        changed_qids_df = events.log(after=previous_version).select("qid").distinct()
        asked_df = in_range_df.filter(
            f"NOT is_reply AND micros <= {max_micros}"
        ).select("qid", "micros")
        affected_df = asked_df.distinct().join(changed_qids_df, "qid", "left_semi")
        latencies.merge(
            _compute_latencies(
                affected_df, in_range_df.filter("is_reply"), timeout_micros
            )
        )

    question_events_df = questions.selectExpr(
        "qid", "unix_micros(asked_at) AS micros", "false AS is_reply"
    )
    reply_events_df = get_successful_responses(responses).selectExpr(
        "qid", "unix_micros(received_at)", "true"
    )
    run_foreach_batch(
        question_events_df.union(reply_events_df),
        f"{checkpoint}/progress",
        process_batch,
        every,
    )


def _compute_latencies(
    questions: DataFrame, replies: DataFrame, timeout_micros: int
) -> DataFrame:
    """Compute each question's latency to its first reply within the timeout, or null if none."""
    asked_df = questions.withColumnRenamed("micros", "asked")
    matched_df = lookup_join(replies, asked_df, "qid").filter(
        f"micros BETWEEN asked AND asked + {timeout_micros}"
    )
    return (
        matched_df.unionByName(asked_df, allowMissingColumns=True)
        .groupBy("qid", "asked")
        .agg(F.min("micros").alias("answered"))
        .selectExpr(
            "qid",
            "timestamp_micros(asked) AS asked_at",
            "timestamp_micros(answered) AS answered_at",
            "(answered - asked) DIV 1000 AS latency_ms",
        )
    )
