"""Hourly aggregates of chat model calls and token usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    window,
    zeroifnull,
)

from citeloom.operators.relational import get_shuffle_partitions
from citeloom.operators.replies import parse_responses
from citeloom.session import unless_set
from citeloom.sources.tables import KeyedTable
from citeloom.streaming.drain import run_foreach_batch

_USAGE_SCHEMA = (
    "hour_start timestamp, model string, n_calls bigint, n_failed bigint, n_cut bigint,"
    " prompt_tokens bigint, completion_tokens bigint"
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_usage_table(spark: SparkSession, location: str) -> KeyedTable:
    """Open or create the usage table, with one row per UTC hour and model."""
    return KeyedTable(spark, location, _USAGE_SCHEMA, key=["hour_start", "model"])


def aggregate_hourly_usage(responses: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming responses and aggregate them by UTC hour and model."""
    parsed_df = parse_responses(responses).drop("answer")
    calls_df = parsed_df.dropDuplicates(["qid", "attempt", "received_at"])
    model = coalesce("model", lit("unknown")).alias("model")
    totals_df = calls_df.groupBy(window("received_at", "1 hour"), model).agg(
        count("*").alias("n_calls"),
        count_if(col("outcome") != "ok").alias("n_failed"),
        count_if(col("finish_reason") == "length").alias("n_cut"),
        F.sum(zeroifnull("prompt_tokens")).alias("prompt_tokens"),
        F.sum(zeroifnull("completion_tokens")).alias("completion_tokens"),
    )
    return totals_df.select(
        col("window.start").alias("hour_start"), *totals_df.drop("window").columns
    )


def track_usage(
    responses: DataFrame,
    usage_table: KeyedTable,
    checkpoint: str,
    max_lateness: str | None = None,
    every: str | None = None,
) -> None:
    """Upsert hourly totals from a stream of responses into the usage table.

    By default every call's deduplication key is kept in RocksDB, so each call is counted once,
    however late it or a duplicate arrives. ``max_lateness``, such as "7 days", sets a watermark
    that bounds this state and drops later responses.
    """
    if max_lateness is not None:
        responses = responses.withWatermark("received_at", max_lateness)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(responses))
    }
    with unless_set(responses.sparkSession, _ROCKSDB_STATE_SETTINGS | shuffle_settings):
        run_foreach_batch(
            aggregate_hourly_usage(responses),
            checkpoint,
            usage_table.merge,
            every,
            output_mode="update",
        )
