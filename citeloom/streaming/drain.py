"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from citeloom.functions.arrow import set_default_batch_bytes
from citeloom.session import ship_package
from citeloom.sources.scratch import scratch_scope


def run_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch of data that arrived since the last run, then stop.

    If ``every`` is set to a trigger interval, such as "1 minute", run until the query is stopped.
    The last batch is replayed after a crash, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df)

    ship_package(stream.sparkSession)
    # Set this first, because a streaming query copies the session config when it starts.
    set_default_batch_bytes(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(process_batch).start().awaitTermination()
