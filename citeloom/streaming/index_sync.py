"""Sync the vector index from the chunk table's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citeloom.indexes.text_index import TextIndex
from citeloom.streaming.drain import run_foreach_batch


def apply_change_feed(
    index: TextIndex, feed: DataFrame, checkpoint: str, every: str | None = None
) -> None:
    """Apply each micro-batch of a streaming change feed to the index.

    The index tracks the change that last upserted or deleted each id, so the stream needs no state
    or watermark and tolerates arbitrarily late changes.
    """
    run_foreach_batch(feed, checkpoint, index.sync, every)
