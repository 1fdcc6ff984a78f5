"""Split expensive work into batches, so an interrupted job loses only the batch in progress."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from citeloom.sources.scratch import materialize

# Roughly the number of rows a large cluster embeds or answers in a few minutes.
ROWS_PER_COMMIT = 10_000_000


def split_into_batches(
    df: DataFrame, n_rows: int, batch_size: int, *key_cols: str
) -> Iterator[tuple[DataFrame, bool]]:
    """Hash-partition up to ``n_rows`` rows by key into batches of about ``batch_size``.

    Yields at least one ``(batch, is_last)`` pair. Multiple batches are materialized as separate
    partitions, so each one reads only its own rows.
    """
    n_batches = -(-n_rows // batch_size)
    if n_batches <= 1:
        yield df, True
        return
    batched_df = df.withColumn("instalment", pmod(xxhash64(*key_cols), lit(n_batches)))
    materialized_df = materialize(
        batched_df.hint("rebalance", "instalment"), partition_by="instalment"
    )
    for batch_no in range(n_batches):
        yield materialized_df.filter(f"instalment = {batch_no}").drop(
            "instalment"
        ), batch_no == n_batches - 1
