"""Split a corpus into shuffled shards that each have the same source distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from citeloom.llm.numbering import add_prefix_sums
from citeloom.llm.selection import lot
from citeloom.sources.scratch import materialize


def interleave(
    df: DataFrame,
    n_shards: int,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it by stratified interleaving.

    Rows are ranked within each source by a seeded hash of ``key``. Dividing the rank by the
    source's row count spreads them evenly over [0, 1). Sorting by that fraction interleaves the
    sources, and the sorted rows are split into shards whose row counts differ by at most one. Any
    contiguous range, such as a shard or its first slots, preserves the source proportions.

    Each source's fractions are shifted by a seeded offset; otherwise all small sources would
    cluster in the middle shards. No UDFs are used, and a source need not fit in a single task.

    A null source is treated as a separate source. All rows are kept, including those with null or
    duplicate keys. Rows with the same source and key are ordered nondeterministically, so add a
    text digest to ``key`` if ids may repeat. Existing ``shard`` and ``slot`` columns are
    overwritten, and all others are passed through. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    one, source_col = lit(1), col(source)
    hashed_df = df.select(
        struct("*").alias("row"),
        struct(*key).alias("key"),
        xxhash64(source_col, source_col.isNull()).alias("stratum"),
        lot(lit(seed), *key).alias("lot"),
    )
    ranked_df = add_prefix_sums(
        hashed_df, "lot", {"peers": one}, ties=["key"], group=["stratum"]
    )
    fraction = (col("peers_before") + lot(lit(seed), "stratum")) / col("peers_total")
    fractions_df = materialize(
        ranked_df.select("row", "stratum", fraction.alias("fraction"))
    )

    numbered_df = add_prefix_sums(
        fractions_df, "fraction", {"rows": one}, ties=["stratum"]
    )
    shard_expr = f"(rows_before * {n_shards:d} DIV rows_total)"
    shard_start_expr = (
        f"({shard_expr} * rows_total + {n_shards - 1:d}) DIV {n_shards:d}"
    )
    row = col("row").withField("shard", expr(shard_expr).cast("int"))
    row = row.withField("slot", expr(f"rows_before - {shard_start_expr}"))
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write the output of ``interleave`` as one Parquet file per shard, sorted by slot.

    Each shard is written by a single task, so the shard count determines the number of files.
    """
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(location)
