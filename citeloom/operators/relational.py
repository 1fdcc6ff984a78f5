"""DataFrame helpers that keep joins and rankings parallel under key skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, split

from citeloom.sources.scratch import materialize

_MIN_SCAN_SPLITS = 8


def spread(df: DataFrame, *key_cols: str, n_tasks: int | None = None) -> DataFrame:
    """Repartition a scan into ``n_tasks`` (default: all cores) before expensive per-row work.

    A scan with that many files, or far more splits, is already parallel and is not shuffled. A
    smaller one may be a single row group, which only one split reads. The key should be unique.
    """
    n_tasks = n_tasks or df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if (
        n_splits >= _MIN_SCAN_SPLITS * n_tasks
        or min(n_splits, len(df.inputFiles())) >= n_tasks
    ):
        return df
    return df.repartition(n_tasks, *key_cols)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, falling back to its default parallelism."""
    spark = df.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by a non-skewed key into a fixed number of partitions that are never coalesced.

    Adaptive query execution (AQE) sizes partitions by bytes, which gives too few tasks when each
    row needs a model call or a matrix product. A join or aggregate on the key reuses this shuffle.
    """
    return df.repartition(get_shuffle_partitions(df), *key_cols)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for several passes and unpersist on exit. Lost blocks are recomputed."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame whose join key may be skewed to a lookup table with few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no later step
    relies on the join's output partitioning. A lookup aggregated by the key breaks the first
    condition, and grouping the result by the key breaks the second. Wrapping the key in
    ``greatest`` preserves its value but hides its partitioning from the planner.
    """
    wrapped_keys = {
        name: greatest(name, name) for name in ([on] if isinstance(on, str) else on)
    }
    return df.join(lookup_df.withColumns(wrapped_keys), on, how).withColumns(
        wrapped_keys
    )


def selective_join(
    df: DataFrame, large_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Join a narrow, often small DataFrame, such as hits, to a large stored table.

    Spark starts shuffling a table before it knows the size of the other side of the join. ``df`` is
    therefore materialized first: if it is small enough to broadcast, the table is only scanned.
    """
    return materialize(df).join(large_df, on)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits every group to ``k`` rows per task before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with the same pre-shuffle limit as ``top_per_group``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def lookup_by_index(values: Sequence[int], index: Column | str) -> Column:
    """Look up ``index`` in a short list of integers without a join; null if out of bounds.

    The list enters the plan as one string literal, which is constant-folded into an array.
    """
    values_array = split(lit(" ".join(map(str, values))), " ")
    return get(values_array.try_cast("array<bigint>"), index)


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return up to ``n`` rows of a DataFrame; pass ``order_by`` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def filter_url_like(df: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose ``url`` matches a case-sensitive SQL LIKE pattern."""
    return df.filter(col("url").like(pattern))
