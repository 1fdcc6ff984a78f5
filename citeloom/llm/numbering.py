"""Distributed prefix sums for numbering rows, without a single-partition window over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from citeloom.operators.relational import get_shuffle_partitions

_RANGES_PER_TASK = 16


def add_prefix_sums(
    df: DataFrame,
    order_col: str,
    measures: Mapping[str, Column],
    ties: Sequence[Column | str] = (),
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each measure, within each non-null ``group``.

    The first is the exclusive prefix sum ordered by ``order_col``; the second is the group total.
    ``order_col`` should be uniformly distributed in [0, 1). That interval is split into a few
    ranges per task so that a skewed group is spread across all tasks, and each range is offset by
    the sums of the preceding ranges. The result does not depend on the number of ranges. The input
    is scanned twice and shuffled once.
    """
    n_ranges = _RANGES_PER_TASK * get_shuffle_partitions(df)
    bucketed = df.withColumn("_range", floor(col(order_col) * n_ranges))
    keys = [*group, "_range"]

    range_sums = bucketed.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    group_window = Window.partitionBy(*group).orderBy("_range")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_sums.select(
        *keys,
        *(
            (F.sum(name).over(group_window) - col(name)).alias(f"{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )

    range_window = Window.partitionBy(*keys).orderBy(order_col, *ties)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(value).over(running_window)
        - value
        for name, value in measures.items()
    }
    return bucketed.join(offsets, keys).withColumns(prefix_sums).drop("_range")
