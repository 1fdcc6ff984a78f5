"""Running totals, running maxima and ranks over data too large for a single task.

A plain window would move a whole table or group into one partition. Here the rows are
range-partitioned into roughly equal sizes. Each partition is processed independently and then
offset by an aggregate of the preceding partitions, which needs only one small row per partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from citeloom.operators.relational import lookup_by_index
from citeloom.sources.scratch import materialize


class RunningTotals(NamedTuple):
    """Rows with running total columns, and the grand total of each column."""

    rows: DataFrame
    totals: dict[str, int]


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def running_totals(
    df: DataFrame, order_by: Sequence[str], **sum_cols: str
) -> RunningTotals:
    """Add cumulative sums of integer columns over the whole table. ``order_by`` must be unique."""
    partitioned_df = _partition_by_range(df, order_by)
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols.values())
    )
    sums_by_partition = {row["_range"]: row.asDict() for row in sums_df.collect()}
    ordered_sums = [
        sums_by_partition.get(partition_id, {})
        for partition_id in range(max(sums_by_partition, default=0) + 1)
    ]

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_cols, totals = {}, {}
    for output_col, input_col in sum_cols.items():
        offsets = list(
            accumulate((sums.get(input_col, 0) for sums in ordered_sums), initial=0)
        )
        cumulative_cols[output_col] = lookup_by_index(offsets, "_range") + F.sum(
            input_col
        ).over(running_window)
        totals[output_col] = offsets[-1]
    return RunningTotals(
        partitioned_df.withColumns(cumulative_cols).drop("_range"), totals
    )


def running_max(df: DataFrame, order_by: Sequence[str], value_col: str) -> DataFrame:
    """Replace ``value_col`` with its running maximum, ignoring nulls. Tied rows share a result."""
    partitioned_df = _partition_by_range(df, order_by)
    maxima_df = partitioned_df.groupBy("_range").agg(F.max(value_col).alias("_before"))
    prefix_maxima, current_max = [], None
    for partition_id, partition_max in sorted(maxima_df.collect()):
        prefix_maxima.append({"_range": partition_id, "_before": current_max})
        if current_max is None or (
            partition_max is not None and partition_max > current_max
        ):
            current_max = partition_max
    prefix_max_table = pa.Table.from_pylist(
        prefix_maxima, to_arrow_schema(maxima_df.schema.toNullable())
    )
    prefix_max_df = df.sparkSession.createDataFrame(prefix_max_table)
    local_max = F.max(value_col).over(Window.partitionBy("_range").orderBy(*order_by))
    joined_df = partitioned_df.join(broadcast(prefix_max_df), "_range")
    return joined_df.withColumn(value_col, greatest("_before", local_max)).select(
        *df.columns
    )


def rank_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group of the integer ``group_col``, for any group size.

    Only the last group of a range partition can continue into the next partition.
    """
    partitioned_df = _partition_by_range(df, [group_col, *order_by])
    counts_df = partitioned_df.groupBy("_range", group_col).count()
    last_groups = dict(
        counts_df.groupBy("_range").agg(F.max(struct(group_col, "count"))).collect()
    )
    carryover_group = 0
    group_counts = Counter()
    carryover_groups = []
    offsets = []
    for partition_id in range(max(last_groups, default=0) + 1):
        carryover_groups.append(carryover_group)
        offsets.append(group_counts[carryover_group])
        carryover_group, count = last_groups.get(partition_id, (carryover_group, 0))
        group_counts[carryover_group] += count

    rank_offset = when(
        col(group_col) == lookup_by_index(carryover_groups, "_range"),
        lookup_by_index(offsets, "_range"),
    )
    local_rank = row_number().over(
        Window.partitionBy("_range", group_col).orderBy(*order_by)
    )
    return partitioned_df.select(
        *df.columns, (local_rank + rank_offset.otherwise(0)).cast("int").alias("rank")
    )
