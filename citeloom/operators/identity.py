"""Generate unique surrogate keys, like an identity column.

Each task assigns ids from its own range, so no shuffle is needed but ids have gaps. The numbered
rows are materialized before use, so ids stay stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from citeloom.sources.scratch import materialize, observe_metrics

_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1
_BUCKET_BITS = 48

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_TASK = "shiftright(_serial, 33)"
_PLACE = f"(_serial & {2**33 - 1})"


def _find_free_id_range(used_ids: DataFrame, n_required: int) -> int:
    """Return the first of ``n_required`` consecutive free ids, using min/max of 65,536 buckets."""
    buckets = used_ids.dropna(subset="id").groupBy(shiftright("id", _BUCKET_BITS))
    used_ranges = sorted(
        (low, high) for _, low, high in buckets.agg(F.min("id"), F.max("id")).collect()
    )
    gap_starts = [_LOWEST_ID, *(high + 1 for _, high in used_ranges)]
    gap_size, start = max(
        (low - start, start) for start, (low, _) in zip(gap_starts, used_ranges)
    )
    if gap_size < n_required:
        raise OverflowError(f"no {n_required} consecutive ids are free")
    return start


def fill_missing_ids(
    df: DataFrame, existing_df: DataFrame, max_existing_id: int | None
) -> DataFrame:
    """Like ``assign_ids``, for callers that already know the maximum id of ``existing_df``.

    New ids start after the maximum id. ``existing_df`` is scanned only if that would overflow.
    """
    if "id" not in df.columns:
        df = df.withColumn("id", lit(None).cast("bigint"))
    numbered_df, observation = observe_metrics(
        df.withColumn("_serial", monotonically_increasing_id()),
        last_task=f"max({_TASK})",
        last_place=f"max({_PLACE})",
        highest_supplied="max(id)",
    )
    numbered_df = materialize(numbered_df)
    metrics = {name: value or 0 for name, value in observation.get.items()}

    ids_per_task = metrics["last_place"] + 1
    n_required = (metrics["last_task"] + 1) * ids_per_task
    start_id = max(max_existing_id or 0, metrics["highest_supplied"], 0) + 1
    if start_id + n_required > _HIGHEST_ID:
        start_id = _find_free_id_range(
            numbered_df.select("id").union(existing_df.select("id")), n_required
        )
    generated_id = expr(f"{_TASK} * {ids_per_task} + {_PLACE}") + start_id
    return numbered_df.withColumn("id", coalesce("id", generated_id)).drop("_serial")


def assign_ids(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Fill a null or missing ``id`` with values not used in ``df`` or ``existing_df``."""
    return fill_missing_ids(df, existing_df, existing_df.agg(F.max("id")).first()[0])
