"""Aggregation of a DataFrame into a fixed-size matrix, the core step of every training job."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citeloom.functions.arrow import map_batches

MAX_COLLECTED_BYTES = 64 << 20

_BYTES_PER_TASK = 1 << 30
_MAX_BATCH_BYTES = 64 << 20
_MAX_TASKS = 1 << 20
_SEGMENT_VALUES = 1 << 15
_SEGMENT_SCHEMA = "start bigint, numbers binary"


def _numbers(segment: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(segment.as_buffer())


def _sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, segment in zip(batch["start"].to_pylist(), batch["numbers"]):
            totals[start] = totals.get(start, 0) + _numbers(segment)
    for start, total in totals.items():
        yield pa.record_batch({"start": [start], "numbers": [total.tobytes()]})


def _rebatch(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``n_rows``, flushing early on reaching ``_MAX_BATCH_BYTES``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            buffer.append(batch[: n_rows - sum(map(len, buffer))])
            batch = batch[len(buffer[-1]) :]
            if (
                sum(map(len, buffer)) == n_rows
                or sum(part.nbytes for part in buffer) >= _MAX_BATCH_BYTES
            ):
                combined, buffer = pa.concat_batches(buffer), []
                yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def sum_over_rows(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    max_collected_bytes: int = MAX_COLLECTED_BYTES,
    batch_rows: int | None = None,
) -> np.ndarray:
    """Sum all batches into a zero-initialized matrix, which ``accumulate`` updates in place.

    Each task reads up to about 1 GB and keeps one partial sum. If the partial sums together exceed
    ``max_collected_bytes``, they are reduced by segment on the executors before being collected.

    Set ``batch_rows`` if floating-point rounding in ``accumulate`` depends on batch boundaries.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in _rebatch(batches, batch_rows) if batch_rows else batches:
            accumulate(total.reshape(shape), batch)
        for start in range(0, size, _SEGMENT_VALUES):
            if (segment := total[start : start + _SEGMENT_VALUES]).any():
                yield pa.record_batch(
                    {"start": [start], "numbers": [segment.tobytes()]}
                )

    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(2 * n_cores, n_bytes // _BYTES_PER_TASK), _MAX_TASKS)
    segments = map_batches(df.coalesce(n_tasks), sum_partition, _SEGMENT_SCHEMA)
    if n_tasks * size * 8 > max_collected_bytes:
        n_reducers = min(n_tasks, math.ceil(size / _SEGMENT_VALUES))
        segments = map_batches(
            segments.repartition(n_reducers, "start"), _sum_segments, _SEGMENT_SCHEMA
        )

    total = np.zeros(size)
    collected = segments.toArrow()
    for start, segment in zip(collected["start"].to_pylist(), collected["numbers"]):
        total[start : start + _SEGMENT_VALUES] += _numbers(segment)
    return total.reshape(shape)
