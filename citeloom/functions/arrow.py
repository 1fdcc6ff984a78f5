"""Run NumPy and Python code on Arrow batches inside Spark tasks.

Python objects and intermediate arrays use many times the memory of their source rows, and a task
runs one worker per Python operator. To bound memory, batches are limited to a few megabytes,
expensive operations process them in smaller slices, and workers release freed memory to the OS.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from citeloom.session import ship_package, unless_set

BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def set_default_batch_bytes(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to ``BATCH_BYTES``, unless it is already configured.

    Each batch is buffered several times off-heap. Spark reads the setting only at execution time,
    so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def limit_batch_rows(rows: DataFrame, max_rows: int) -> AbstractContextManager[None]:
    """Limit Arrow batches to ``max_rows`` within the context, unless a limit is already configured.

    A worker holds the output of a whole batch in memory, which can be much larger than its input.
    """
    return unless_set(rows.sparkSession, {_BATCH_ROWS_SETTING: str(max_rows)})


def release_memory() -> None:
    """Release freed memory to the OS. A reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def apply_to_batches(
    func: Callable[..., pa.Array], result_type: str | DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to each batch as an Arrow UDF, passing one array per column.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating it into a
    filter and evaluating it twice.
    """
    spark = SparkSession.active()
    ship_package(spark)
    set_default_batch_bytes(spark)

    def on_batch(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        release_memory()
        return result

    on_batch.__name__ = getattr(func, "__name__", "on_batch")
    return arrow_udf(on_batch, result_type).asNondeterministic()(*columns)


def apply_to_slices(
    func: Callable[..., pa.Array], result_type: str | DataType, *columns: Column | str
) -> Column:
    """Like ``apply_to_batches``, but call ``func`` once per slice from ``iter_slices_by_bytes``."""

    def on_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[rows] for array in arrays))
            for rows in iter_slices_by_bytes(*arrays)
        ]
        return pa.concat_arrays(results) if results else func(*arrays)

    on_batch.__name__ = getattr(func, "__name__", "on_batch")
    return apply_to_batches(on_batch, result_type, *columns)


def apply_to_values(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to the Python values of each row, transferring rows in Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def on_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    on_batch.__name__ = getattr(func, "__name__", "on_batch")
    return apply_to_slices(on_batch, spark_type, *columns)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that needs this package on the executors."""
    ship_package(rows.sparkSession)
    set_default_batch_bytes(rows.sparkSession)

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    on_batches.__name__ = getattr(func, "__name__", "on_batches")
    return rows.mapInArrow(on_batches, schema)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Stack non-null lists of equal length into a matrix with one row per list.

    A ``dtype`` of None preserves the element type. The matrix may be a read-only view.
    """
    if len(vectors) == 0:
        return np.empty((0, 0), dtype)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, or to null where ``missing`` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def iter_slices(length: int, step: int) -> Iterator[slice]:
    """Split ``range(length)`` into slices of at most ``step`` items, to bound working memory."""
    return (slice(start, start + step) for start in range(0, length, step))


def _row_bytes(values: pa.Array) -> np.ndarray:
    """Return each value's size in bytes: exact for string and binary, the average otherwise."""
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(values), values.nbytes // max(len(values), 1))


def iter_slices_by_bytes(*columns: pa.Array) -> Iterator[slice]:
    """Split rows into slices of about ``SLICE_BYTES`` and at most ``MAX_SLICE_ROWS`` rows.

    An oversized value is never split; it becomes the last row of its slice.
    """
    sizes = np.maximum(sum(map(_row_bytes, columns)), SLICE_BYTES // MAX_SLICE_ROWS)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
