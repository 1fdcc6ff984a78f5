"""Direct access to shared storage from executor tasks, using PyArrow file systems."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def is_filesystem_available(uri: str) -> bool:
    """Return whether PyArrow has a working client for the URI's file system."""
    try:
        resolve_uri(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


@contextmanager
def write_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file in a shared directory and rename it to ``name`` on completion.

    A retried task must write identical bytes to that name, so that either attempt is valid.
    """
    file_system, folder = resolve_uri(folder_uri)
    temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a shared file for random-access reads, memory-mapping it if it is locally mounted."""
    file_system, folder = resolve_uri(folder_uri)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(f"{folder}/{name}")
    return file_system.open_input_file(f"{folder}/{name}")


def ranges_contain_any(
    sorted_values: Sequence[int], lower_bounds: ArrayLike, upper_bounds: ArrayLike
) -> np.ndarray:
    """Return a boolean mask of the inclusive ranges that contain any of ``sorted_values``."""
    return np.searchsorted(sorted_values, lower_bounds) < np.searchsorted(
        sorted_values, upper_bounds, side="right"
    )


def read_matching_rows(
    uri: str, column: str, sorted_values: Sequence[int], max_rows: int
) -> Iterator[pa.Table]:
    """Yield the rows of a Parquet file whose ``column`` value is in ``sorted_values``.

    Row groups are pruned using min/max statistics. The rest are decoded ``max_rows`` at a time
    with no read-ahead, so batches don't accumulate in memory behind a slow consumer.
    """
    file_system, path = resolve_uri(uri)
    with pq.ParquetFile(path, filesystem=file_system, pre_buffer=False) as file:
        column_index = [leaf.path for leaf in file.schema].index(column)
        for row_group in range(file.num_row_groups):
            stats = file.metadata.row_group(row_group).column(column_index).statistics
            if (
                stats
                and stats.has_min_max
                and not ranges_contain_any(sorted_values, stats.min, stats.max)
            ):
                continue
            for batch in file.iter_batches(max_rows, [row_group], use_threads=False):
                if len(
                    rows := batch.filter(
                        pc.is_in(batch[column], pa.array(sorted_values))
                    )
                ):
                    yield pa.table(rows)
