"""Shuffle large numbers of small integer records in packed rows, called parcels.

One row per record would add overhead several times the record's size. A parcel instead holds all of
an input batch's records for one destination partition (``address``), with each field stored as a
varint-encoded binary column. A whole batch is packed or unpacked in a few vectorized operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citeloom.llm.kernels.arrays import (
    from_binaries,
    run_offsets,
    stable_argsort,
    to_binaries,
    to_offsets,
)
from citeloom.llm.tasks import Columns
from citeloom.operators.relational import get_shuffle_partitions

Records = dict[str, np.ndarray]

_TASKS_PER_PARTITION = 8


def schema(*fields: str) -> str:
    """Return the DDL schema for parcels with the given fields."""
    return ", ".join(
        ["address int", "n_records bigint", *(f"{name} binary" for name in fields)]
    )


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the bytes and each value's offset."""
    values = values.view(np.uint64)
    lengths = np.ones(len(values), np.uint8)
    for n_bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << n_bits
    offsets = to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        has_more = np.flatnonzero(has_more)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _decode(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] >= 0x80)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        has_more = np.flatnonzero(data[positions - 1] >= 0x80)
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values


def pack(partition_ids: np.ndarray, records: Mapping[str, np.ndarray]) -> Columns:
    """Pack each run of consecutive records with the same partition id into one parcel."""
    boundaries = run_offsets(partition_ids)
    parcels = {
        "address": partition_ids[boundaries[:-1]],
        "n_records": np.diff(boundaries),
    }
    for name, values in records.items():
        data, offsets = _encode(values)
        parcels[name] = to_binaries(data, offsets[boundaries])
    return parcels


def pack_by_hash(
    hashes: np.ndarray, n_partitions: int, records: Mapping[str, np.ndarray]
) -> Columns:
    """Hash-partition unsorted records and pack them into one parcel per partition."""
    partition_ids = (hashes % n_partitions).view(np.int64)
    order = stable_argsort(partition_ids)
    return pack(
        partition_ids[order], {name: values[order] for name, values in records.items()}
    )


def shuffle_parcels(parcels: DataFrame, n_partitions: int) -> DataFrame:
    """Shuffle and sort parcels for ``unpack_parcels``, spreading addresses evenly across tasks."""
    n_tasks = min(n_partitions, _TASKS_PER_PARTITION * get_shuffle_partitions(parcels))
    return parcels.repartitionById(n_tasks, "address").sortWithinPartitions("address")


def _unpack(parcels: list[pa.RecordBatch]) -> Records:
    fields = pa.concat_batches(parcels).drop_columns(["address", "n_records"])
    return {
        name: _decode(from_binaries(fields[name], np.uint8)[0])
        for name in fields.schema.names
    }


def _iter_address_runs(
    batches: Iterator[pa.RecordBatch], n_records: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = to_offsets(batch["n_records"].to_numpy())[:-1] // n_records
        boundaries = run_offsets(batch["address"].to_numpy(), chunk_ids).tolist()
        yield from (batch[run] for run in map(slice, boundaries, boundaries[1:]))


def _iter_record_batches(
    runs: Iterator[pa.RecordBatch], n_records: int
) -> Iterator[Records]:
    buffer, n_buffered = [], 0
    for run in runs:
        buffer.append(run)
        n_buffered += run["n_records"].sum().as_py()
        if n_buffered >= n_records:
            yield _unpack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _unpack(buffer)


def unpack_parcels(
    batches: Iterator[pa.RecordBatch], n_records: int
) -> Iterator[tuple[int, Iterator[Records]]]:
    """Unpack parcels sorted by address, yielding each address and its records in bounded batches."""
    for partition_id, runs in groupby(
        _iter_address_runs(batches, n_records), lambda run: run["address"][0].as_py()
    ):
        yield partition_id, _iter_record_batches(runs, n_records)
