"""Hashing, grouping and ragged array utilities for flat NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values. Distinct inputs never collide."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Hash integer columns row by row. The result depends on column order."""
    combined = columns[0].astype(np.uint64)
    for column in columns[1:]:
        combined *= GOLDEN_GAMMA
        combined += column.astype(np.uint64, copy=False)
    return mix64(combined)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive values."""
    n_windows = max(len(hashes) - width + 1, 0)
    return hash_columns(*(hashes[shift : shift + n_windows] for shift in range(width)))


def to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's list index and position within that list, given the list lengths."""
    list_ids = np.repeat(np.arange(len(counts)), counts)
    return list_ids, np.arange(len(list_ids)) - to_offsets(counts)[list_ids]


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each list of ``values`` delimited by ``offsets``. Empty lists reduce to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    reduced[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=reduced.dtype
    )
    return reduced


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integers.

    When a key and its index fit in 64 bits, packing them and sorting is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def distinct_pairs(
    major_keys: np.ndarray, minor_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of non-negative integers and the inverse indices."""
    minor_bits = int(minor_keys.max(initial=0)).bit_length()
    keys = major_keys << minor_bits | minor_keys
    order = stable_argsort(keys)
    keys = keys[order]
    runs = run_offsets(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    keys = keys[runs[:-1]]
    return keys >> minor_bits, keys & ((1 << minor_bits) - 1), inverse


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array at ``offsets`` into an Arrow binary array, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binaries(
    binaries: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of non-null strings or binaries. Inverts ``to_binaries``."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binaries.offset :][: len(binaries) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class HashIndex:
    """Vectorised linear-probing hash table from well-mixed 64-bit keys to sequential ids from 0."""

    def __init__(self, capacity: int):
        self._slots = np.zeros(max(2 << capacity.bit_length(), 1 << 14), np.int32)
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._mask = len(self._slots) - 1
        self.capacity = capacity
        self.size = 0

    @classmethod
    def of(cls, keys: np.ndarray) -> HashIndex:
        """Build an index that maps distinct keys to their positions in ``keys``."""
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already in the index."""
        ids = np.arange(self.size + 1, self.size + 1 + len(keys), dtype=np.int32)
        self._keys[ids] = keys
        self.size += len(keys)
        slots = (keys & self._mask).astype(np.int32)
        while len(ids):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = ids[is_free]
            collided = self._slots[slots] != ids
            ids = ids[collided]
            slots = (slots[collided] + 1) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is missing."""
        slots = (keys & self._mask).view(np.int64)
        ids = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((ids > 0) & (self._keys[ids] != keys))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & self._mask
            ids[pending] = probed_ids = self._slots[slots[pending]]
            pending = pending[
                (probed_ids > 0) & (self._keys[probed_ids] != keys[pending])
            ]
        return ids - 1
