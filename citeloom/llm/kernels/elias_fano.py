"""Elias-Fano encoding (Vigna, 2013) of sorted integers, in about 2 + log2(mean gap) bits each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAGE_SIZE = 1 << 14

_HEADER_WORDS = 2


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers.

    The output contains the value count, the number of low bits per value, the last value of each
    page as a skip pointer, the packed low bits, and the high bits as unary-coded gaps.
    """
    values, count = values.astype("<i8"), len(values)
    width = max((int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), 1, width, "little"
    )
    set_bits = (values >> width) + np.arange(count)
    high_bits = np.zeros(set_bits.max(initial=0) + 1, bool)
    high_bits[set_bits] = True
    page_ends = values[
        np.minimum(np.arange(PAGE_SIZE, count + PAGE_SIZE, PAGE_SIZE), count) - 1
    ]
    packed = (np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits))
    return b"".join([np.array([count, width], "<i8"), page_ends, *packed, bytes(8)])


class EliasFano:
    """Reader for the output of ``encode``. Pages are read and decoded lazily on first access."""

    def __init__(self, buffer: bytes | memoryview):
        self.count, self._width = np.frombuffer(buffer, "<i8", _HEADER_WORDS).tolist()
        self._page_ends = np.frombuffer(
            buffer, "<i8", -(-self.count // PAGE_SIZE), 8 * _HEADER_WORDS
        )
        data = np.frombuffer(
            buffer, np.uint8, offset=8 * _HEADER_WORDS + self._page_ends.nbytes
        )
        self._lows = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
        self._highs = data[-(-self.count * self._width // 8) :]
        self._pages: dict[int, np.ndarray] = {}

    def _page(self, page_id: int) -> np.ndarray:
        if page_id not in self._pages:
            indices = np.arange(
                page_id * PAGE_SIZE, min((page_id + 1) * PAGE_SIZE, self.count)
            )
            first_bit = indices[0] + (
                self._page_ends[page_id - 1] >> self._width if page_id else 0
            )
            last_bit = indices[-1] + (self._page_ends[page_id] >> self._width)
            bits = np.unpackbits(
                self._highs[first_bit >> 3 : (last_bit >> 3) + 1], bitorder="little"
            )
            set_bits = (
                np.flatnonzero(bits[first_bit & 7 :].view(bool))[: len(indices)]
                + first_bit
            )
            bit_offsets = indices * self._width
            low_bits = self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (
                (1 << self._width) - 1
            )
            self._pages[page_id] = (set_bits - indices) << self._width | low_bits
        return self._pages[page_id]

    def _by_page(self, boundaries: np.ndarray) -> Iterator[tuple[int, slice]]:
        boundaries = np.append(0, boundaries)
        for page_id in np.flatnonzero(np.diff(boundaries)).tolist():
            yield page_id, slice(boundaries[page_id], boundaries[page_id + 1])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, which must be sorted in ascending order."""
        values = np.empty(len(indices), np.int64)
        boundaries = np.searchsorted(
            indices, PAGE_SIZE * np.arange(1, len(self._page_ends) + 1)
        )
        for page_id, batch in self._by_page(boundaries):
            values[batch] = self._page(page_id)[indices[batch] - page_id * PAGE_SIZE]
        return values

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and value of the first element greater than or equal to each target.

        ``targets`` must be sorted in ascending order. If a target has no successor, the index is
        ``count`` and the value is -1.
        """
        indices = np.full(len(targets), self.count)
        values = np.full(len(targets), -1)
        for page_id, batch in self._by_page(
            np.searchsorted(targets, self._page_ends, "right")
        ):
            page = self._page(page_id)
            positions = np.searchsorted(page, targets[batch])
            indices[batch], values[batch] = (
                positions + page_id * PAGE_SIZE,
                page[positions],
            )
        return indices, values
