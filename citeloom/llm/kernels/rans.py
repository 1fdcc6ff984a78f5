"""Static range asymmetric numeral systems (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes
advance in lockstep and share one stream of 32-bit words. A block is a sequence of segments, each of
which starts at a checkpoint and can be decoded independently. All integers are little-endian:

==========  ====================================================================
header      the symbol count (64 bits) and the lane count (32 bits)
states      for each segment, the initial state of every lane (64 bits each)
word ends   for each segment, its end offset in the word stream (32 bits)
checksums   for each segment, the CRC-32 of its symbols as 32-bit integers
stream      the encoded 32-bit words
==========  ====================================================================
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

from citeloom.functions.arrow import iter_slices
from citeloom.llm.kernels.arrays import to_offsets

STEPS_PER_SEGMENT = 256

_MAX_LANES = 2048
_SYMBOLS_PER_LANE = 2 * STEPS_PER_SEGMENT
_STATE_LOWER_BOUND = 1 << 31
_SPARE_BITS = 5
_HEADER = struct.Struct("<QI")


class CorruptBlockError(ValueError):
    """Raised when an encoded block is truncated or fails an integrity check."""


class FrequencyTable:
    """Symbol probabilities quantized to integer frequencies that sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = to_offsets(frequencies)[:-1].astype(np.uint64)
        self.precision = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts to frequencies of at least 1, so that every symbol can be encoded."""
        total = 1 << (len(counts).bit_length() + _SPARE_BITS)
        probs = counts / max(counts.sum(), 1)
        frequencies = 1 + (probs * (total - len(counts))).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbols(self) -> np.ndarray:
        """The lookup table that maps each of the ``2 ** precision`` slots to its symbol."""
        n_symbols = len(self.frequencies)
        symbol_ids = np.arange(n_symbols, dtype=np.min_scalar_type(n_symbols))
        return np.repeat(symbol_ids, self.frequencies.astype(np.int64))


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(symbols.astype("<u4", copy=False))


def _encode_segment(
    steps: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode a segment in reverse, updating ``states`` in place, and return the emitted words."""
    emitted = []
    for symbols in steps[::-1].astype(np.intp):
        frequencies = table.frequencies[symbols]
        renorm_lanes = np.flatnonzero(states >> (63 - table.precision) >= frequencies)
        emitted.append(states[renorm_lanes].astype("<u4"))
        states[renorm_lanes] >>= 32
        quotients, remainders = np.divmod(states, frequencies)
        states[:] = (quotients << table.precision) + remainders + table.starts[symbols]
    return np.concatenate(emitted[::-1])


def _decode_segment(
    words: np.ndarray, states: np.ndarray, n_steps: int, table: FrequencyTable
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a segment and return its symbols and the final lane states."""
    steps = np.empty((n_steps, len(states)), "<u4")
    n_read = 0
    for step in range(n_steps):
        slots = states & ((1 << table.precision) - 1)
        steps[step] = symbols = table.symbols[slots.view(np.int64)].astype(np.intp)
        states = table.frequencies[symbols] * (states >> table.precision)
        states += slots - table.starts[symbols]
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        if n_read + len(renorm_lanes) > len(words):
            raise CorruptBlockError("a segment ends early")
        states[renorm_lanes] = (
            states[renorm_lanes] << 32 | words[n_read : n_read + len(renorm_lanes)]
        )
        n_read += len(renorm_lanes)
    return steps.ravel(), states


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Compress symbols into a block that can be decoded with only the frequency table."""
    n_lanes = int(np.clip(len(symbols) // _SYMBOLS_PER_LANE, 1, _MAX_LANES))
    padding = np.full(
        -len(symbols) % n_lanes, table.frequencies.argmax(), symbols.dtype
    )
    steps = np.concatenate([symbols, padding]).reshape(-1, n_lanes)
    segments = [steps[rows] for rows in iter_slices(len(steps), STEPS_PER_SEGMENT)]

    states = np.full(n_lanes, _STATE_LOWER_BOUND, "<u8")
    streams, checkpoints = [], []
    for segment in reversed(segments):
        streams.insert(0, _encode_segment(segment, states, table))
        checkpoints.insert(0, states.copy())
    word_ends = np.cumsum([len(stream) for stream in streams]).astype("<u4")
    checksums = np.array([_checksum(segment) for segment in segments], "<u4")
    header = _HEADER.pack(len(symbols), n_lanes)
    return b"".join([header, *checkpoints, word_ends, checksums, *streams])


def decode(
    block: bytes | memoryview,
    table: FrequencyTable,
    start: int = 0,
    stop: int | None = None,
) -> np.ndarray:
    """Return symbols ``start:stop`` of a block, decoding only the segments that contain them."""
    n_symbols, n_lanes = _HEADER.unpack_from(block)
    stop = n_symbols if stop is None else stop
    n_steps = -(-n_symbols // n_lanes)
    segment_size = STEPS_PER_SEGMENT * n_lanes
    n_segments = -(-n_steps // STEPS_PER_SEGMENT)
    checkpoints = np.frombuffer(block, "<u8", n_segments * n_lanes, _HEADER.size)
    payload = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    word_ends, checksums, words = np.split(payload, [n_segments, 2 * n_segments])
    streams = np.split(words, word_ends)
    checkpoints = [*checkpoints.reshape(-1, n_lanes), _STATE_LOWER_BOUND]

    decoded = [np.empty(0, "<u4")]
    for segment in range(start // segment_size, -(-stop // segment_size)):
        segment_steps = min(STEPS_PER_SEGMENT, n_steps - segment * STEPS_PER_SEGMENT)
        symbols, states = _decode_segment(
            streams[segment], checkpoints[segment], segment_steps, table
        )
        if (
            _checksum(symbols) != checksums[segment]
            or (states != checkpoints[segment + 1]).any()
        ):
            raise CorruptBlockError(
                "a segment is damaged, or was encoded with another table"
            )
        decoded.append(symbols)
    return np.concatenate(decoded)[start % segment_size :][: stop - start]
