"""Vectorised hashing and ragged-array helpers for processing many documents in one NumPy call."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += _SPLITMIX_INCREMENT
    hashes ^= hashes >> 30
    hashes *= _SPLITMIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _SPLITMIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``hashes`` modulo 2^64. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def read_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]

    hashes = (
        mix64(read_blocks(starts, lengths))
        + lengths.astype(np.uint64) * _SPLITMIX_INCREMENT
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = mix64(
        read_blocks(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets)
        ^ mix64(byte_offsets)
    )
    hashes[long_spans] += segment_sums(tail_hashes, lengths_to_offsets(n_tail_blocks))
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window ``hashes[i:i + width]``."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= _SPLITMIX_MULTIPLIER_1
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)


def find_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and segment index of each ``width``-element window that fits in a segment."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_segment_ids(counts)


class HashTable:
    """A map from 64-bit hashes to non-negative integers in two flat arrays, with linear probing."""

    def __init__(self, capacity: int, value_type: type = np.int32):
        n_slots = 1 << (2 * max(capacity, 1) - 1).bit_length()
        self.room = capacity
        self._keys = np.zeros(n_slots, np.uint64)
        self._values = np.full(n_slots, -1, value_type)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        table = cls(len(keys))
        table.add(keys, values)
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if len(keys) > self.room:
            raise ValueError("The hash table is full.")
        self.room -= len(keys)
        slots = self._wrapped(keys.view(np.int64))
        while len(keys):
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._wrapped(slots[~inserted] + 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._wrapped(keys.view(np.int64))
        result = self._values[slots]
        pending = np.flatnonzero((result >= 0) & (self._keys[slots] != keys))
        while len(pending):
            slots[pending] = probe_slots = self._wrapped(slots[pending] + 1)
            result[pending] = values = self._values[probe_slots]
            pending = pending[
                (values >= 0) & (self._keys[probe_slots] != keys[pending])
            ]
        return result

    def _wrapped(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._keys) - 1)
