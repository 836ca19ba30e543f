"""NumPy utilities for 64-bit hashing, sliding windows and ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with good bit dispersion: the golden ratio constant and the two SplitMix64 constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * np.uint64(_MIX_MULTIPLIER_1)
    values ^= values >> 32
    values *= np.uint64(_MIX_MULTIPLIER_2)
    values ^= values >> 29
    return values


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` uint64 values by recursive doubling."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    half_width = width // 2
    half_hashes = rolling_hash(values, half_width)
    hashes = half_hashes[:-half_width] * np.uint64(
        pow(GOLDEN_RATIO_64, half_width, 1 << 64)
    )
    hashes += half_hashes[half_width:]
    return (
        hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[width - 1 :]
        if width % 2
        else hashes
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return run offsets from a mask that marks the first element of each run."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def argsort_by_top_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort by the high bits, and a mask of sorted hashes whose high bits match the previous one.

    The index is packed into the low bits, because sorting values is several times faster than ``argsort``.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        (hashes >> index_bits << index_bits) | np.arange(len(hashes), dtype=np.uint64)
    )
    prefixes = packed >> index_bits
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[1:] = prefixes[1:] == prefixes[:-1]
    return (packed & np.uint64((1 << index_bits) - 1)).astype(np.int64), is_duplicate


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a byte buffer, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
