"""Histograms of doubles, binned by bit-pattern keys that preserve sort order at any magnitude."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fraudsieve.kernels.lists import as_matrix

LOWEST_KEY, HIGHEST_KEY = -(2**63), 2**63 - 1
VALUES_PER_BATCH = 1 << 22
CELL_SCHEMA = "stretch long, cell long, rows long, low long, high long"


class KeyRange(NamedTuple):
    """A column's sort key range ``[low, high]``, with ``rows`` values inside it and ``below`` values below it."""

    column: int
    low: int
    high: int
    below: int
    rows: int


def _flip_negatives(bits: np.ndarray) -> np.ndarray:
    return bits ^ (bits >> 63 & HIGHEST_KEY)


def to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Convert doubles to order-preserving int64 keys. ``0.0`` and ``-0.0`` map to the same key."""
    return _flip_negatives((values + 0.0).view(np.int64))


def from_sort_key(key: int) -> float:
    return _flip_negatives(np.array([key])).view(float).item()


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(as_matrix(batch[0], width))
        if sum(matrix.size for matrix in buffer) >= VALUES_PER_BATCH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def count_in_cells(
    stretches: Sequence[KeyRange],
    cells: int,
    width: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each key range into at most about ``cells`` non-empty bins and yield their counts and min/max keys.

    A range with at most ``cells`` rows gets one bin per distinct value.
    """
    for matrix in _iter_matrices(batches, width):
        sorted_keys = np.sort(to_sort_keys(np.ascontiguousarray(matrix.T)))
        histograms = []
        for range_idx, (column, low, high, _, num_rows) in enumerate(stretches):
            keys = sorted_keys[column]
            keys = keys[keys.searchsorted(low) : keys.searchsorted(high, "right")]
            shift = (
                0
                if num_rows <= cells
                else max((high - low).bit_length() - cells.bit_length() + 1, 0)
            )
            bin_ids, offsets, counts = np.unique(
                keys >> shift, return_index=True, return_counts=True
            )
            histograms.append(
                (
                    np.full(len(bin_ids), range_idx),
                    bin_ids,
                    counts,
                    keys[offsets],
                    keys[offsets + counts - 1],
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*histograms))),
            ["stretch", "cell", "rows", "low", "high"],
        )
