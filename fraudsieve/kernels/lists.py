"""Helpers for applying NumPy matrix functions to Arrow list arrays of vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RowFunction = Callable[[np.ndarray], np.ndarray]


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def map_vectors(vectors: pa.Array, width: int, function: RowFunction) -> pa.Array:
    """Map each vector to a scalar, or to null if the vector is null or its length is not ``width``."""
    is_valid = _lengths(vectors) == width
    results = np.zeros(len(vectors))
    results[is_valid] = function(as_matrix(vectors.filter(is_valid), width))
    return pa.array(results, mask=~is_valid)


def map_vector_lists(lists: pa.Array, width: int, function: RowFunction) -> pa.Array:
    """Apply ``map_vectors`` to each list of vectors, preserving null lists."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(_lengths(lists))]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, map_vectors(lists.flatten(), width, function), mask=lists.is_null()
    )
