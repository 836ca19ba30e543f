"""Sequence similarity using banded alignment.

For sequences of lengths n and m with a longest common subsequence (LCS) of length L, the similarity is
L / (n + m - L): the Jaccard index, counting only elements that are matched in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

STRIPE_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9


def banded_lcs_length(
    left: Sequence[int],
    right: Sequence[int],
    min_lcs: int,
    stripe_size: int = STRIPE_SIZE,
) -> int:
    """Return the LCS length if it is at least ``min_lcs``; otherwise return some value below ``min_lcs``.

    An alignment that long skips few elements, so it stays within a diagonal band. The band is processed in stripes
    of ``left`` with a bit-parallel algorithm (Crochemore et al., 2001), using one bit per cell and linear memory.
    """
    lower_bandwidth = len(left) - min_lcs
    upper_bandwidth = len(right) - min_lcs
    carries, lcs_length = [0] * len(right), 0
    for start in range(0, len(left), stripe_size):
        match_masks: dict[int, int] = {}
        height = min(stripe_size, len(left) - start)
        for row, element in enumerate(left[start : start + height]):
            match_masks[element] = match_masks.get(element, 0) | 1 << row
        unmatched = full_mask = (1 << height) - 1
        for column in range(
            max(start - lower_bandwidth, 0),
            min(start + height + upper_bandwidth, len(right)),
        ):
            matches = unmatched & match_masks.get(right[column], 0)
            total = unmatched + matches + carries[column]
            carries[column] = total >> height
            unmatched = (total | unmatched - matches) & full_mask
        lcs_length += height - unmatched.bit_count()
    return lcs_length


def max_differences(
    total_length: np.ndarray | int, threshold: float
) -> np.ndarray | float:
    """Return the maximum number of unmatched elements for two sequences to meet the similarity threshold."""
    return total_length * (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    total_length = len(left) + len(right)
    min_lcs = math.ceil((total_length - max_differences(total_length, threshold)) / 2)
    return (
        min_lcs <= min(len(left), len(right))
        and banded_lcs_length(left.tolist(), right.tolist(), min_lcs) >= min_lcs
    )


def parity_bitmaps(sequences: Sequence[np.ndarray], num_bits: int) -> np.ndarray:
    """Build a parity bitmap per hash sequence. Each unmatched element flips one bit, so the Hamming distance
    between bitmaps is a lower bound on the number of differences. This prunes most pairs before alignment.
    """
    parities = [
        np.packbits(np.bincount(sequence & (num_bits - 1), minlength=num_bits) & 1)
        for sequence in sequences
    ]
    return np.stack(parities).view(np.uint64)
