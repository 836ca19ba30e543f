"""Depth-limited suffix array with vectorized binary search over many patterns."""

from __future__ import annotations

import numpy as np


def _order(keys: np.ndarray, key_bits: int) -> np.ndarray:
    position_bits = len(keys).bit_length()
    if key_bits + position_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << position_bits | np.arange(len(keys))) & (
        (1 << position_bits) - 1
    )


class SuffixArray:
    """Suffix array over a sequence of small positive symbols, sorted by the first ``depth`` symbols of each suffix.

    Symbol 0 never matches a pattern. Initial sort keys pack several symbols and are extended by prefix doubling.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        size = len(symbols)
        position_bits = len(symbols).bit_length()
        self._bits = max(int(symbols.max(initial=0)).bit_length(), 1)
        self._per_key = min((63 - position_bits) // self._bits, depth)
        padded = np.concatenate([symbols, np.zeros(depth + self._per_key, np.int64)])
        self._keys = padded[: size + depth].copy()
        for offset in range(1, self._per_key):
            self._keys <<= self._bits
            self._keys |= padded[offset : offset + size + depth]

        keys = self._keys[:size]
        prefix_length = self._per_key
        self.suffixes = _order(keys, self._bits * self._per_key)
        while prefix_length < depth:
            ranks = np.zeros(size + prefix_length, np.int64)
            ranks[self.suffixes] = np.cumsum(
                np.diff(keys[self.suffixes], prepend=-1) != 0
            )
            keys = ranks[:size] << position_bits | ranks[prefix_length:]
            self.suffixes = _order(keys, 2 * position_bits)
            prefix_length = 2 * prefix_length

    def ranges(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``suffixes`` that start with each pattern, given as a zero-padded row of symbols."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes))
        for offset in range(0, patterns.shape[1], self._per_key):
            rows = np.flatnonzero((lengths > offset) & (low < high))
            symbols = patterns[rows, offset : offset + self._per_key]
            lower_key = symbols @ (
                1 << self._bits * (self._per_key - 1 - np.arange(symbols.shape[1]))
            )
            upper_key = lower_key + (
                1 << self._bits * np.maximum(offset + self._per_key - lengths[rows], 0)
            )
            low[rows], high[rows] = [
                self._first_from(key, offset, low[rows], high[rows])
                for key in (lower_key, upper_key)
            ]
        return low, high

    def _first_from(
        self, keys: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose key at ``offset`` is at least the search key."""
        while len(active_rows := np.flatnonzero(low < high)):
            mid = (low[active_rows] + high[active_rows]) // 2
            is_below = self._keys[self.suffixes[mid] + offset] < keys[active_rows]
            low[active_rows[is_below]], high[active_rows[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        return low
