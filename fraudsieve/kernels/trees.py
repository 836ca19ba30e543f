"""Vectorized tree traversal for forest predictions and feature contributions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Number of (row, tree) pairs traversed at once; small enough for the working arrays to fit in the CPU cache.
TRAVERSALS_PER_BLOCK = 1 << 14
# Rows scored against one group of trees before moving to the next, so that the group's nodes also stay cached.
ROWS_PER_TREE = 1 << 12


def look_up(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at flat indices known to be in bounds. Uses ``wrap`` because it is NumPy's fastest mode."""
    return values.take(places, mode="wrap")


@dataclass(frozen=True)
class TreeEnsemble:
    """A forest stored as flat node arrays. A leaf is its own child, so every traversal takes ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    fraud_share: np.ndarray
    depth: int

    def _blocks(self, rows: np.ndarray) -> Iterator[slice]:
        step = max(TRAVERSALS_PER_BLOCK // len(self.roots), 1)
        return (slice(start, start + step) for start in range(0, len(rows), step))

    def _levels(self, block: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node index of every (row, tree) pair at each level, starting at the roots."""
        children = self.children.ravel()
        row_offsets = np.arange(0, block.size, block.shape[1])[:, None]
        node = np.tile(self.roots, (len(block), 1))
        yield node
        for _ in range(self.depth):
            goes_right = look_up(
                block, row_offsets + look_up(self.feature, node)
            ) > look_up(self.threshold, node)
            node = look_up(children, 2 * node + goes_right)
            yield node

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's fraud probability as its mean leaf fraud rate across trees."""
        probabilities = np.empty(len(rows))
        for start in range(0, len(rows), ROWS_PER_TREE):
            block = slice(start, start + ROWS_PER_TREE)
            probabilities[block] = self._leaf_shares(rows[block]).mean(axis=1)
        return probabilities

    def _leaf_shares(self, block: np.ndarray) -> np.ndarray:
        """Return the fraud rate of the leaf that each row reaches in each tree."""
        values = block.ravel()
        children = self.children.ravel()
        row_offsets = np.arange(0, block.size, block.shape[1])
        step = max(TRAVERSALS_PER_BLOCK // len(block), 1)
        fraud_rates = np.empty((len(block), len(self.roots)))
        for start in range(0, len(self.roots), step):
            node = self.roots[start : start + step, None].repeat(len(block), axis=1)
            for _ in range(self.depth):
                flat_indices = look_up(self.feature, node)
                flat_indices += row_offsets
                goes_right = look_up(values, flat_indices) > look_up(
                    self.threshold, node
                )
                node += node
                node += goes_right
                node = look_up(children, node)
            fraud_rates[:, start : start + step] = look_up(self.fraud_share, node).T
        return fraud_rates

    def base_probability(self) -> float:
        """Return the baseline probability before any split: the mean fraud rate of the roots."""
        return float(self.fraud_share[self.roots].mean())

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return, per row and feature, the change in fraud rate from splits on that feature, averaged over trees."""
        totals = np.zeros(rows.shape)
        for block in self._blocks(rows):
            flat_view = totals[block].reshape(-1)
            offsets = np.arange(0, len(flat_view), rows.shape[1])[:, None]
            for parent, child in pairwise(self._levels(rows[block])):
                delta = self.fraud_share.take(child) - self.fraud_share.take(parent)
                flat_view += np.bincount(
                    (offsets + self.feature.take(parent)).ravel(),
                    delta.ravel(),
                    len(flat_view),
                )
        return totals / len(self.roots)
