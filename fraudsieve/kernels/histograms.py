"""Histogram accumulation and split selection for the open nodes of decision trees during training."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from fraudsieve.kernels.trees import look_up

MAX_BIN = (1 << 16) - 1
# The top levels are traversed with bitsets, 64 rows at a time. Deeper levels have too many nodes to benefit.
BIT_LEVELS = 8
# Up to this many cut points, comparing a column with each one is faster than a binary search per value.
MAX_COMPARED_CUTS = 127

# Inverse CDF lookup table that maps a uniform 16-bit draw to a row's Poisson(1) bootstrap count.
_POISSON_CDF_BOUNDS = np.round(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * (1 << 16)
)
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF_BOUNDS, np.arange(1 << 16), side="right"
).astype(np.uint8)


def bin_dtype(bins: int) -> type:
    return np.min_scalar_type(bins - 1).type


def compute_cut_points(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Return midpoints between adjacent distinct values; if too many, only those nearest the weighted quantiles."""
    distinct, inverse = np.unique(values.astype(float), return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cdf = np.cumsum(np.bincount(inverse, weights))[:-1] / weights.sum()
    return midpoints[
        np.unique(np.searchsorted((cdf[:-1] + cdf[1:]) / 2, np.arange(1, bins) / bins))
    ]


def assign_bins(cuts: np.ndarray, values: np.ndarray, dtype: type) -> np.ndarray:
    """Return each value's bin index: the number of cut points below it. ``cuts`` must be sorted ascending."""
    if len(cuts) > MAX_COMPARED_CUTS:
        return np.searchsorted(cuts, values).astype(dtype)
    # Rounding the cut points down to the values' precision preserves the result of every comparison.
    rounded = cuts.astype(values.dtype)
    rounded = np.where(rounded > cuts, np.nextafter(rounded, -np.inf), rounded)
    return (
        (np.ascontiguousarray(values) > rounded[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=dtype)
    )


def bootstrap_sample(
    seed: Sequence[int], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and repeat counts of the Poisson bootstrap sample for ``seed``."""
    draws = (
        np.random.PCG64(seed).random_raw(-(-num_rows // 4)).view(np.uint16)[:num_rows]
    )
    row_ids = np.flatnonzero(draws >= int(_POISSON_CDF_BOUNDS[0]))
    return row_ids, look_up(_POISSON_LOOKUP, look_up(draws, row_ids))


@dataclass(frozen=True)
class Frontier:
    """A batch of open ``nodes`` at one tree depth, each with a row of candidate features in ``candidates``.

    A row at node ``n`` moves to ``left[n]`` if its bin for ``feature[n]`` is at most ``last_bin[n]``, and otherwise
    to ``left[n] + 1``. An unsplit node is its own left child, and its ``last_bin`` is ``MAX_BIN``.
    """

    tree_no: int
    depth: int
    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    nodes: np.ndarray
    candidates: np.ndarray

    def shape(self, bins: int) -> tuple[int, int, int, int]:
        """Return the histogram shape: (candidates, nodes, classes, bins)."""
        return self.candidates.shape[1], len(self.nodes), 2, bins

    def paths(self) -> list[np.ndarray]:
        """Return a path-to-node lookup for each top level. Bit ``k`` of a path is the branch taken at level ``k``."""
        levels = [np.zeros(1, np.intp)]
        for _ in range(min(self.depth, BIT_LEVELS)):
            left = self.left[levels[-1]]
            levels.append(np.concatenate([left, left + (left != levels[-1])]))
        return levels


class HistogramAccumulator:
    """Accumulates class histograms per frontier. A block stacks one array of bins per feature, then the labels."""

    def __init__(self, frontiers: Sequence[Frontier], bins: int) -> None:
        self._frontiers, self._bins = frontiers, bins
        self._paths = [frontier.paths() for frontier in frontiers]
        splits = [
            [
                frontier.feature[nodes] * (MAX_BIN + 1) + frontier.last_bin[nodes]
                for nodes in paths[:-1]
            ]
            for frontier, paths in zip(frontiers, self._paths, strict=True)
        ]
        self._rules = np.unique(
            np.concatenate(
                [[MAX_BIN], *(level for levels in splits for level in levels)]
            )
        )
        self._rule_numbers = [
            [np.searchsorted(self._rules, level) for level in levels]
            for levels in splits
        ]
        # Rows that reach a node outside the frontier are counted in an extra slot, which is discarded.
        shapes = (frontier.shape(bins) for frontier in frontiers)
        self._counts = [
            np.zeros((candidates, (nodes + 1) * 2 * bins), np.int32)
            for candidates, nodes, *_ in shapes
        ]

    def add(
        self, block: np.ndarray, samples: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Add a block to the histograms, given one ``bootstrap_sample`` result per frontier."""
        num_rows = block.shape[1]
        goes_right = np.zeros((len(self._rules), -(-num_rows // 64)), np.uint64)
        for bits, rule in zip(
            goes_right.view(np.uint8), self._rules.tolist(), strict=True
        ):
            feature, last_bin = divmod(rule, MAX_BIN + 1)
            bits[: -(-num_rows // 8)] = np.packbits(block[feature] > last_bin)
        cells = block[:-1] + block[-1].astype(bin_dtype(2 * self._bins)) * self._bins
        for idx, (row_ids, weights) in enumerate(samples):
            path = _compute_row_paths(goes_right, self._rule_numbers[idx])
            node = look_up(self._paths[idx][-1], look_up(path, row_ids))
            # Cast here because an unpickled dtype would put ``np.add.at`` on a much slower code path.
            self._count(idx, block, cells, node, row_ids, weights.astype(np.int32))

    def _count(
        self,
        idx: int,
        block: np.ndarray,
        cells: np.ndarray,
        node: np.ndarray,
        row_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        frontier = self._frontiers[idx]
        counts = self._counts[idx]

        def gather(matrix: np.ndarray, features: np.ndarray) -> np.ndarray:
            flat_indices = look_up(features * matrix.shape[1], node)
            flat_indices += row_ids
            return look_up(matrix.ravel(), flat_indices)

        for _ in range(BIT_LEVELS, frontier.depth):
            node = look_up(frontier.left, node) + (
                gather(block, frontier.feature) > look_up(frontier.last_bin, node)
            )
        slots = np.full(len(frontier.left), len(frontier.nodes))
        slots[frontier.nodes] = np.arange(len(frontier.nodes))
        slot_offsets = look_up(
            (slots * 2 * self._bins).astype(np.min_scalar_type(counts.shape[1])), node
        )
        for histogram, features in zip(counts, frontier.candidates.T, strict=True):
            np.add.at(
                histogram,
                (slot_offsets + gather(cells, look_up(features, slots))).astype(
                    np.intp
                ),
                weights,
            )

    def counts(self) -> list[np.ndarray]:
        return [counts[:, : -2 * self._bins] for counts in self._counts]


def _compute_row_paths(
    goes_right: np.ndarray, rules_by_level: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each row's path from the per-rule bitsets of rows that go right and each level's rule indices."""
    row_masks = np.empty((1 << len(rules_by_level), goes_right.shape[1]), np.uint64)
    row_masks[0] = ~np.uint64(0)
    path = np.zeros(goes_right.shape[1] * 64, np.uint8)
    for level, rules in enumerate(rules_by_level):
        left = row_masks[: len(rules)]
        right = row_masks[len(rules) : 2 * len(rules)]
        goes_right.take(rules, axis=0, out=right, mode="wrap")
        right &= left
        if level < len(rules_by_level) - 1:
            left ^= right
        path += np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8)) * np.uint8(
            1 << level
        )
    return path


def find_best_splits(
    counts: np.ndarray, class_weights: tuple[float, float]
) -> np.ndarray:
    """Find the split with the largest decrease in weighted Gini impurity for each node.

    Each output row holds the candidate index, the last left bin, and the normal and fraud counts of the left child
    and then the right child. The candidate index is -1 if no split reduces impurity.
    """
    left = counts.transpose(2, 1, 0, 3).cumsum(axis=3)
    right = left[..., -1:] - left
    left, right = (side.reshape(2, counts.shape[1], -1) for side in (left, right))
    left_weight, right_weight = (
        class_weights[0] * side[0] + class_weights[1] * side[1]
        for side in (left, right)
    )
    # Impurity decrease, up to a constant factor per node. It is exactly 0 when both sides have the same fraud rate.
    contrast = left[1].astype(float) * right[0] - left[0].astype(float) * right[1]
    gain = contrast**2 / np.where(contrast == 0, 1, left_weight * right_weight)
    nodes = np.arange(len(gain))
    best = gain.argmax(axis=1)
    candidate, last_bin = np.divmod(best, counts.shape[3])
    candidate[gain[nodes, best] == 0] = -1
    return np.column_stack(
        [candidate, last_bin, *left[:, nodes, best], *right[:, nodes, best]]
    )
