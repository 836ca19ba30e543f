"""A KD-tree for best-first maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from fraudsieve.llm.arrays import ranges

# The minimum int64 value is the sentinel score for an empty result slot.
VACANT = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Integer sums and products below this limit are exact in float64.
EXACT_INTEGER_LIMIT = 2.0**53


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the narrowest dtype that fits, falling back to float64 beyond int32."""
    max_abs = np.abs(values).max()
    valid_dtypes = (
        dtype
        for dtype in (np.int8, np.int16, np.int32)
        if max_abs <= np.iinfo(dtype).max
    )
    return values.astype(next(valid_dtypes, float))


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Where float64 could lose precision, use Python integers and clamp to int64."""
    may_lose_precision = np.abs(queries) @ np.abs(points).T >= EXACT_INTEGER_LIMIT
    scores = np.where(may_lose_precision, 0, queries @ points.T).astype(np.int64)
    for row, column in zip(*np.nonzero(may_lose_precision)):
        exact_score = sum(
            int(left) * int(right) for left, right in zip(queries[row], points[column])
        )
        scores[row, column] = max(-HIGHEST, min(exact_score, HIGHEST))
    return scores


@dataclass(frozen=True)
class TopKResults:
    """The running top-k ``scores`` and ``ids`` for each query, in descending score order. Updated in place."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def vacant(cls, num_queries: int, k: int) -> TopKResults:
        return cls(
            np.full((num_queries, k), VACANT), np.full((num_queries, k), HIGHEST)
        )

    def __getitem__(self, query_slice: slice) -> TopKResults:
        return TopKResults(self.scores[query_slice], self.ids[query_slice])

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates that outrank their query's k-th result, breaking ties by lower ID."""
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[query_indices, -1]
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top-k results. Candidates must be sorted by query index."""
        unique_queries, counts = np.unique(query_indices, return_counts=True)
        k = self.scores.shape[1]
        merged = TopKResults.vacant(len(unique_queries), k + counts.max(initial=0))
        merged.scores[:, :k], merged.ids[:, :k] = (
            self.scores[unique_queries],
            self.ids[unique_queries],
        )
        slots = np.repeat(np.arange(len(unique_queries)), counts), ranges(
            np.full(len(unique_queries), k), counts
        )
        merged.scores[slots], merged.ids[slots] = scores, ids
        top_k_indices = np.lexsort((merged.ids, ~merged.scores))[:, :k]
        self.scores[unique_queries] = np.take_along_axis(
            merged.scores, top_k_indices, 1
        )
        self.ids[unique_queries] = np.take_along_axis(merged.ids, top_k_indices, 1)


@dataclass(frozen=True)
class KdTree:
    """An array-backed KD-tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Node ``n`` covers the points from ``spans[n, 0]`` to ``spans[n, 1]``. ``lows`` and ``highs`` are the corners
    of each node's minimum bounding box.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree by splitting at the median of the widest dimension until no leaf exceeds ``leaf_size``.

        Requires at least one point.
        """
        ids, points = ids.copy(), points.astype(float)
        num_internal_nodes = (
            1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        ) - 1
        spans, boxes = [(0, len(ids))], []
        for node in range(2 * num_internal_nodes + 1):
            start, stop = spans[node]
            node_ids = ids[start:stop]
            node_points = points[start:stop]
            low, high = node_points.min(0), node_points.max(0)
            boxes.append((low, high, node_ids.min()))
            if node < num_internal_nodes:
                order = np.lexsort((node_ids, node_points[:, np.argmax(high - low)]))
                node_ids[:], node_points[:] = node_ids[order], node_points[order]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        lows, highs, min_ids = map(np.array, zip(*boxes))
        return cls(
            ids,
            _downcast(points),
            np.array(spans),
            _downcast(lows),
            _downcast(highs),
            min_ids,
        )

    def leaves(self) -> list[slice]:
        return [slice(*span) for span in self.spans[len(self.spans) // 2 :]]

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKResults,
        barred_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` in place with this tree's best matches and return the number of query-point pairs scored.

        Queries traverse the tree as a batch, always expanding the frontier node with the best mean upper bound.
        A query prunes any node whose bound cannot beat its k-th result, even if that result came from another tree.
        """
        num_dims = min(queries.shape[1], self.points.shape[1])
        queries = queries[:, :num_dims].astype(float)
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        corners = np.hstack([self.highs[:, :num_dims], self.lows[:, :num_dims]]).astype(
            float
        )
        magnitudes = np.abs(queries_by_sign) @ np.tile(
            np.abs(corners[0]).reshape(2, -1).max(0), 2
        )
        error_margin = np.where(
            magnitudes < EXACT_INTEGER_LIMIT,
            0,
            magnitudes * (4 * num_dims / EXACT_INTEGER_LIMIT),
        )

        def compute_upper_bounds(nodes: list[int], active: np.ndarray) -> np.ndarray:
            return np.maximum(
                corners[nodes] @ queries_by_sign[active].T + error_margin[active],
                VACANT / 2,
            )

        query_indices = np.arange(len(queries))
        (root_bounds,) = compute_upper_bounds([0], query_indices)
        frontier = [(0.0, 0, query_indices, root_bounds)]
        num_scored = 0
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[top_k.beaten_by(active, bounds, self.least_ids[node])]
            if not len(active):
                continue
            if node < len(self.spans) // 2:
                children = [2 * node + 1, 2 * node + 2]
                for child, bounds in zip(
                    children, compute_upper_bounds(children, active)
                ):
                    heapq.heappush(
                        frontier,
                        (np.mean(root_bounds[active] - bounds), child, active, bounds),
                    )
                continue
            leaf_slice = slice(*self.spans[node])
            points = self.points[leaf_slice, :num_dims].astype(float)
            scores = (
                _exact_inner_products(queries[active], points)
                if error_margin[active].any()
                else queries[active] @ points.T
            )
            rows, columns = np.nonzero(
                scores >= top_k.scores[active, -1:].astype(scores.dtype)
            )
            candidates = (
                active[rows],
                scores[rows, columns].astype(np.int64),
                self.ids[leaf_slice][columns],
            )
            is_accepted = top_k.beaten_by(*candidates)
            if barred_ids is not None:
                is_accepted &= candidates[2] != barred_ids[candidates[0]]
            top_k.admit(*(column[is_accepted] for column in candidates))
            num_scored += scores.size
        return num_scored
