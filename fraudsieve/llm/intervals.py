"""Interval coalescing: merge two segmentations of the same bytes into groups and find the overlapping intervals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CoalescedIntervals:
    """Group assignments and overlapping pairs for two segmentations, A and B.

    Interval ``i`` of A belongs to group ``group_a[i]``. Intervals ``overlap_a[j]`` and ``overlap_b[j]`` overlap
    by at least one byte.
    """

    group_ends: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    overlap_a: np.ndarray
    overlap_b: np.ndarray
    end_together: np.ndarray


def coalesce(lengths_a: np.ndarray, lengths_b: np.ndarray) -> CoalescedIntervals:
    """Group the overlapping intervals of two segmentations with a sweep line over their start offsets.

    Lengths must be positive and have the same sum on both sides. A new group begins when an interval starts
    at or after the running maximum end offset. Within a group, each interval after the first adds one
    overlap, with the active interval on the other side.
    """
    ends_a = np.cumsum(lengths_a)
    ends_b = np.cumsum(lengths_b)
    ends = np.concatenate([ends_a, ends_b])
    starts = ends - np.concatenate([lengths_a, lengths_b])
    is_b = np.arange(len(ends)) >= len(ends_a)

    order = np.lexsort((is_b, starts))
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= max_ends[:-1]

    group_ids = np.cumsum(is_group_start) - 1
    is_b = is_b[order]
    active_a = np.cumsum(~is_b)[~is_group_start] - 1
    active_b = np.cumsum(is_b)[~is_group_start] - 1
    same_end = ends_a[active_a] == ends_b[active_b]
    return CoalescedIntervals(
        max_ends[np.roll(is_group_start, -1)],
        group_ids[~is_b],
        group_ids[is_b],
        active_a,
        active_b,
        same_end,
    )
