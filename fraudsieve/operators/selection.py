"""Exact order statistics for many columns at once, without sorting a column or moving it to a single partition.

Each target rank has a search range, initially all values in its column. Each pass builds a fine-grained histogram
of every unresolved range and narrows the range to the cell containing the rank. A rank is resolved when that
cell's min and max are equal, so ties end the search sooner. Only the histograms are shuffled.

For nine ranks in 30 columns, each pass resolves at least 12 of a double's 64 bits. At most five passes are
needed, and smoothly distributed data takes three for up to about a billion rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.kernels.cells import (
    CELL_SCHEMA,
    HIGHEST_KEY,
    LOWEST_KEY,
    KeyRange,
    count_in_cells,
    from_sort_key,
)

# Approximate limit on the histogram cells collected per pass, at 32 bytes each.
MAX_CELLS = 1 << 21


@dataclass(frozen=True)
class OrderStatistic:
    """The value at a rank and the number of values in its column that are less than or equal to it."""

    value: float
    rows_at_most: int


def _count(
    vectors: DataFrame, width: int, stretches: Sequence[KeyRange], max_cells: int
) -> dict[KeyRange, np.ndarray]:
    """Build a histogram per key range, with one (row count, min key, max key) column per cell in key order."""
    count_partition = partial(
        count_in_cells, stretches, max(max_cells // len(stretches), 4), width
    )
    by_cell = vectors.mapInArrow(count_partition, CELL_SCHEMA).groupBy(
        "stretch", "cell"
    )
    cells = (
        by_cell.agg(F.sum("rows"), F.min("low").alias("low"), F.max("high"))
        .drop("cell")
        .toArrow()
    )
    sorted_cells = cells.sort_by([("stretch", "ascending"), ("low", "ascending")])
    range_ids, *columns = (column.to_numpy() for column in sorted_cells.columns)
    return dict(
        zip(
            stretches,
            np.split(
                np.stack(columns),
                range_ids.searchsorted(range(1, len(stretches))),
                axis=1,
            ),
        )
    )


def _narrow_search_range(
    key_range: KeyRange, histogram: np.ndarray, rank: int
) -> KeyRange:
    if histogram[0].sum() != key_range.rows:
        raise RuntimeError(
            f"Expected {key_range.rows} values but found {histogram[0].sum()}; the input has changed"
        )
    cumulative_counts = key_range.below + np.cumsum(histogram[0])
    cell_index = cumulative_counts.searchsorted(rank)
    row_count, low, high = histogram[:, cell_index].tolist()
    return KeyRange(
        key_range.column,
        low,
        high,
        int(cumulative_counts[cell_index]) - row_count,
        row_count,
    )


def select_ranks(
    rows: DataFrame,
    vector: Column,
    width: int,
    row_count: int,
    ranks: Sequence[int],
    max_cells: int = MAX_CELLS,
) -> list[list[OrderStatistic]]:
    """Return the order statistics at ``ranks`` (1-based, ascending) for each vector position.

    All ``row_count`` vectors must have ``width`` elements, none null or NaN. ``max_cells`` does not affect the result.
    """
    if not all(1 <= rank <= row_count for rank in ranks):
        raise ValueError(f"Ranks must lie from 1 to {row_count}, but are {list(ranks)}")
    vectors_df = rows.select(vector.cast("array<double>").alias("vector"))
    search_ranges = {
        (column, rank): KeyRange(column, LOWEST_KEY, HIGHEST_KEY, 0, row_count)
        for column in range(width)
        for rank in ranks
    }
    while unresolved := {
        target: key_range
        for target, key_range in search_ranges.items()
        if key_range.low < key_range.high
    }:
        histograms = _count(
            vectors_df, width, sorted(set(unresolved.values())), max_cells
        )
        search_ranges |= {
            target: _narrow_search_range(key_range, histograms[key_range], target[1])
            for target, key_range in unresolved.items()
        }
    resolved = [
        [search_ranges[column, rank] for rank in ranks] for column in range(width)
    ]
    return [
        [
            OrderStatistic(
                from_sort_key(key_range.low), key_range.below + key_range.rows
            )
            for key_range in column
        ]
        for column in resolved
    ]
