"""Deterministic train/test splits.

Rows whose key hashes below a cutoff form the training split. Once the cutoff is known,
the split is a simple filter, so the input never needs sorting.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, substring, when

from fraudsieve.functions.hashing import HASH_DIGITS, seeded_hash
from fraudsieve.operators.weights import ClassBalance

TRAIN_FRACTION = 0.8
SEED = 42

MAX_CELLS = 1 << 22
SEARCH_SIGMAS = 6

_HASH_SPACE_SIZE = 16**HASH_DIGITS
OUTER_CELLS = _BEFORE_ALL, _PAST_ALL = "", "g"


def _format_hash(hash_value: int) -> str:
    return (
        f"{hash_value:0{HASH_DIGITS}x}" if hash_value < _HASH_SPACE_SIZE else _PAST_ALL
    )


@dataclass(frozen=True)
class Split:
    """A hash-based split that assigns rows with a hash below ``cut`` to the training set."""

    cut: str
    seed: int

    def is_train(self, key: Column) -> Column:
        return seeded_hash(key, self.seed) < self.cut

    def side(self, key: Column) -> Column:
        """Return the split name for each row: ``train`` or ``test``."""
        return when(self.is_train(key), "train").otherwise("test")


@dataclass(frozen=True)
class ExactSplit(Split):
    """A split of a specific dataset, with its total row count and training class counts."""

    row_count: int
    train_balance: ClassBalance


def train_size(row_count: int, fraction: float = TRAIN_FRACTION) -> int:
    """Return ``fraction`` of ``row_count``, rounded to the nearest integer."""
    return round(Fraction(str(fraction)) * row_count)


def stable_split(fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Split:
    """Return a split that assigns approximately ``fraction`` of the rows to training.

    A row's assignment depends only on its key, so it does not change as the table grows.
    """
    return Split(_format_hash(int(Fraction(str(fraction)) * _HASH_SPACE_SIZE)), seed)


def exact_split(
    rows: DataFrame,
    key: Column,
    label: Column,
    about_rows: int | None = None,
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    max_cells: int = MAX_CELLS,
    first_pass: Callable[[Callable[[Column], Column]], pa.Table] | None = None,
) -> ExactSplit:
    """Find a split with exactly ``train_size`` training rows, and count them by class. Keys must be unique.

    Hashes are uniform, so the cutoff lies near ``fraction`` of the hash range. One pass counts the rows in
    narrow buckets around that point. The cutoff is the upper bound of the bucket where the cumulative count
    reaches the target size. If the target falls inside a bucket, the search repeats within that bucket.
    The split is not stratified by label.

    ``about_rows`` is a row count estimate that avoids an initial count; a poor estimate adds passes, but the
    result is still exact. A caller that already scans the rows can supply ``first_pass``, which takes a function
    mapping a hash to its bucket and returns a table of ``cell``, ``rows`` and ``frauds``.
    """
    hashes = rows.select(seeded_hash(key, seed).alias("hash"), label.alias("label"))
    about_rows = rows.count() if about_rows is None else about_rows
    margin = SEARCH_SIGMAS * math.sqrt(fraction * (1 - fraction) / max(about_rows, 1))
    low, high = int(max(fraction - margin, 0) * _HASH_SPACE_SIZE), int(
        min(fraction + margin, 1) * _HASH_SPACE_SIZE
    )
    row_count = None
    while True:
        unused_digits = next(
            digits
            for digits in range(HASH_DIGITS)
            if (high - low) // 16**digits < max_cells
        )
        bucket_fn = partial(_hash_bucket, low, high, HASH_DIGITS - unused_digits)
        count_buckets = (
            first_pass
            if first_pass and row_count is None
            else partial(count_cells, hashes)
        )
        buckets = count_buckets(bucket_fn).sort_by("cell")
        bucket_sizes = buckets["rows"].to_numpy()
        if row_count not in (None, bucket_sizes.sum()):
            raise RuntimeError(
                f"The input no longer has {row_count} rows; it changed while being split"
            )
        row_count = int(bucket_sizes.sum())
        cumulative = np.cumsum(bucket_sizes)
        target_size = train_size(row_count, fraction)
        if not target_size:
            return ExactSplit(_BEFORE_ALL, seed, row_count, ClassBalance(0, 0))
        cutoff_idx = int(np.searchsorted(cumulative, target_size))
        low, high = _bucket_bounds(buckets["cell"][cutoff_idx].as_py(), low, high)
        if cumulative[cutoff_idx] == target_size or high - low == 1:
            frauds = int(buckets["frauds"].to_numpy()[: cutoff_idx + 1].sum())
            return ExactSplit(
                _format_hash(high),
                seed,
                row_count,
                ClassBalance(int(cumulative[cutoff_idx]) - frauds, frauds),
            )


def _hash_bucket(low: int, high: int, digits: int, value: Column) -> Column:
    """Bucket hashes in ``[low, high)`` by prefix, with an underflow and an overflow bucket. Preserves hash order."""
    return (
        when(value < _format_hash(low), _BEFORE_ALL)
        .when(value >= _format_hash(high), _PAST_ALL)
        .otherwise(substring(value, 1, digits))
    )


def count_cells(hashes: DataFrame, cell_of: Callable[[Column], Column]) -> pa.Table:
    """Count ``rows`` and ``frauds`` per hash bucket (``cell``) in a DataFrame of ``hash`` and ``label``."""
    frauds = count_if(col("label") == 1).alias("frauds")
    return (
        hashes.groupBy(cell_of(col("hash")).alias("cell"))
        .agg(count("*").alias("rows"), frauds)
        .toArrow()
    )


def _bucket_bounds(bucket: str, low: int, high: int) -> tuple[int, int]:
    if bucket == _BEFORE_ALL:
        return 0, low
    if bucket == _PAST_ALL:
        return high, _HASH_SPACE_SIZE
    width = 16 ** (HASH_DIGITS - len(bucket))
    return max(int(bucket, 16) * width, low), min((int(bucket, 16) + 1) * width, high)


def exclude_sampled(rows: DataFrame, sample_df: DataFrame, key: str) -> DataFrame:
    """Return the rows not in the sample, using an anti join on ``key``. Duplicates with a different key are kept."""
    return rows.join(sample_df.select(key), key, "left_anti")
