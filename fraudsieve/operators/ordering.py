"""Window operations that scale to groups of any size.

Spark evaluates each window partition in a single task. These operators bucket the ordering column into
ranges of roughly equal size, run the window per group and range, and carry totals across ranges. The
range boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lead, lit

from fraudsieve.runtime import get_target_parallelism

RANGE_COLUMN = "range_no"
RANGES_PER_TASK = 4
MAX_RANGES = 1 << 15
BOUNDARY_SAMPLE_FRACTION = 0.01


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Estimate boundaries that split a numeric column into ranges of similar row count, a few per task slot."""
    parallelism = get_target_parallelism(df.sparkSession)
    num_ranges = min(RANGES_PER_TASK * parallelism, MAX_RANGES)
    sample_df = (
        df.select(col(column).cast("double"))
        .sample(BOUNDARY_SAMPLE_FRACTION, seed=0)
        .coalesce(parallelism)
    )
    quantiles = sample_df.approxQuantile(
        column, [k / num_ranges for k in range(1, num_ranges)], 0.25 / num_ranges
    )
    return sorted({boundary + 0.0 for boundary in quantiles if math.isfinite(boundary)})


def with_range(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``range_no``, a bucket index that is non-decreasing in ``column``."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=RANGE_COLUMN
    ).transform(df)
    # Make the column non-nullable, or a join on it would push a null check, and so the bucket search, down to every input row.
    return bucketed.withColumn(
        RANGE_COLUMN, coalesce(col(RANGE_COLUMN).cast("int"), lit(0))
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    boundaries: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Compute running totals of ``sum_cols`` ordered by ``order_col``, which must be unique within a group.

    Adds ``<sum_col>_so_far`` (including the current row), ``<sum_col>_in_all`` (the group total) and
    ``next_<order_col>``. Rows with a null group key are dropped.
    """
    direction = desc if descending else asc
    bucketed = with_range(df, order_col, boundaries)
    partition_cols = [*group_cols, RANGE_COLUMN]

    group_window = Window.partitionBy(*group_cols).orderBy(direction(RANGE_COLUMN))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_start = (F.max if descending else F.min)(order_col).alias("opening")
    range_offsets = (
        bucketed.groupBy(*partition_cols)
        .agg(range_start, *(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *partition_cols,
            lead("opening").over(group_window).alias("next_opening"),
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"{name}_carried"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_in_all")
                for name in sum_cols
            ),
        )
    )

    local_window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    local_totals = bucketed.select(
        "*",
        lead(order_col).over(local_window).alias("next_within"),
        *(
            F.sum(name).over(running_window).alias(f"{name}_within")
            for name in sum_cols
        ),
    )
    return local_totals.join(range_offsets, partition_cols).select(
        *df.columns,
        coalesce("next_within", "next_opening").alias(f"next_{order_col}"),
        *(
            (col(f"{name}_carried") + col(f"{name}_within")).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(f"{name}_in_all" for name in sum_cols),
    )


def with_rank(
    df: DataFrame, group_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending value. Ties share a rank; null values get a null rank."""
    non_null_df = df.filter(col(value_col).isNotNull())
    value_counts = non_null_df.groupBy(group_col, value_col).agg(
        count("*").alias("ties")
    )
    ranks = running_totals(
        value_counts,
        [group_col],
        value_col,
        ["ties"],
        compute_range_boundaries(non_null_df, value_col),
        descending=True,
    ).select(
        group_col, value_col, (col("ties_so_far") - col("ties") + 1).alias(rank_col)
    )
    ranked = non_null_df.join(ranks, [group_col, value_col]).select(
        *df.columns, rank_col
    )
    return ranked.unionByName(
        df.filter(col(value_col).isNull()), allowMissingColumns=True
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending order of ``order_cols``."""
    return first_per_key(
        df, keys, [desc(name) for name in order_cols], 1, "recency"
    ).drop("recency")
