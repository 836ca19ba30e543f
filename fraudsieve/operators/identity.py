"""Deterministic surrogate keys for rows without a natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from fraudsieve.functions.sqltext import quoted
from fraudsieve.runtime import get_target_parallelism

COPIES_PER_TASK = 100_000


def with_content_ids(
    df: DataFrame, id_col: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add a 64-bit hash of each row's values and its index among its duplicates.

    Ids do not depend on row order, file layout or partitioning, so seeded sampling by id is reproducible and
    duplicates are sampled independently. To avoid skew, duplicates are counted before the shuffle and large
    counts are expanded again across multiple tasks.
    """
    value_cols = [col(quoted(column)) for column in df.columns]
    copy_count = col("_copies")
    row_counts = df.groupBy(*value_cols).agg(count("*").alias("_copies"))
    chunk_starts = explode(sequence(lit(0), copy_count - 1, lit(copies_per_task)))
    chunks = row_counts.withColumn("_first", chunk_starts)
    is_skewed = copy_count > copies_per_task
    repartitioned = chunks.filter(is_skewed).repartition(
        get_target_parallelism(df.sparkSession), xxhash64(*value_cols, "_first")
    )
    copy_indices = sequence(
        "_first", least(col("_first") + copies_per_task, copy_count) - 1
    )
    indexed = (
        chunks.filter(~is_skewed)
        .union(repartitioned)
        .withColumn("_copy", explode(copy_indices))
    )
    return indexed.select(xxhash64(*value_cols, "_copy").alias(id_col), *value_cols)
