"""Read CSV files with a header row.

A large file is read in parallel, one block per task. Per-block row counts give each block its starting
offset, so row numbers do not depend on how the files were split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from fraudsieve.functions.sqltext import quoted
from fraudsieve.operators.lookups import look_up
from fraudsieve.runtime import checkpoint_to_scratch
from fraudsieve.sources.tables import MAX_BYTES_PER_TRIGGER

# The lookup table stores four numbers per block. At Spark's default 128 MB per block, this limit covers 256 TB.
MAX_BROADCAST_BLOCKS = 2_000_000


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, key_col: str = "row_id"
) -> DataFrame:
    """Read well-formed CSV files with arbitrary columns, inferring the schema unless one is given.

    If ``key_col`` is missing, it is added as a 1-based row number, with files ordered by name. The result is
    checkpointed as Parquet in scratch storage to avoid reparsing the text. Reading fails if a file's header
    has different columns or a different column order.
    """
    options = {
        "header": True,
        "inferSchema": schema is None,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df = spark.read.csv(path, schema=schema, **options)
    if key_col in df.columns:
        return checkpoint_to_scratch(df, "csv")
    return with_row_numbers(df).select(
        col("_number").alias(key_col), *map(quoted, df.columns)
    )


def with_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Materialize a file scan and add ``_file``, ``_number_in_file`` and the global row number ``_number``."""
    return _assign_row_numbers(_materialize_scan(scan_df))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    ``line_id`` is sequential across files in name order, so it is unique and stays the same if the directory moves.
    """
    return _select_numbered_lines(
        _materialize_scan(spark.read.text(path)), col("_number")
    )


def stream_text(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files as they arrive. Use ``number_batch_lines`` to number the lines of each micro-batch."""
    return _with_block_metadata(
        spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).text(path)
    )


def number_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Number the lines of a micro-batch.

    No checkpoint is needed: a micro-batch contains whole files and its block boundaries are stable across reads.
    ``line_id`` is a hash of the file and line number, so that IDs also differ across micro-batches.
    """
    return _select_numbered_lines(
        _with_scan_order_id(batch_df), xxhash64("_file", "_number_in_file")
    )


def _with_block_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_block": col("_metadata.file_block_start"),
        }
    )


def _with_scan_order_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_read_no", monotonically_increasing_id())


def _materialize_scan(df: DataFrame) -> DataFrame:
    """Checkpoint the scan. Block size depends on the available executors, so a second read could split differently."""
    return checkpoint_to_scratch(_with_scan_order_id(_with_block_metadata(df)), "csv")


def _assign_row_numbers(df: DataFrame) -> DataFrame:
    """Add the 1-based row numbers ``_number`` (global) and ``_number_in_file``, sorting only one row per block."""
    blocks_df = df.groupBy("_file", "_block").agg(
        F.min("_read_no").alias("first"), count("*").alias("rows")
    )
    windows = {
        "_number": Window.orderBy("_file", "_block"),
        "_number_in_file": Window.partitionBy("_file").orderBy("_block"),
    }
    block_starts = [
        (F.sum("rows").over(window) - col("rows") + 1, name)
        for name, window in windows.items()
    ]
    file_id = xxhash64("_file").alias("_file_id")
    offsets_df = blocks_df.select(
        file_id,
        "_block",
        *((start - col("first")).alias(name) for start, name in block_starts),
    )
    joined_df = look_up(
        df.select("*", file_id),
        offsets_df,
        ["_file_id", "_block"],
        "_read_no",
        max_broadcast_rows=MAX_BROADCAST_BLOCKS,
    )
    return joined_df.withColumns(
        {name: col("_read_no") + col(name) for name in windows}
    )


def _select_numbered_lines(text_df: DataFrame, line_id: Column) -> DataFrame:
    return _assign_row_numbers(text_df).select(
        line_id.alias("line_id"),
        col("_file").alias("file_name"),
        col("_number_in_file").alias("line_no"),
        col("value").alias("line_text"),
    )
