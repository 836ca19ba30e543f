"""Job runtime helpers: scratch directories, caching, concurrency and size-limited collects."""

from __future__ import annotations

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudsieve.sources.files import Files, get_input_size

# An input of at most this size per core is cheap to shuffle, and may have too few row groups to split.
SMALL_INPUT_BYTES_PER_CORE = 16 << 20
MIN_BYTES_PER_TASK = 256 << 10


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory under ``spark.checkpoint.dir``, deleted when its ``scratch_scope`` or the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudsieve-"))
        checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = Files(spark).make_temporary_folder(
        checkpoint_dir, f"{prefix}-{uuid.uuid4().hex}"
    )
    if scopes := _get_open_scopes(spark):
        scopes[-1].append(scratch_dir)
    return scratch_dir


def _get_open_scopes(spark: SparkSession) -> list[list[str]]:
    """Return the directories created in each of this thread's open scopes, outermost first."""
    thread_state = vars(spark).setdefault("_scratch_scopes", threading.local())
    return vars(thread_state).setdefault("open", [])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories this thread creates inside the block on exit, including on error.

    Data needed after the block must be written to a directory created before it. Other threads are unaffected.
    """
    scopes, fs = _get_open_scopes(spark), Files(spark)
    scopes.append([])
    try:
        yield
    finally:
        for scratch_dir in scopes.pop():
            fs.remove_folder(scratch_dir)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so that downstream steps do not recompute it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_to_scratch(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize the DataFrame in shared scratch storage, which survives executor loss."""
    return write_parquet(rows, f"{create_scratch_dir(rows.sparkSession, prefix)}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Partitions lost with an executor are recomputed."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], max_workers: int = 4
) -> list[Any]:
    """Run independent steps concurrently so straggler tasks do not idle the cluster. Return results in input order.

    A failed step does not cancel the others: the first error is raised after all finish. An interrupt cancels
    pending steps.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        except (KeyboardInterrupt, SystemExit):
            pool.shutdown(cancel_futures=True)
            raise


def sharing_cache(rows: DataFrame, steps: Sequence[Callable[[], Any]]) -> list[Any]:
    """Run steps that all read ``rows``. The first runs alone to populate the cache and avoid duplicate computation."""
    with cached(rows):
        return [steps[0](), *run_concurrently(rows.sparkSession, steps[1:])]


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the larger of default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files before expensive per-row work. Larger inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, size_bytes = get_input_size(df)
    num_partitions = min(num_cores, math.ceil(size_bytes / MIN_BYTES_PER_TASK))
    is_small = (
        num_files < num_cores and size_bytes <= num_cores * SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(num_partitions) if is_small and num_partitions > 1 else df


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if there are more than ``max_rows``."""
    head = rows.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def create_arrow_table(rows: Iterable[tuple], schema: str | StructType) -> pa.Table:
    """Create an Arrow table from a small set of local rows and a Spark schema."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small set of local rows. Uses Arrow, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)
