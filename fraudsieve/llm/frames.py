"""DataFrame helpers shared by the corpus operators: materialization, Arrow batch processing and skew-safe joins."""

from __future__ import annotations

import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudsieve.runtime import (
    create_scratch_dir,
    scratch_scope,
    get_target_parallelism,
    write_parquet,
)

CHUNK_BYTES = 1 << 20
MAX_BROADCAST_KEYS = 1 << 19
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 7 << 20

T = TypeVar("T")
Columns = Sequence[np.ndarray | pa.Array | list]


class AliasedTable:
    """An input DataFrame with its columns renamed by position to avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame) -> None:
        self.names = df.columns
        self.rows = df.toDF(*(f"_{position}" for position in range(len(self.names))))

    def alias(self, name: str) -> str:
        return f"_{self.names.index(name)}"

    def __getitem__(self, name: str) -> Column:
        return col(self.alias(name))

    def restore(self, rows: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns and append ``added_cols``, replacing any column of the same name in place."""
        remaining_cols = {name.lower(): name for name in added_cols}
        original_cols = [
            col(remaining_cols.pop(name.lower(), f"_{position}")).alias(name)
            for position, name in enumerate(self.names)
        ]
        return rows.select(*original_cols, *remaining_cols.values())


class BroadcastObject(Generic[T]):
    """A broadcast object of bounded size, pickled with its class so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        payload = self._broadcast.value
        if "loaded" not in payload:
            payload["loaded"] = pickle.loads(payload["pickled"])
        return payload["loaded"]


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and delete its shuffle files to free disk space."""
    return materialize_at(rows, f"{create_scratch_dir(rows.sparkSession, name)}/rows")


def materialize_with_cleanup(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    path = f"{create_scratch_dir(spark, name)}/rows"
    with scratch_scope(spark):
        return materialize_at(compute(), path)


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Like ``materialize``, but write to ``path``, which must not exist yet."""
    with enable_shuffle_cleanup(rows.sparkSession):
        return write_parquet(rows, path)


@dataclass
class _ConfOverride:
    """The reference count and original value of an overridden session config setting."""

    blocks: int = 0
    before: str | None = None
    lock: threading.Lock = field(default_factory=lambda: threading.Lock())


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config setting. If contexts overlap, the last to exit restores it."""
    state = (
        vars(spark)
        .setdefault("_held_settings", {})
        .setdefault(setting, _ConfOverride())
    )
    with state.lock:
        if not state.blocks:
            state.before = spark.conf.get(setting, None)
            spark.conf.set(setting, value)
        state.blocks += 1
    try:
        yield
    finally:
        with state.lock:
            state.blocks -= 1
            if not state.blocks:
                spark.conf.unset(setting)
                if state.before is not None:
                    spark.conf.set(setting, state.before)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files when the query finishes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that limits Arrow batches sent to Python to a few MB. Larger rows are not split.

    The JVM and the Python worker both buffer batches off-heap and retain their peak allocation for later tasks.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_KEY, str(SMALL_BATCH_BYTES))


def text_key(doc_id: Column, text: Column) -> tuple[Column, Column]:
    """Build the composite key (``doc``, ``check``), which identifies a text even if its ID is null or duplicated."""
    doc_key = coalesce(doc_id.cast("long"), xxhash64(text))
    checksum = coalesce(crc32(text.cast("binary")) - (1 << 31), lit(0)).cast("int")
    return doc_key.alias("doc"), checksum.alias("check")


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts arrays or lists to a record batch with the given schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(
        column: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return lambda columns: pa.record_batch(
        list(map(to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes (or list elements) in ``column``. Values are never split."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if hasattr(batch[column], "value_lengths")
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_func(batch[column]).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        chunk_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1)).tolist()
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_stream(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    build_batch = make_batch_builder(schema)
    return rows.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows produced by ``iter_chunks``."""
    build_batch = make_batch_builder(schema)
    return rows.mapInArrow(
        lambda batches: (
            build_batch(func(chunk)) for chunk in iter_chunks(batches, column, size)
        ),
        schema,
    )


def add_by_chunk(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str,
    size: int = CHUNK_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that ``func`` computes for each chunk and remove the input columns listed in ``drop``."""
    return add_by_slice(rows, lambda chunk: [func(chunk)], schema, column, size, drop)


def add_by_slice(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    column: str,
    size: int = CHUNK_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Like ``add_by_chunk``, but for large outputs: ``func`` yields a chunk's new columns a few rows at a time."""
    build_batch = make_batch_builder(schema)
    passthrough_fields = [field for field in rows.schema if field.name not in drop]
    passthrough_cols = [field.name for field in passthrough_fields]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, size):
            remaining = chunk.select(passthrough_cols)
            for added in map(build_batch, func(chunk)):
                input_slice = remaining.slice(0, added.num_rows)
                remaining = remaining.slice(added.num_rows)
                yield pa.record_batch(
                    [*input_slice.columns, *added.columns],
                    passthrough_cols + added.schema.names,
                )

    return rows.mapInArrow(
        append_columns, StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like ``applyInArrow``, but for many small groups: ``func`` receives a batch of complete groups and their offsets.

    Keys must be non-null integers. The caller must ensure that each group has a bounded size.
    """
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            group_offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
            pending_group = batch.slice(group_offsets[-1])
            if group_offsets[-1]:
                yield build_batch(
                    func(batch.slice(0, group_offsets[-1]), group_offsets)
                )
        if pending_group is not None and pending_group.num_rows:
            yield build_batch(
                func(pending_group, np.array([0, pending_group.num_rows]))
            )

    # Set the partition count explicitly so AQE does not coalesce compute-heavy work into a few tasks.
    partitioned_df = rows.repartition(get_target_parallelism(rows.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add a ``salt`` column by hashing ``salt_cols`` into one bucket per task slot."""
    return rows.withColumn(
        "salt",
        pmod(xxhash64(*salt_cols), lit(get_target_parallelism(rows.sparkSession))),
    )


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, using a salt to distribute hot keys across all tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted_df = with_salt(rows, salt_cols)
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Join to a narrow, materialized lookup table, broadcasting it if small and using ``join_salted`` otherwise."""
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(lookup_df), list(keys))
    return join_salted(rows, lookup_df, keys, salt_cols)


def with_group_leader(
    rows: DataFrame, keys: Sequence[str], rank: Column, salt_cols: Sequence[str]
) -> DataFrame:
    """Add the minimum ``rank`` per key as ``leader`` and the row count per key as ``members``.

    Groups are pre-aggregated by salt, so the final aggregation sees at most one row per salt of a hot key.
    """
    salted_df = with_salt(rows, salt_cols)
    partials_df = salted_df.groupBy(*keys, "salt").agg(
        F.min(rank).alias("leader"), count("*").alias("members")
    )
    window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {
            "leader": F.min("leader").over(window),
            "members": F.sum("members").over(window),
        }
    )
    return salted_df.join(totals_df, [*keys, "salt"]).drop("salt")
