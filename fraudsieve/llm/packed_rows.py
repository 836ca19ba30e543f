"""DataFrames of packed integer arrays, for counts that are too numerous to store one per row."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from fraudsieve.llm.arrays import run_offsets
from fraudsieve.llm.frames import map_stream, enable_shuffle_cleanup
from fraudsieve.runtime import create_scratch_dir, get_target_parallelism
from fraudsieve.sources.files import Files

BATCH_BYTES = 4 << 20
CELLS_PER_ROW = 1 << 20

# HEAD and MOVES rows sort first within a block. A CELLS row holds indices into a flat array and the counts to add.
PACKED_ROW_SCHEMA = "block int, other int, side int, data binary"
HEAD, MOVES, LEFT, RIGHT, CELLS = range(5)

Arrays = list[np.ndarray]
Row = tuple[int, int, int, Arrays]


def serialize_arrays(arrays: Arrays) -> bytes:
    min_max_dtypes = (
        map(np.min_scalar_type, (array.min(initial=0), array.max(initial=0)))
        for array in arrays
    )
    return pickle.dumps(
        [
            array.astype(np.result_type(*dtypes))
            for array, dtypes in zip(arrays, min_max_dtypes)
        ]
    )


def deserialize_arrays(data: bytes) -> Arrays:
    return [array.astype(np.int64) for array in pickle.loads(data)]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for *keys, data in zip(
            *batch.drop_columns("data").to_pydict().values(), batch["data"]
        ):
            yield *keys, deserialize_arrays(data.as_buffer())


def batch_by_size(
    items: Iterable, size_func: Callable, target_size: int
) -> Iterator[list]:
    """Group items into batches, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_func(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def partition_by_block(
    target_blocks: np.ndarray, source_block: int, arrays: Arrays
) -> Iterator[Row]:
    """Partition the array elements by target block and yield one row per block."""
    order = np.argsort(
        target_blocks.astype(np.min_scalar_type(target_blocks.max(initial=0))),
        kind="stable",
    )
    for start, stop in itertools.pairwise(
        run_offsets(np.diff(target_blocks[order], prepend=-1))
    ):
        yield int(target_blocks[order[start]]), source_block, LEFT, [
            array[order[start:stop]] for array in arrays
        ]


def make_cell_counts_row(block: int, cells: np.ndarray, counts: np.ndarray) -> Row:
    totals = np.bincount(cells, counts)
    nonzero_cells = np.flatnonzero(totals != 0)
    return block, 0, CELLS, [nonzero_cells, totals[nonzero_cells].astype(np.int64)]


def map_rows(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[Row]]
) -> DataFrame:
    def apply_and_serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = ((*keys, serialize_arrays(arrays)) for *keys, arrays in func(batches))
        for row_batch in batch_by_size(rows, lambda row: len(row[-1]), BATCH_BYTES):
            yield [list(column) for column in zip(*row_batch)]

    return map_stream(df, apply_and_serialize, PACKED_ROW_SCHEMA)


@dataclass(frozen=True)
class BlockPartitioning:
    """The number of blocks, and the number of ``parts`` that each skewed block is split into."""

    count: int
    parts: Mapping[int, int]

    def each(
        self, df: DataFrame, func: Callable[[Row, Iterator[Row]], Iterator[Row]]
    ) -> DataFrame:
        """Call ``func`` per part with the block's first row (replicated to all parts) and an iterator over the rest."""

        def process_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
            for _, group in itertools.groupby(iter_rows(batches), lambda row: row[:2]):
                rows = (row[1:] for row in group)
                yield from func(next(rows), rows)

        map_entries = ", ".join(
            f"{block}, {num_parts}" for block, num_parts in self.parts.items()
        )
        num_parts_expr = (
            f"coalesce(map({map_entries})[block], 1)" if map_entries else "1"
        )
        # Salt by task rather than by row, since a retried task may batch its counts differently.
        salt_expr = f"pmod(hash(task, other), {num_parts_expr})"
        part_col = expr(
            f"explode(if(side <= {MOVES}, sequence(0, {num_parts_expr} - 1), array({salt_expr}))) AS part"
        )
        num_partitions = min(
            get_target_parallelism(df.sparkSession),
            4 * (self.count + sum(self.parts.values())),
        )
        salted_df = df.withColumn("task", spark_partition_id()).select(
            part_col, *df.columns
        )
        sorted_df = salted_df.repartition(
            num_partitions, "block", "part"
        ).sortWithinPartitions("block", "part", "side")
        return map_rows(sorted_df, process_parts)


@dataclass(frozen=True)
class MaterializedRows:
    """Rows written to a dedicated scratch directory, partitioned by ``side`` so each side can be read separately."""

    folder: str
    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, name: str) -> MaterializedRows:
        spark = df.sparkSession
        scratch_dir = create_scratch_dir(df.sparkSession, name)
        with enable_shuffle_cleanup(spark):
            df.write.partitionBy("side").parquet(f"{scratch_dir}/rows")
        return cls(
            scratch_dir,
            spark.read.schema(PACKED_ROW_SCHEMA)
            .parquet(f"{scratch_dir}/rows")
            .select(df.columns),
        )

    def side(self, side: int) -> DataFrame:
        return self.rows.filter(col("side") == side)

    def cell_totals(self, *shape: int) -> np.ndarray:
        """Sum the CELLS rows into a dense array, aggregating first within each task and then by cell range."""
        num_cells = int(np.prod(shape))

        def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
            totals = np.zeros(num_cells, np.int64)
            for *_, (cells, counts) in iter_rows(batches):
                totals[cells] += counts
            nonzero_cells = np.flatnonzero(totals != 0)
            yield from partition_by_block(
                nonzero_cells // CELLS_PER_ROW,
                0,
                [nonzero_cells, totals[nonzero_cells]],
            )

        partial_sums = map_rows(self.side(CELLS), sum_counts).repartitionById(
            num_cells // CELLS_PER_ROW + 1, "block"
        )
        result = np.zeros(num_cells)
        for *_, (cells, counts) in iter_rows(
            map_rows(partial_sums, sum_counts).toArrow().to_batches()
        ):
            result[cells] = counts
        return result.reshape(shape)

    def discard(self) -> None:
        Files(self.rows.sparkSession).remove_folder(self.folder)
