"""Examples cached on the executors as sharded matrices for iterative training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr

from fraudsieve.models.training import shuffle_deterministically
from fraudsieve.runtime import cached

BLOCK_ROWS = 1 << 16
FAN_IN = 256

_SUM_SCHEMA = "shard_no int, sums binary"
_NUMPY_TYPES = {"float": np.float32, "double": np.float64}

ShardFunction = Callable[[int, Iterator[np.ndarray]], np.ndarray]


def _pack_blocks(
    block_values: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a shard into fixed-size blocks, regardless of batch size. The last block may be smaller."""
    buffer = None
    for batch in batches:
        values = batch["numbers"].flatten().to_numpy()
        buffer = values if buffer is None else np.concatenate([buffer, values])
        while len(buffer) > block_values:
            yield pa.record_batch({"block": [buffer[:block_values].tobytes()]})
            buffer = buffer[block_values:]
    if buffer is not None:
        yield pa.record_batch({"block": [buffer.tobytes()]})


def _sum_row(shard_no: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard_no": pa.array([shard_no], pa.int32()),
            "sums": [sums.astype(float).tobytes()],
        }
    )


def _sum_in_shard_order(parts: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(part.as_buffer()) for part in parts.sort_by("shard_no")["sums"]
    )


def _sum_group(parts: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [_sum_row(parts["group_no"][0].as_py(), _sum_in_shard_order(parts))]
    )


@dataclass(frozen=True)
class Shards:
    """A cached DataFrame in which each partition is a shard and each row is a block of that shard's matrix.

    Shards and blocks are pseudo-random samples of the examples. Tasks stream their blocks one at a
    time, so a shard does not need to fit in memory.
    """

    blocks: DataFrame
    count: int
    columns: int
    element: str

    @classmethod
    @contextmanager
    def of(
        cls,
        examples: DataFrame,
        num_shards: int,
        width: int,
        *extra_cols: Column,
        element: str = "double",
        block_rows: int = BLOCK_ROWS,
    ) -> Iterator[Shards]:
        """Hash-partition the examples by ID into cached shards. A matrix row holds the features, then ``extra_cols``."""
        num_cols = width + len(extra_cols)
        values = concat(
            "features", array(*(col.cast("double") for col in extra_cols))
        ).cast(f"array<{element}>")
        shuffled_df = shuffle_deterministically(
            examples.select("row_id", values.alias("numbers")), num_shards
        )
        packed_df = shuffled_df.select("numbers").mapInArrow(
            partial(_pack_blocks, block_rows * num_cols), "block binary"
        )
        with cached(packed_df) as blocks_df:
            yield cls(blocks_df, num_shards, num_cols, element)

    def total(self, shard_fn: ShardFunction, fan_in: int = FAN_IN) -> np.ndarray:
        """Return the sum of ``shard_fn(shard_no, blocks)`` over all shards.

        Tree aggregation ensures that no process holds more than ``fan_in`` partial results. They are
        summed in shard order, so the total is bit-for-bit reproducible.
        """
        num_cols = self.columns
        dtype = _NUMPY_TYPES[self.element]

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_no = TaskContext.get().partitionId()
            buffers = (
                block.as_buffer() for batch in batches for block in batch["block"]
            )
            blocks = (
                np.frombuffer(buffer, dtype).reshape(-1, num_cols) for buffer in buffers
            )
            yield _sum_row(shard_no, shard_fn(shard_no, blocks))

        partials_df = self.blocks.mapInArrow(process_shard, _SUM_SCHEMA)
        num_partials = self.count
        while num_partials > fan_in:
            grouped = partials_df.withColumn(
                "group_no", expr(f"shard_no div {fan_in}")
            ).groupBy("group_no")
            partials_df = grouped.applyInArrow(_sum_group, _SUM_SCHEMA)
            num_partials = math.ceil(num_partials / fan_in)
        return _sum_in_shard_order(partials_df.toArrow())
