"""Exact top-k maximum inner product search, with one KD-tree per shard of vectors.

Components are scaled and floored to integers, so scores and ties are deterministic across machines and
shard layouts. Queries are split into blocks the same way vectors are split into shards. Each task keeps a bounded
number of blocks in memory and streams a group of shards, carrying each query's running k-th best score from
one tree to the next. Nothing is broadcast or collected, so both sides can be arbitrarily large.

Bounding boxes prune most of a tree when the data has low intrinsic dimensionality, clusters or many duplicates. For
unrelated high-dimensional vectors they prune little, and the cost approaches one inner product per query-vector pair.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from fraudsieve.functions.sqltext import quoted
from fraudsieve.functions.vectors import all_elements_finite
from fraudsieve.llm.arrays import unpack_list_array
from fraudsieve.llm.frames import iter_chunks, map_stream, materialize
from fraudsieve.llm.kd_tree import VACANT, KdTree, TopKResults
from fraudsieve.operators.ordering import first_per_key
from fraudsieve.runtime import get_target_parallelism

# These limit per-task memory use and batch sizes. They do not affect the results.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 17
HELD_BYTES = 128 << 20
LEAF_SIZE = 256
QUERY_BATCH_SIZE = 256

# Scaled components are clipped to this magnitude so that inner products cannot overflow a double.
_MAX_MAGNITUDE = 2.0**480

_TREE_SCHEMA = "vectors int, tree binary"
_RESULT_SCHEMA = "block long, place int, query_id long, vec_id long, score long"


def _rebatch(
    batches: Iterable[pa.RecordBatch], values: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of roughly ``values`` vector components."""
    buffered, size = [], 0
    for chunk in iter_chunks(batches, "vector", max(values // 8, 1)):
        buffered.append(chunk)
        size += len(chunk["vector"].flatten()) + chunk.num_rows
        if size >= values:
            yield pa.concat_batches(buffered)
            buffered, size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _build_trees(
    scale: float, values: int, leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Build serialized KD-trees, bucketing vectors by length so that padding at most doubles a tree's size."""
    for batch in _rebatch(batches, values):
        _, length_buckets = np.frexp(batch["vector"].value_lengths().to_numpy())
        for length_bucket in np.unique(length_buckets):
            rows = batch.filter(length_buckets == length_bucket)
            bounds, components = unpack_list_array(rows["vector"])
            lengths = np.diff(bounds)
            points = np.zeros((rows.num_rows, max(lengths.max(), 1)))
            scaled = (
                components.astype(float).clip(
                    -_MAX_MAGNITUDE / scale, _MAX_MAGNITUDE / scale
                )
                * scale
            )
            points[np.arange(points.shape[1]) < lengths[:, None]] = np.floor(scaled)
            tree = KdTree.build(rows["id"].to_numpy(), points, leaf_size)
            yield [[rows.num_rows], [pickle.dumps(astuple(tree))]]


def _search_tile(
    k: int, skip_own: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Buffer the query blocks, which must arrive first, then search and discard one shard at a time."""
    query_blocks = {}
    for batch in batches:
        for is_shard, tree_id, serialized in zip(
            *(batch[name] for name in ("is_shard", "part", "tree"))
        ):
            tree = KdTree(*pickle.loads(serialized.as_buffer()))
            if not is_shard.as_py():
                query_blocks[tree_id.as_py()] = tree, TopKResults.vacant(
                    len(tree.ids), k
                )
                continue
            for block, top_k in query_blocks.values():
                for leaf in block.leaves():
                    tree.search(
                        block.points[leaf],
                        top_k[leaf],
                        block.ids[leaf] if skip_own else None,
                    )
    for tree_id, (block, top_k) in query_blocks.items():
        filled = np.nonzero(top_k.scores != VACANT)
        query_rows = filled[0]
        yield [
            np.full(len(query_rows), tree_id),
            query_rows,
            block.ids[query_rows],
            top_k.ids[filled],
            top_k.scores[filled],
        ]


@dataclass(frozen=True)
class KdIndex:
    """A materialized table with one KD-tree per row, reusable across searches."""

    trees: DataFrame
    scale: float
    count: int
    vectors: int
    size: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        scale: float = 64,
        shard_values: int = SHARD_VALUES,
        leaf_size: int = LEAF_SIZE,
    ) -> KdIndex:
        """Build an index, quantizing each component ``x`` to ``floor(scale * x)``. The vectors are not shuffled.

        Rows with a null id or vector, or with a null, NaN or infinite component, are skipped. Shorter vectors,
        including empty ones, are treated as zero-padded. Duplicate rows are indexed separately. Other
        columns are ignored regardless of name, and an empty input produces an index that returns no results.
        """
        if not scale > 0:
            raise ValueError(f"The scale must be positive, not {scale}")
        projected = rows.select(
            col(quoted(id_col)).cast("long").alias("id"),
            col(quoted(vector_col)).alias("vector"),
        )
        valid = projected.filter(
            col("id").isNotNull() & all_elements_finite(col("vector"))
        )
        total_values = valid.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
        coalesced = valid.coalesce(max(math.ceil(total_values / shard_values), 1))
        serialized_trees = map_stream(
            coalesced,
            partial(_build_trees, scale, shard_values, leaf_size),
            _TREE_SCHEMA,
        )
        trees_with_ids = serialized_trees.withColumns(
            {"part": monotonically_increasing_id(), "size": length("tree")}
        )
        trees = materialize(trees_with_ids, "kd-trees")
        totals = trees.agg(F.count("*"), F.sum("vectors"), F.sum("size")).first()
        return cls(trees, scale, *(total or 0 for total in totals))

    def _dealt(self, num_groups: int, copies: int) -> tuple[DataFrame, Column, Column]:
        """Return the trees replicated ``copies`` times, each tree's round-robin group, and each replica's index."""
        partition_id = shiftright("part", 33)
        row_index = col("part").bitwiseAND((1 << 33) - 1)
        replicated = self.trees.withColumn(
            "copy", explode(sequence(lit(0), lit(copies - 1)))
        )
        return replicated, (partition_id + row_index) % num_groups, col("copy")

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own: bool = True,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Ties are broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns them all.
        ``skip_own`` excludes vectors with the query's id. Queries are filtered and quantized as in ``build``, and
        each row is searched independently. Scores outside the 64-bit range are clamped.
        """
        if k < 1:
            raise ValueError(f"At least one result per query is needed, not {k}")
        query_blocks = KdIndex.build(
            queries, id_col, vector_col, self.scale, block_values, QUERY_BATCH_SIZE
        )
        parallelism = get_target_parallelism(queries.sparkSession)
        num_query_groups = max(
            math.ceil((query_blocks.size + 16 * k * query_blocks.vectors) / HELD_BYTES),
            1,
        )
        num_shard_groups = max(
            min(self.count, math.ceil(parallelism / num_query_groups)), 1
        )
        num_query_groups = max(
            num_query_groups, min(query_blocks.count, parallelism // num_shard_groups)
        )

        query_trees, query_group, shard_group = query_blocks._dealt(
            num_query_groups, copies=num_shard_groups
        )
        query_trees = query_trees.select(
            (query_group * num_shard_groups + shard_group).alias("tile"),
            lit(False).alias("is_shard"),
            "part",
            "tree",
        )
        shard_trees, shard_group, query_group = self._dealt(
            num_shard_groups, copies=num_query_groups
        )
        shard_trees = shard_trees.select(
            query_group * num_shard_groups + shard_group, lit(True), "part", "tree"
        )
        tiles = query_trees.union(shard_trees).repartitionById(
            num_query_groups * num_shard_groups, col("tile").cast("int")
        )
        candidates = map_stream(
            tiles.sortWithinPartitions("is_shard"),
            partial(_search_tile, k, skip_own),
            _RESULT_SCHEMA,
        )
        top_k = first_per_key(
            candidates, ["block", "place"], [desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")
