"""Level-wise, histogram-based random forest training, with one Spark job per level across all trees.

Examples are binned once, to one byte per feature, and cached in blocks. In each job, tasks build histograms for the
open nodes, the histograms are shuffled by tree and summed, and only the best splits are collected to the driver.
Counts are integers and sampling depends on a row's position in ID order, so every cluster produces the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from fraudsieve.kernels.histograms import (
    MAX_BIN,
    Frontier,
    HistogramAccumulator,
    find_best_splits,
    assign_bins,
    bin_dtype,
    bootstrap_sample,
    compute_cut_points,
)
from fraudsieve.kernels.lists import as_matrix
from fraudsieve.models.training import TrainingSet, shard_count
from fraudsieve.runtime import cached

# As in Spark ML, bin edges are quantiles of a sample. Every row is then binned and counted.
QUANTILE_ROWS_PER_CLASS = 10_000
# Small enough for a block and its working arrays to fit in the CPU cache.
BLOCK_ROWS = 1 << 15
ROWS_PER_TASK = 1_500_000
# Maximum histogram cells per task, at four bytes each. Larger levels are split across multiple jobs.
MAX_CELLS = 1 << 24


def _compute_bin_edges(train: TrainingSet, bins: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's bin edges from sample quantiles, weighting both classes equally."""
    sample_size = 2 * max(QUANTILE_ROWS_PER_CLASS, bins * bins)
    class_count = when(col("label") == 1, train.balance.frauds).otherwise(
        train.balance.normals
    )
    id_hash, row_hash = (
        (xxhash64(lit(seed), *columns) / 2.0**64 + 0.5) * class_count
        for columns in (["row_id"], ["row_id", "features"])
    )
    # Sampling by ID avoids computing features for most rows, but is biased when many IDs are null or duplicated.
    sample = (
        train.examples.filter(id_hash < sample_size)
        .orderBy(id_hash, "label", "features")
        .limit(sample_size)
        .toArrow()
    )
    if len(sample["row_id"].unique()) < sample_size // 4:
        sample = (
            train.examples.orderBy(row_hash, "label", "features")
            .limit(sample_size)
            .toArrow()
        )
    labels = sample["label"].to_numpy()
    weights = 1 / np.bincount(labels)[labels]
    features = as_matrix(sample["features"].combine_chunks(), train.width)
    return [compute_cut_points(column, weights, bins) for column in features.T]


def _bin_features(
    cuts: Sequence[np.ndarray], dtype: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = as_matrix(batch["features"], len(cuts))
        if len(features) != len(batch) or not np.isfinite(features).all():
            raise ValueError(f"Every example needs {len(cuts)} finite features")
        binned = np.empty((len(batch), len(cuts) + 1), dtype)
        for index, (edges, column) in enumerate(zip(cuts, features.T, strict=True)):
            binned[:, index] = assign_bins(edges, column, dtype)
        binned[:, -1] = batch["label"].to_numpy()
        rows = pa.Array.from_buffers(
            pa.binary(binned.strides[0]), len(batch), [None, pa.py_buffer(binned)]
        )
        yield pa.record_batch(
            {"row_id": batch["row_id"], "bins": rows.cast(pa.binary())}
        )


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a shard into numbered, fixed-size blocks, regardless of batch size. The last block may be smaller."""
    buffer = b""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        buffer += b"".join(batch["bins"].to_numpy(zero_copy_only=False))
        while len(buffer) > block_bytes:
            yield pa.record_batch(
                {"block_id": [block_id], "block": [buffer[:block_bytes]]}
            )
            buffer = buffer[block_bytes:]
            block_id = block_id + 1
    if buffer:
        yield pa.record_batch({"block_id": [block_id], "block": [buffer]})


def _blocks(train: TrainingSet, cuts: Sequence[np.ndarray], dtype: type) -> DataFrame:
    """Pack binned rows into deterministic blocks, partitioned evenly over full waves of tasks."""
    examples = train.examples.select("row_id", "features", "label")
    rows = train.balance.rows
    cores = examples.sparkSession.sparkContext.defaultParallelism
    id_type = examples.schema["row_id"].dataType
    binned_df = examples.mapInArrow(
        partial(_bin_features, cuts, dtype),
        f"row_id {id_type.simpleString()}, bins binary",
    )
    sorted_df = (
        binned_df.repartition(shard_count(rows), "row_id")
        .sortWithinPartitions("row_id", "bins")
        .select("bins")
    )
    block_bytes = BLOCK_ROWS * (train.width + 1) * np.dtype(dtype).itemsize
    packed_df = sorted_df.mapInArrow(
        partial(_pack_blocks, block_bytes), "block_id long, block binary"
    )
    num_tasks = cores * math.ceil(rows / (cores * ROWS_PER_TASK))
    return packed_df.repartitionById(
        num_tasks,
        expr(f"int((shiftright(block_id, 32) + block_id % {1 << 32}) % {num_tasks})"),
    )


def _count(
    frontiers: Sequence[Frontier],
    width: int,
    bins: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulator = HistogramAccumulator(frontiers, bins)
    for batch in batches:
        for block_id, serialized in zip(
            batch["block_id"].to_pylist(), batch["block"], strict=True
        ):
            block = (
                np.frombuffer(serialized.as_buffer(), bin_dtype(bins))
                .reshape(-1, width + 1)
                .T.copy()
            )
            rng_keys = (
                (seed, frontier.tree_no, 1, *divmod(block_id, 1 << 32))
                for frontier in frontiers
            )
            accumulator.add(
                block, (bootstrap_sample(key, block.shape[1]) for key in rng_keys)
            )
    for frontier_idx, counts in enumerate(accumulator.counts()):
        yield pa.record_batch(
            {
                "number": pa.array([frontier_idx], pa.int32()),
                "counts": [counts.tobytes()],
            }
        )


def _choose_splits(
    shapes: Sequence[tuple[int, ...]],
    class_weights: tuple[float, float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    histograms = {}
    for batch in batches:
        for frontier_idx, counts in zip(
            batch["number"].to_pylist(), batch["counts"], strict=True
        ):
            if frontier_idx not in histograms:
                histograms[frontier_idx] = np.zeros(shapes[frontier_idx], np.int64)
            histograms[frontier_idx] += np.frombuffer(
                counts.as_buffer(), np.int32
            ).reshape(shapes[frontier_idx])
    for frontier_idx, counts in histograms.items():
        yield pa.record_batch(
            {
                "number": [frontier_idx],
                "splits": [find_best_splits(counts, class_weights).tobytes()],
            }
        )


class _Tree:
    """A partially grown tree with nodes in level order. ``open`` holds the impure nodes that may still be split."""

    def __init__(self, tree_no: int) -> None:
        self.tree_no = tree_no
        self.open = np.zeros(1, np.intp)
        self.feature = np.zeros(1, np.intp)
        self.last_bin = np.full(1, MAX_BIN)
        self.left = np.zeros(1, np.intp)
        self.counts = np.zeros((1, 2), np.int64)

    def take_frontiers(
        self, depth: int, width: int, seed: int, max_nodes: int
    ) -> Iterator[Frontier]:
        """Clear ``open`` and yield its nodes as frontiers, with randomly sampled candidate features."""
        nodes, self.open = self.open, self.open[:0]
        random_keys = np.random.default_rng((seed, self.tree_no, 0, depth)).random(
            (len(nodes), width)
        )
        candidates = random_keys.argsort(axis=1)[:, : math.isqrt(width)].copy()
        split_rules = self.feature.copy(), self.last_bin.copy(), self.left.copy()
        for start in range(0, len(nodes), max_nodes):
            chunk = slice(start, start + max_nodes)
            yield Frontier(
                self.tree_no, depth, *split_rules, nodes[chunk], candidates[chunk]
            )

    def split(self, frontier: Frontier, splits: np.ndarray) -> None:
        split_counts = splits[:, 2:].reshape(-1, 2, 2)
        has_gain = splits[:, 0] >= 0
        self.counts[frontier.nodes] = split_counts.sum(axis=1)
        parents = frontier.nodes[has_gain]
        child_counts = split_counts[has_gain].reshape(-1, 2)
        children = len(self.left) + np.arange(len(child_counts))
        self.feature[parents] = frontier.candidates[has_gain, splits[has_gain, 0]]
        self.last_bin[parents], self.left[parents] = splits[has_gain, 1], children[::2]
        self.feature = np.append(self.feature, np.zeros_like(children))
        self.last_bin = np.append(self.last_bin, np.full_like(children, MAX_BIN))
        self.left, self.counts = np.append(self.left, children), np.concatenate(
            [self.counts, child_counts]
        )
        self.open = np.append(self.open, children[child_counts.all(axis=1)])

    def to_table(
        self, thresholds: np.ndarray, class_weights: tuple[float, float]
    ) -> pa.Table:
        node_ids = np.arange(len(self.left), dtype=np.int32)
        is_split = self.left != node_ids
        return pa.table(
            {
                "tree_no": np.full_like(node_ids, self.tree_no),
                "node_no": node_ids,
                "feature_pos": np.where(is_split, self.feature + 1, 0).astype(np.int32),
                "split_at": np.where(
                    is_split, thresholds[self.feature, self.last_bin * is_split], 0.0
                ),
                "left_no": np.where(is_split, self.left, -1).astype(np.int32),
                "right_no": np.where(is_split, self.left + 1, -1).astype(np.int32),
                "normal_weight": self.counts[:, 0] * class_weights[0],
                "fraud_weight": self.counts[:, 1] * class_weights[1],
            }
        )


def _batch_frontiers(
    frontiers: Sequence[Frontier], max_nodes: int
) -> Iterator[list[Frontier]]:
    batch, node_count = [], 0
    for frontier in frontiers:
        if node_count + len(frontier.nodes) > max_nodes:
            yield batch
            batch, node_count = [], 0
        batch.append(frontier)
        node_count += len(frontier.nodes)
    if batch:
        yield batch


@dataclass(frozen=True)
class ForestGrower:
    """Grow a forest with bootstrapping, balanced class weights, Gini impurity and sqrt(width) features per split."""

    trees: int
    max_depth: int
    bins: int
    seed: int

    def _splits(
        self, blocks_df: DataFrame, train: TrainingSet, frontiers: Sequence[Frontier]
    ) -> list[np.ndarray]:
        count_fn = partial(_count, frontiers, train.width, self.bins, self.seed % 2**63)
        split_fn = partial(
            _choose_splits,
            [frontier.shape(self.bins) for frontier in frontiers],
            train.balance.balanced(),
        )
        num_tasks = min(
            blocks_df.sparkSession.sparkContext.defaultParallelism, len(frontiers)
        )
        counts_df = blocks_df.mapInArrow(
            count_fn, "number int, counts binary"
        ).repartitionById(num_tasks, "number")
        best_splits = (
            counts_df.mapInArrow(split_fn, "number long, splits binary")
            .toArrow()
            .sort_by("number")
        )
        return [
            np.frombuffer(splits, np.int64).reshape(-1, 6)
            for splits in best_splits["splits"].to_pylist()
        ]

    def nodes(self, train: TrainingSet, max_nodes: int) -> pa.Table | None:
        """Grow the trees and return their node table, or None as soon as the node count exceeds ``max_nodes``."""
        if self.trees < 1 or self.max_depth < 0 or not 2 <= self.bins <= MAX_BIN:
            raise ValueError(
                f"A forest needs a tree, a depth of 0 or more, and 2 to {MAX_BIN} bins"
            )
        cuts = _compute_bin_edges(train, self.bins, self.seed)
        trees = [_Tree(tree_no) for tree_no in range(self.trees)]
        nodes_per_job = max(MAX_CELLS // (math.isqrt(train.width) * 2 * self.bins), 1)
        with cached(_blocks(train, cuts, bin_dtype(self.bins))) as blocks_df:
            for depth in range(max(self.max_depth, 1)):
                level = [
                    tree.take_frontiers(
                        depth, train.width, self.seed % 2**63, nodes_per_job
                    )
                    for tree in trees
                ]
                for frontiers in _batch_frontiers(
                    [frontier for group in level for frontier in group], nodes_per_job
                ):
                    for frontier, splits in zip(
                        frontiers,
                        self._splits(blocks_df, train, frontiers),
                        strict=True,
                    ):
                        if not self.max_depth:
                            splits = np.column_stack(
                                [np.full(len(splits), -1), splits[:, 1:]]
                            )
                        trees[frontier.tree_no].split(frontier, splits)
                if sum(len(tree.left) for tree in trees) > max_nodes:
                    return None
        thresholds = np.array(
            [np.pad(edges, (0, self.bins - len(edges))) for edges in cuts]
        )
        return pa.concat_tables(
            tree.to_table(thresholds, train.balance.balanced()) for tree in trees
        )
