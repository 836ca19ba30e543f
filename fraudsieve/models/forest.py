"""Class-weighted random forest, stored as a table with one row per node."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from fraudsieve.kernels.lists import RowFunction
from fraudsieve.kernels.trees import TreeEnsemble
from fraudsieve.models.growth import ForestGrower
from fraudsieve.models.scorer import Scorer
from fraudsieve.models.training import (
    Fit,
    TrainingSet,
    to_estimator_input,
    shuffle_deterministically,
    shard_count,
)
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.runtime import (
    cached,
    collect_if_small,
    run_concurrently,
    create_scratch_dir,
    scratch_scope,
)

# Limit the size, as the forest is sent to every scoring task. 100 full trees of depth 10 use about 5% of this.
MAX_NODES = 4_000_000
# Spark ML caches about 450 bytes per row and processes one row and tree at a time, so it only suits small datasets.
MAX_ESTIMATOR_ROWS = 200_000
# Per-core budget for the combined caches of the tree groups that are fitted concurrently.
CACHE_BYTES_PER_CORE = 256 << 20
# Spark ML adds the partition index to the seed, so group seeds must differ by more than the largest index.
_SEED_STRIDE = 1 << 24


class Forest(Scorer):
    """A random forest that predicts the mean weighted fraud rate of the leaves a vector reaches.

    A vector goes left if its value at ``feature_pos`` (1-based) is at most ``split_at``. Leaves have child IDs of -1.
    """

    kind = "forest"

    def __init__(self, nodes: pa.Table, width: int) -> None:
        self.width = width
        self._nodes = nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        columns = {
            name: self._nodes[name].to_numpy() for name in self._nodes.column_names
        }
        self._tree_numbers, self._tree = np.unique(
            columns["tree_no"], return_inverse=True
        )
        self._is_split = columns["left_no"] != -1
        self._feature = np.where(self._is_split, columns["feature_pos"] - 1, 0).astype(
            np.intp
        )
        if self._feature.min() < 0 or self._feature.max() >= width:
            raise ValueError(f"The forest splits on a feature outside 1 to {width}")

        node_ids = columns["node_no"]
        self._roots = self._index(node_ids, np.arange(len(self._tree_numbers)), 0)
        child_ids = [
            np.where(self._is_split, columns[name], node_ids)
            for name in ("left_no", "right_no")
        ]
        self._children = np.stack(
            [self._index(node_ids, self._tree, ids) for ids in child_ids], axis=1
        )
        self._threshold = columns["split_at"]
        self._weight = columns["normal_weight"] + columns["fraud_weight"]
        self._share = columns["fraud_weight"] / self._weight
        self._depth = self._node_depths()

    def _index(
        self, node_ids: np.ndarray, trees: np.ndarray, target_ids: np.ndarray | int
    ) -> np.ndarray:
        """Look up the row indices of the target nodes in the given trees."""
        keys = (self._tree << 32) + node_ids
        target_keys = (trees << 32) + target_ids
        row_indices = np.searchsorted(keys, target_keys).clip(max=len(keys) - 1)
        if (keys[row_indices] != target_keys).any():
            raise ValueError("The forest lacks a root or a child that it refers to")
        return row_indices

    def _node_depths(self) -> np.ndarray:
        depths = np.full(len(self._tree), -1)
        level_nodes, depth = self._roots, 0
        while len(level_nodes):
            if (depths[level_nodes] >= 0).any():
                raise ValueError("The forest has a node with two parents")
            depths[level_nodes] = depth
            level_nodes = self._children[
                level_nodes[self._is_split[level_nodes]]
            ].ravel()
            depth = depth + 1
        return depths

    def to_table(self) -> pa.Table:
        return self._nodes

    def row_function(self) -> RowFunction:
        return TreeEnsemble(
            self._roots,
            self._feature,
            self._threshold,
            self._children,
            self._share,
            int(self._depth.max()),
        )

    def tree_shapes(self) -> list[tuple[int, int, int, int, int | None]]:
        """Return each tree's number, depth, leaf count, node count and 0-based root feature index (None if unsplit)."""
        ends = [*np.flatnonzero(np.diff(self._tree)) + 1, len(self._tree)]
        return [
            (
                int(tree_no),
                int(self._depth[start:end].max()),
                int((~self._is_split[start:end]).sum()),
                int(end - start),
                int(self._feature[root]) if self._is_split[root] else None,
            )
            for tree_no, root, start, end in zip(
                self._tree_numbers, self._roots, [0, *ends], ends, strict=False
            )
        ]

    def importances(self) -> np.ndarray:
        """Return each feature's weighted Gini decrease, normalized per tree and averaged over the trees that split."""
        impurity = self._weight * 2 * self._share * (1 - self._share)
        decrease = np.where(
            self._is_split, impurity - impurity[self._children].sum(axis=1), 0
        ).clip(min=0)
        tree_decrease = np.bincount(self._tree, decrease)[self._tree]
        importances = np.bincount(
            self._feature,
            decrease / np.where(tree_decrease > 0, tree_decrease, 1),
            self.width,
        )
        return (
            importances / importances.sum()
            if importances.any()
            else np.full(self.width, 1 / self.width)
        )


@dataclass(frozen=True)
class ForestTrainer:
    """Train a forest with bootstrapping, balanced class weights, Gini impurity and sqrt(width) features per split.

    Thresholds are chosen from ``max_bins`` quantiles of each feature, and every tree samples from all rows.

    Up to ``MAX_ESTIMATOR_ROWS`` rows, Spark ML fits a regressor on the 0/1 label. The label's variance is half the
    Gini impurity, so both rank splits identically. Spark's classifier would merge sibling leaves of the same class
    and lose their distinct fraud rates. Trees are fitted in groups of ``trees_per_fit`` to bound the cache size per
    row. Groups run concurrently as memory allows, which does not affect the resulting trees.

    For larger datasets, ``ForestGrower`` grows all trees together using the same rules but its own random sampling.
    """

    name: ClassVar[str] = "RandomForest"

    trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    trees_per_fit: int = 25
    seed: int = 42

    def _estimator(self, first_tree: int, width: int) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=min(self.trees_per_fit, self.trees - first_tree),
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy=str(math.isqrt(width)),
            seed=self.seed + first_tree * _SEED_STRIDE,
            weightCol="weight",
            cacheNodeIds=True,
        )

    def groups_at_once(self, rows: int, width: int, cores: int) -> int:
        """Return how many tree groups can be fitted concurrently within the cache budget.

        For each row, a group caches a bin per feature, a count and node ID per tree, and about 128 bytes of overhead.
        """
        cache_bytes = rows * (4 * width + 8 * self.trees_per_fit + 128)
        return max(
            min(
                cores * CACHE_BYTES_PER_CORE // cache_bytes,
                math.ceil(self.trees / self.trees_per_fit),
            ),
            1,
        )

    def fit(self, train: TrainingSet) -> Fit:
        # Cast to single precision to drop the low-order digits of the scaled features, which vary with summation order.
        train = replace(
            train,
            examples=train.examples.withColumn(
                "features", col("features").cast("array<float>")
            ),
        )
        if train.balance.rows > MAX_ESTIMATOR_ROWS:
            nodes = ForestGrower(
                self.trees, self.max_depth, self.max_bins, self.seed
            ).nodes(train, MAX_NODES)
        else:
            nodes = self._estimator_nodes(train)
        if nodes is None:
            raise ValueError(
                f"The forest has over {MAX_NODES} nodes; use fewer or shallower trees"
            )
        ordered = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        return Fit(
            Forest(
                ordered.add_column(
                    0, "node_id", pa.array(np.arange(1, len(ordered) + 1))
                ),
                train.width,
            )
        )

    def _estimator_nodes(self, train: TrainingSet) -> pa.Table | None:
        spark = train.examples.sparkSession
        rows = train.balance.rows
        with cached(
            shuffle_deterministically(train.examples, shard_count(rows)).drop("row_id")
        ) as cached_df:
            weighted_df = to_estimator_input(
                cached_df, _exactly_summable_weights(train.balance)
            )
            tree_offsets = range(0, self.trees, self.trees_per_fit)
            max_concurrency = self.groups_at_once(
                rows, train.width, spark.sparkContext.defaultParallelism
            )
            # Materialize the cache first so that concurrent groups don't each recompute the rows.
            cached_df.count()
            fit_jobs = [
                partial(self._estimator(offset, train.width).fit, weighted_df)
                for offset in tree_offsets
            ]
            groups = dict(
                zip(
                    tree_offsets,
                    run_concurrently(spark, fit_jobs, max_concurrency),
                    strict=True,
                )
            )
        return _collect_node_table(spark, groups)


def _exactly_summable_weights(balance: ClassBalance) -> tuple[float, float]:
    """Return balanced class weights, rounded to sum exactly so that task order cannot affect split tie-breaking."""
    resolution = 2.0 ** (balance.rows.bit_length() - 48)
    normal_weight, fraud_weight = (
        round(weight / resolution) * resolution for weight in balance.balanced()
    )
    return normal_weight, fraud_weight


def _export_tree_nodes(
    spark: SparkSession, fitted: RandomForestRegressionModel, first_tree: int, path: str
) -> DataFrame:
    """Save the model and read back its nodes, which Spark ML does not otherwise expose to Python."""
    fitted.write().session(spark).save(path)
    node = col("nodeData")
    total_weight = node["impurityStats"][0]
    fraud_weight = node["impurityStats"][1]
    return spark.read.parquet(f"{path}/data").select(
        (col("treeID") + first_tree).alias("tree_no"),
        node["id"].alias("node_no"),
        (node["split"]["featureIndex"] + 1).alias("feature_pos"),
        coalesce(get(node["split"]["leftCategoriesOrThreshold"], 0), lit(0.0)).alias(
            "split_at"
        ),
        node["leftChild"].alias("left_no"),
        node["rightChild"].alias("right_no"),
        (total_weight - fraud_weight).alias("normal_weight"),
        fraud_weight.alias("fraud_weight"),
    )


def _collect_node_table(
    spark: SparkSession, groups: dict[int, RandomForestRegressionModel]
) -> pa.Table | None:
    """Collect the nodes of all ``groups`` (keyed by first tree number), or return None if they exceed ``MAX_NODES``."""
    with scratch_scope(spark):
        tmp_dir = create_scratch_dir(spark, "forest")
        jobs = [
            partial(_export_tree_nodes, spark, model, offset, f"{tmp_dir}/{offset}")
            for offset, model in groups.items()
        ]
        return collect_if_small(
            reduce(DataFrame.union, run_concurrently(spark, jobs)), MAX_NODES
        )
