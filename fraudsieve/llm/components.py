"""Connected components of an edge list, using local contraction and pointer jumping."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fraudsieve.llm.frames import make_batch_builder, join_salted, materialize

# Each task contracts this many Arrow batches of edges at a time to bound its memory usage.
BATCHES_PER_CONTRACTION = 100


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition into star graphs rooted at their smallest node IDs."""
    schema = "node long, parent long"
    build_batch = make_batch_builder(schema)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while batch_group := list(itertools.islice(batches, BATCHES_PER_CONTRACTION)):
            endpoints = np.concatenate(
                [batch[side].to_numpy() for side in range(2) for batch in batch_group]
            )
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            parents = nodes[label_components(len(nodes), *np.split(local_ids, 2))]
            yield build_batch([nodes[parents != nodes], parents[parents != nodes]])

    return edges.mapInArrow(contract_partition, schema)


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and that parent is a root."""
    children = stars.select(
        "node", lit(1).alias("parents"), lit(False).alias("has_child")
    )
    roles = children.union(stars.select("parent", lit(0), lit(True)))
    totals = roles.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.max("has_child").alias("has_child")
    )
    return totals.filter(col("parents") + col("has_child").cast("int") > 1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``component``, the smallest reachable node ID.

    The smallest node of each component is omitted. A node's parent edges are shuffled to one partition, and few
    remain after contraction. The join is salted to handle parents with many children. Each iteration is materialized.
    """
    edges = _contract_edges(edges)
    while True:
        stars = materialize(_contract_edges(edges.repartition("node")), "components")
        if _has_converged(stars):
            return stars.withColumnRenamed("parent", "component")
        grandparents = stars.groupBy(col("node").alias("upper")).agg(
            F.min("parent").alias("grandparent")
        )
        joined = join_salted(
            stars.withColumnRenamed("parent", "upper"),
            grandparents,
            ["upper"],
            ["node"],
            "left",
        )
        edges = joined.select("node", coalesce("grandparent", "upper").alias("parent"))


def with_component(df: DataFrame, components: DataFrame, salt_col: str) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = join_salted(df, components, ["node"], [salt_col], "left")
    return joined.withColumn("component", coalesce("component", "node"))
