"""Detect vectors outside a model's training distribution, such as unscaled inputs.

Uses the Mahalanobis distance from the mean of the prepared data. Unlike per-feature range checks, this also
detects unusual combinations of individually plausible values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from fraudsieve.kernels.lists import as_matrix
from fraudsieve.models.scorer import apply_to_vectors
from fraudsieve.operators.records import validate_records
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.selection import select_ranks
from fraudsieve.runtime import checkpoint_to_scratch, scratch_scope

INLIER_FRACTION = 0.999
# Added to each variance to keep the covariance matrix invertible with constant or collinear features.
RIDGE = 1e-6
TOO_FAR = "too_far"


def _sum_outer_products(vectors_df: DataFrame, width: int) -> np.ndarray:
    """Sum each vector's outer product with itself. Each task emits one matrix, regardless of its row count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch[0], width) for batch in batches)
        partial_sum = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        )
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "product": partial_sum.ravel()}
        )

    sums_df = (
        vectors_df.mapInArrow(sum_partition, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    return sums_df.toArrow().sort_by("cell")[1].to_numpy().reshape(width, width)


def _mahalanobis_distances(whitening: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the Mahalanobis distance of each row.

    Each row is scaled by a power of two to avoid overflow when squaring, and is summed independently so that
    duplicate rows get identical distances.
    """
    _, exponents = np.frexp(np.abs(rows).max(axis=1, initial=0))
    whitened = np.einsum("rf,cf->rc", np.ldexp(rows, -exponents[:, None]), whitening)
    with np.errstate(over="ignore"):
        return np.ldexp(np.linalg.norm(whitened, axis=1), exponents)


@dataclass(frozen=True)
class Profile:
    """Fitted whitening matrix and distance threshold for outlier detection.

    Distance is the norm of a standardized vector multiplied by ``whitening``. ``limit`` is None if the profile was
    fitted on fewer than two rows.
    """

    features: Sequence[str]
    row_count: int
    whitening: Sequence[Sequence[float]]
    limit: float | None

    @classmethod
    def fit(
        cls, rows: DataFrame, scaling: Scaling, inlier_fraction: float = INLIER_FRACTION
    ) -> Profile:
        """Fit on the same rows as ``scaling``. The limit is the smallest distance that covers ``inlier_fraction``."""
        count = scaling.row_count
        identity = np.eye(len(scaling.features))
        if count < 2:
            return cls(scaling.features, count, identity.tolist(), None)
        vectors_df = rows.select(scaling.vector().alias("features"))
        covariance = (
            _sum_outer_products(vectors_df, len(identity)) / (count - 1)
            + RIDGE * identity
        )
        profile = cls(
            scaling.features,
            count,
            np.linalg.inv(np.linalg.cholesky(covariance)).tolist(),
            None,
        )
        rank = math.ceil(Fraction(str(inlier_fraction)) * count)
        with scratch_scope(rows.sparkSession):
            distances_df = checkpoint_to_scratch(
                vectors_df.select(profile.distance("features").alias("distance")),
                "distances",
            )
            return replace(
                profile,
                limit=select_ranks(distances_df, array("distance"), 1, count, [rank])[
                    0
                ][0].value,
            )

    def distance(self, vector_col: str) -> Column:
        return apply_to_vectors(
            vector_col,
            len(self.features),
            partial(_mahalanobis_distances, np.array(self.whitening)),
        )

    def screen(self, records_df: DataFrame) -> DataFrame:
        """Add ``status`` (ok, unusual or invalid), ``reason``, ``distance`` and ``distance_limit``.

        Records are evaluated independently, without a shuffle, so streaming input is supported. Returns no rows if
        ``limit`` is None.
        """
        validated_df = validate_records(
            records_df.filter(lit(self.limit is not None)), len(self.features)
        )
        is_valid = col("status") == "ok"
        limit = lit(self.limit).cast("double")
        distances_df = validated_df.withColumn(
            "distance", when(is_valid, col("features"))
        )
        distances_df = distances_df.withColumn("distance", self.distance("distance"))
        is_outlier = col("distance") > limit
        return distances_df.drop("actual_length", "detail").withColumns(
            {
                "status": when(~is_valid, "invalid")
                .when(is_outlier, "unusual")
                .otherwise("ok"),
                "reason": when(~is_valid, col("status")).when(is_outlier, TOO_FAR),
                "distance_limit": limit,
            }
        )
