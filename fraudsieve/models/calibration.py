"""Isotonic calibration that maps probabilities inflated by class weights back to fraud rates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, count

from fraudsieve.kernels.lists import RowFunction
from fraudsieve.models.scorer import Scorer


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear function, constant outside its boundaries, or the identity if it has none."""

    probabilities: Sequence[float]
    fraud_rates: Sequence[float]

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit a least-squares isotonic regression of ``label`` on ``score`` using all rows.

        Rows are pre-aggregated by score to avoid hot keys. Spark ML runs pool adjacent violators within each
        range partition, and only the remaining pools are collected for the final pass.
        """
        if scored.isEmpty():
            return cls([], [])
        score_stats = scored.groupBy("score").agg(
            avg("label").alias("label"), count("*").alias("rows")
        )
        model = IsotonicRegression(featuresCol="score", weightCol="rows").fit(
            score_stats
        )
        return cls(
            model.boundaries.toArray().tolist(),
            model.predictions.toArray().clip(0, 1).tolist(),
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        boundaries = np.array(self.probabilities)
        rates = np.array(self.fraud_rates)
        if len(boundaries) < 2:
            return np.full(len(scores), rates[0]) if len(boundaries) else scores
        # Interpolate by fraction of the interval, since the slope would overflow between two tiny probabilities.
        scores = scores.clip(boundaries[0], boundaries[-1])
        upper = boundaries.searchsorted(scores).clip(min=1)
        fraction = (scores - boundaries[upper - 1]) / (
            boundaries[upper] - boundaries[upper - 1]
        )
        return rates[upper - 1] + fraction * (rates[upper] - rates[upper - 1])

    def of(self, score: Column) -> Column:
        """Calibrate a column of probabilities, preserving nulls."""

        @arrow_udf("double")
        def calibrate(batch: pa.Array) -> pa.Array:
            return pa.array(
                self(batch.fill_null(0).to_numpy()),
                mask=batch.is_null().to_numpy(zero_copy_only=False),
            )

        return calibrate(score)


class CalibratedModel(Scorer):
    """A scorer that calibrates another model's output. Works with any operator that accepts a ``Scorer``."""

    def __init__(self, model: Scorer, calibration: Calibration) -> None:
        self.kind, self.width = model.kind, model.width
        self._steps = model.row_function(), calibration

    def row_function(self) -> RowFunction:
        predict_uncalibrated, calibration = self._steps
        return lambda rows: calibration(predict_uncalibrated(rows))
