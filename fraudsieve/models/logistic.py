"""Class-weighted logistic regression training."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression

from fraudsieve.kernels.dense import Layers
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.training import Fit, TrainingSet, to_estimator_input


@dataclass(frozen=True)
class LogisticTrainer:
    """Train an L2-regularized logistic regression with balanced class weights.

    The objective is ``c * sum(weight * log loss) + sum(coefficient^2) / 2``. The intercept is not regularized.
    """

    name: ClassVar[str] = "LogisticRegression"

    c: float = 0.1
    max_iterations: int = 1000
    tolerance: float = 1e-10

    def fit(self, train: TrainingSet) -> Fit:
        # Spark regularizes the mean loss and balanced weights sum to the row count, so regParam is 1 / (c * rows).
        estimator = LogisticRegression(
            family="binomial",
            regParam=1 / (self.c * train.balance.rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol="weight",
            aggregationDepth=3 if train.balance.rows > 1e9 else 2,
        )
        model = estimator.fit(
            to_estimator_input(train.examples, train.balance.balanced())
        )
        params = np.append(model.coefficients.toArray(), model.intercept)
        return Fit(DenseModel(Layers((train.width, 1), params)))
