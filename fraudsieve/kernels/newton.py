"""Partial aggregates for fitting multiple class-weighted logistic regressions at once with Newton's method."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from fraudsieve.kernels.dense import iter_chunks, sigmoid


def logistic_sums(
    coefficients: np.ndarray,
    class_weights: np.ndarray,
    left_out: np.ndarray,
    shard_no: int,
    blocks: Iterable[np.ndarray],
) -> np.ndarray:
    """Return each model's weighted log loss, gradient and Hessian over a shard, concatenated in a flat array.

    Each shard row holds the features, a constant 1 for the intercept, the label and the fold. Each model has
    its own coefficients, class weights (normal, fraud) and held-out fold (``left_out``).
    """
    num_models, num_terms = coefficients.shape
    sums = np.zeros((num_models, 1 + num_terms + num_terms * num_terms))
    for chunk in iter_chunks(blocks):
        features = np.ascontiguousarray(chunk[:, :-2])
        label = chunk[:, -2]
        fold = chunk[:, -1]
        weight = class_weights[:, label.astype(int)] * (fold != left_out[:, None])
        margin = coefficients @ features.T
        probability = sigmoid(margin)
        sums[:, 0] += (weight * np.logaddexp(0, margin * (1 - 2 * label))).sum(axis=1)
        sums[:, 1 : 1 + num_terms] += (weight * (probability - label)) @ features
        for model, curvature in enumerate(weight * probability * (1 - probability)):
            sums[model, 1 + num_terms :] += (
                (features.T * curvature) @ features
            ).ravel()
    return sums.ravel()
