"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow.parquet as pq

from fraudsieve.layout import FEATURES


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def train_ids(ids: Iterable[int]) -> set[int]:
    sorted_ids = sorted(ids, key=lambda row_id: md5(f"42:{row_id}"))
    return set(sorted_ids[: round(0.8 * len(sorted_ids))])


def prepared(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, standardized features, labels and training mask for the usable transactions."""
    pdf = pq.read_table(f"{data_dir}/card_transactions.parquet").to_pandas()
    pdf = pdf[
        np.isfinite(pdf[list(FEATURES)]).all(axis=1) & pdf.fraud_class.isin([0, 1])
    ]
    raw = pdf[list(FEATURES)].to_numpy()
    ids = pdf.txn_id.to_numpy()
    has_variance = np.ptp(raw, axis=0) > 0
    scaled = np.where(has_variance, raw - raw.mean(axis=0), 0) / np.where(
        has_variance, raw.std(axis=0, ddof=1), 1
    )
    return (
        ids,
        scaled,
        pdf.fraud_class.to_numpy(int),
        np.isin(ids, list(train_ids(ids.tolist()))),
    )


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    fraud_scores = scores[labels == 1][:, None]
    normal_scores = scores[labels == 0]
    return float(
        (fraud_scores > normal_scores).mean()
        + (fraud_scores == normal_scores).mean() / 2
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute margins once per distinct row, since matmul may round identical rows differently and break ties."""
    unique_rows, inverse_indices = np.unique(features, axis=0, return_inverse=True)
    return (unique_rows @ weights)[inverse_indices]


def logistic_optimum(features: np.ndarray, labels: np.ndarray, c: float) -> np.ndarray:
    """Fit class-balanced L2 logistic regression with Newton's method. Return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    sample_weight = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    params = np.zeros(design.shape[1])
    for _ in range(40):
        p = sigmoid(design @ params)
        hessian = design.T @ (design * (sample_weight * p * (1 - p))[:, None]) + penalty
        params -= np.linalg.solve(
            hessian, design.T @ (sample_weight * (p - labels)) + penalty @ params
        )
    return params


def forest_probability(nodes: Sequence[dict], features: Sequence[float]) -> float:
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    tree_probabilities = []
    for node in (root for root in nodes if root["node_no"] == 0):
        while node["left_no"] != -1:
            child_field = (
                "left_no"
                if features[node["feature_pos"] - 1] <= node["split_at"]
                else "right_no"
            )
            node = nodes_by_key[node["tree_no"], node[child_field]]
        tree_probabilities.append(
            node["fraud_weight"] / (node["normal_weight"] + node["fraud_weight"])
        )
    return sum(tree_probabilities) / len(tree_probabilities)
