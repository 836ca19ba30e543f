"""Test that forest scoring batches trees for cache locality without changing the results."""

import numpy as np

from fraudsieve.kernels import trees


def test_large_input_uses_small_tree_batches_and_matches_naive_traversal(monkeypatch):
    rng = np.random.default_rng(0)
    node_ids = np.arange(7)[:, None]
    roots = np.arange(50) * 7
    children = np.concatenate(
        [
            np.where(node_ids < 3, 2 * node_ids + [1, 2], node_ids) + root
            for root in roots
        ]
    )
    feature = rng.integers(0, 3, 350)
    threshold = rng.normal(size=350)
    fraud_prob = rng.random(350)
    rows = rng.normal(size=(8192, 3))
    forest = trees.TreeEnsemble(roots, feature, threshold, children, fraud_prob, 2)
    node = np.tile(roots, (len(rows), 1))
    for _ in range(2):
        node = children[
            node,
            (np.take_along_axis(rows, feature[node], 1) > threshold[node]).astype(int),
        ]
    expected = fraud_prob[node].mean(axis=1)
    for num_rows in (0, 1, 5000):
        assert np.array_equal(forest(rows[:num_rows]), expected[:num_rows])

    tree_batch_sizes = []
    original_look_up = trees.look_up

    def look_up_spy(values, indices):
        if values is threshold:
            tree_batch_sizes.append(len(np.unique(indices // 7)))
        return original_look_up(values, indices)

    monkeypatch.setattr(trees, "look_up", look_up_spy)
    assert np.array_equal(forest(rows), expected) and max(tree_batch_sizes) <= 4
