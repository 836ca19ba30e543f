"""Test that training builds dropout masks from raw random bits, with the same results as sampling floats."""

import numpy as np
import pytest

from fraudsieve.kernels import dense


class NoFloatRng(np.random.Generator):
    def random(self, *_):
        pytest.fail("A float for each unit and row is too slow")


@pytest.mark.parametrize("dropout", [1e-9, 0.3, 0.5, 1 - 1e-9])
def test_dropout_mask_matches_float_sampling_including_after_odd_sized_draws(dropout):
    bits_rng = np.random.default_rng(0)
    float_rng = np.random.default_rng(0)
    for shape in [(512, 64), (0, 4), (3, 5), (4, 4), (1, 1), (7, 32)]:
        expected = float_rng.random(shape, np.float32) >= dropout
        assert np.array_equal(
            dense.dropout_keep_mask(bits_rng, shape, dropout), expected
        )


def test_gradient_matches_reference_dropout_without_sampling_floats():
    features = np.random.default_rng(1).normal(size=(40, 3))
    is_fraud = np.arange(40) % 5 == 0
    layers = dense.Layers.random((3, 6, 1), 2)
    loss = dense.Loss(4.0)
    (weights, biases), (output_weights, output_bias) = layers.split()
    keep_mask = np.random.default_rng(3).random((40, 6), np.float32) >= 0.5
    hidden = np.maximum(features @ weights + biases, 0) * keep_mask * 2
    expected_loss, d_margin = loss.with_slope(
        (hidden @ output_weights + output_bias)[:, 0], is_fraud
    )
    delta = np.outer(d_margin, output_weights) * 2 * (hidden > 0)
    expected = np.concatenate(
        [
            (features.T @ delta).ravel(),
            delta.sum(axis=0),
            hidden.T @ d_margin,
            [d_margin.sum()],
        ]
    )

    actual_loss, gradient = loss.with_gradient(
        layers, features, is_fraud, 0.5, NoFloatRng(np.random.PCG64(3))
    )
    assert actual_loss == pytest.approx(
        expected_loss, rel=1e-12
    ) and gradient == pytest.approx(expected, rel=1e-12)
