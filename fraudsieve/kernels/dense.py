"""Dense ReLU network kernels: forward pass, class-weighted loss, backpropagation and the Adam optimizer."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Scale inputs and biases down to avoid intermediate overflow on huge inputs. A power of two preserves the mantissa.
HEADROOM = 2.0**64

# Adam's decay rates and numerical stability term (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8


def sigmoid(value: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-value))


def dropout_keep_mask(
    rng: np.random.Generator, shape: tuple[int, int], dropout: float
) -> np.ndarray:
    """Compute ``rng.random(shape, np.float32) >= dropout``, skipping the float conversion where possible."""
    bit_generator = rng.bit_generator
    size = shape[0] * shape[1]
    # A float32 consumes half of a 64-bit draw, and only the generator can buffer the other half for the next call.
    if size % 2 or bit_generator.state.get("has_uint32", True):
        return rng.random(shape, np.float32) >= dropout
    threshold = math.ceil(np.float32(dropout) * 2**24) << 8
    return (
        bit_generator.random_raw(size // 2).view(np.uint32).reshape(shape) >= threshold
    )


@dataclass(frozen=True)
class Layers:
    """Parameters of a fully connected network.

    ``sizes`` lists the layer widths from the input to the single output. ``values`` is a flat array of each
    layer's weights followed by its biases.
    """

    sizes: Sequence[int]
    values: np.ndarray

    @classmethod
    def random(cls, sizes: Sequence[int], seed: int) -> Layers:
        """Initialize each layer's parameters uniformly between ``-1 / sqrt(fan_in)`` and ``1 / sqrt(fan_in)``."""
        rng = np.random.default_rng(seed)
        layer_params = [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) / fan_in**0.5
            for fan_in, fan_out in pairwise(sizes)
        ]
        return cls(tuple(sizes), np.concatenate(layer_params))

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's weights, with shape ``(fan_in, fan_out)``, and biases."""
        layers, offset = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            layer = self.values[offset : offset + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            layers.append((layer[:-1], layer[-1]))
            offset += layer.size
        return layers

    def margin(self, features: np.ndarray) -> np.ndarray:
        activations = features / HEADROOM
        for layer_idx, (weights, biases) in enumerate(self.split()):
            activations = (
                np.maximum(activations, 0) if layer_idx else activations
            ) @ weights + biases / HEADROOM
        with np.errstate(over="ignore"):
            return activations[:, 0] * HEADROOM

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(features))


@dataclass(frozen=True)
class Loss:
    """Class-weighted logistic loss: ``w ln(1 + exp(-o))`` for fraud rows and ``ln(1 + exp(o))`` otherwise.

    ``w`` is ``fraud_weight``. ``o`` is the probability if ``on_probability`` is set, otherwise the margin.
    """

    fraud_weight: float
    on_probability: bool = True

    def with_slope(
        self, margin: np.ndarray, is_fraud: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the total loss and its derivative with respect to each row's margin."""
        output = sigmoid(margin) if self.on_probability else margin
        sign = np.where(is_fraud, -1.0, 1.0)
        weight = np.where(is_fraud, self.fraud_weight, 1.0)
        margin_grad = weight * sign * sigmoid(sign * output)
        if self.on_probability:
            margin_grad *= output * (1 - output)
        return float(weight @ np.logaddexp(0, sign * output)), margin_grad

    def with_gradient(
        self,
        layers: Layers,
        features: np.ndarray,
        is_fraud: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return the total loss and its gradient, which has the same layout as ``layers.values``."""
        *hidden_layers, (output_weights, output_bias) = layer_params = layers.split()
        dropout_scale = 1 / (1 - dropout)
        layer_inputs = [features]
        for weights, biases in hidden_layers:
            activations = layer_inputs[-1] @ weights
            activations += biases
            np.maximum(activations, np.zeros_like(biases), out=activations)
            if dropout:
                activations *= dropout_keep_mask(rng, activations.shape, dropout)
                activations *= dropout_scale
            layer_inputs.append(activations)
        loss, margin_grad = self.with_slope(
            (layer_inputs[-1] @ output_weights + output_bias)[:, 0].astype(float),
            is_fraud,
        )

        gradients = []
        delta = margin_grad[:, None].astype(features.dtype)
        for layer_idx in reversed(range(len(layer_params))):
            gradients[:0] = [
                (layer_inputs[layer_idx].T @ delta).ravel(),
                delta.sum(axis=0),
            ]
            if layer_idx:
                backprop_weights = layer_params[layer_idx][0].T * dropout_scale
                # For a single-unit layer this is an outer product, where broadcasting is faster than NumPy's matmul.
                delta = (
                    delta * backprop_weights
                    if len(backprop_weights) == 1
                    else delta @ backprop_weights
                )
                delta *= layer_inputs[layer_idx] > 0
        return loss, np.concatenate(gradients)


@dataclass(frozen=True)
class Adam:
    """Adam optimizer state: parameters, first and second moment estimates of the gradient, and step count."""

    values: np.ndarray
    first: np.ndarray
    second: np.ndarray
    steps: float

    @classmethod
    def starting_at(cls, values: np.ndarray) -> Adam:
        return cls(values, np.zeros_like(values), np.zeros_like(values), 0)

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Adam:
        return cls(*vector[:-1].reshape(3, -1), vector[-1])

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.values, self.first, self.second, [self.steps]])

    def step(self, gradient: np.ndarray, rate: float) -> Adam:
        steps = self.steps + 1
        first_moment = BETA_1 * self.first + (1 - BETA_1) * gradient
        second_moment = BETA_2 * self.second + (1 - BETA_2) * gradient * gradient
        direction = (
            first_moment
            / (1 - BETA_1**steps)
            / (np.sqrt(second_moment / (1 - BETA_2**steps)) + EPSILON)
        )
        return Adam(self.values - rate * direction, first_moment, second_moment, steps)


def iter_chunks(
    blocks: Iterable[np.ndarray], chunk_size: int = 1024
) -> Iterator[np.ndarray]:
    """Split blocks into chunks of at most ``chunk_size`` rows so that intermediate arrays fit in the CPU cache."""
    return (
        block[start : start + chunk_size]
        for block in blocks
        for start in range(0, len(block), chunk_size)
    )


def train_share(
    state: Adam,
    sizes: Sequence[int],
    loss: Loss,
    rate: float,
    dropout: float,
    batch_size: int,
    seed: Sequence[int],
    share: slice,
    shard_no: int,
    blocks: Iterable[np.ndarray],
) -> np.ndarray:
    """Shuffle each block of a shard and train on its ``share`` slice in mini-batches.

    Each row contains the features followed by the label. The shuffle is deterministic for a given seed.
    Returns a vector to sum across shards: sum of mean batch losses, batch count, row count, and the final
    optimizer state weighted by the row count.
    """
    shuffle_rng, dropout_rng = (
        np.random.default_rng([*seed, shard_no, stream_id])
        for stream_id in (0, 1 + share.start)
    )
    total_loss, num_batches, num_rows = 0.0, 0, 0
    for batch in iter_chunks(
        (block[shuffle_rng.permutation(len(block))[share]] for block in blocks),
        batch_size,
    ):
        layers = Layers(sizes, state.values.astype(batch.dtype))
        batch_loss, gradient = loss.with_gradient(
            layers, batch[:, :-1], batch[:, -1] == 1, dropout, dropout_rng
        )
        state = state.step(gradient.astype(float) / len(batch), rate)
        total_loss = total_loss + batch_loss / len(batch)
        num_batches = num_batches + 1
        num_rows = num_rows + len(batch)
    return np.concatenate(
        [[total_loss, num_batches, num_rows], num_rows * state.to_vector()]
    )


def measure_shard(
    layers: Layers, loss: Loss, shard_no: int, blocks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return a shard's totals as one vector: training loss, test loss, test row count and training gradient.

    Each row contains the features, the label and a holdout flag (1 for test rows).
    """
    totals = np.zeros(3 + len(layers.values))
    for chunk in iter_chunks(blocks):
        train = chunk[chunk[:, -1] == 0]
        test = chunk[chunk[:, -1] == 1]
        train_loss, gradient = loss.with_gradient(
            layers, train[:, :-2], train[:, -2] == 1
        )
        test_loss, _ = loss.with_slope(layers.margin(test[:, :-2]), test[:, -2] == 1)
        totals += np.concatenate([[train_loss, test_loss, len(test)], gradient])
    return totals
