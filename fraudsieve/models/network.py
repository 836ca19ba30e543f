"""Custom neural network training, since Spark ML's perceptron lacks class weights, ReLU, dropout and Adam."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.sql.functions import col

from fraudsieve.kernels.dense import Adam, Layers, Loss, train_share
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.shards import Shards
from fraudsieve.models.training import Fit, TrainingSet

# Each shard needs a few local updates between averaging rounds to find its own descent direction.
MIN_UPDATES_PER_MIX = 4
# Limits how far a scaled learning rate can move a shard between averaging rounds, in updates at the base rate.
MAX_STRIDE = 512
MAX_RATE_FACTOR = 32


@dataclass(frozen=True)
class NetworkTrainer:
    """Train a neural network with iterative parameter mixing (McDonald, Hall and Mann, 2010).

    Each shard runs Adam over its own rows in whole batches, and the optimizer states are averaged, weighted by row
    count, ``mixes_per_epoch`` times per epoch. Every row and every update is used, and epoch time decreases with
    the shard count. The default is one shard per core; set ``shards`` explicitly to get the same model on any
    cluster.

    Averaging divides each update by the shard count, so the learning rate is scaled linearly to compensate (Goyal
    et al., 2017). An update then moves the global model as far as it would in sequential training. When shards have
    enough local updates, the scaling factor falls toward 1 so that they stay close enough to be averaged.

    With ``loss_on_probability``, the logistic loss is applied to the sigmoid output. Disable it to use
    the standard log loss, which gives better-calibrated scores.
    """

    name: ClassVar[str] = "NeuralNetwork"

    hidden_units: tuple[int, ...] = (64, 32)
    dropout: float = 0.3
    learning_rate: float = 0.001
    epochs: int = 20
    batch_size: int = 512
    shards: int | None = None
    mixes_per_epoch: int = 1
    loss_on_probability: bool = True
    seed: int = 42

    def shard_count(self, rows: int, cores: int) -> int:
        max_shards = rows // (
            self.batch_size * self.mixes_per_epoch * MIN_UPDATES_PER_MIX
        )
        return max(min(cores, max_shards), 1) if self.shards is None else self.shards

    def rate_factor(self, rows: int, num_shards: int) -> float:
        updates_per_mix = rows / (self.batch_size * self.mixes_per_epoch)
        return max(
            min(
                num_shards,
                updates_per_mix,
                MAX_STRIDE * num_shards / updates_per_mix,
                MAX_RATE_FACTOR,
            ),
            1,
        )

    def fit(self, train: TrainingSet) -> Fit:
        if not self.hidden_units:
            raise ValueError("A network needs at least one hidden layer")
        if (
            min(
                self.batch_size,
                self.mixes_per_epoch,
                1 if self.shards is None else self.shards,
            )
            < 1
        ):
            raise ValueError(
                "The batch size, the shards and the mixes per epoch must each be at least 1"
            )
        num_shards = self.shard_count(
            train.balance.rows,
            train.examples.sparkSession.sparkContext.defaultParallelism,
        )
        rate_factor = self.rate_factor(train.balance.rows, num_shards)
        sizes = (train.width, *self.hidden_units, 1)
        loss = Loss(train.balance.positive_only()[1], self.loss_on_probability)
        hyperparams = (
            sizes,
            loss,
            self.learning_rate * rate_factor,
            self.dropout,
            self.batch_size,
        )
        state = Adam.starting_at(Layers.random(sizes, self.seed).values)
        epoch_totals = np.zeros((self.epochs, 2))
        with Shards.of(
            train.examples, num_shards, train.width, col("label"), element="float"
        ) as shards:
            for epoch, mix_idx in product(
                range(self.epochs), range(self.mixes_per_epoch)
            ):
                mix_slice = slice(mix_idx, None, self.mixes_per_epoch)
                sums = shards.total(
                    partial(
                        train_share, state, *hyperparams, (self.seed, epoch), mix_slice
                    )
                )
                epoch_totals[epoch] += sums[:2]
                if rows := sums[2]:
                    state = Adam.from_vector(sums[3:] / rows)
        losses = [
            float(loss_sum / num_batches) for loss_sum, num_batches in epoch_totals
        ]
        details = {
            "shards_used": num_shards,
            "rate_factor": rate_factor,
            "updates": int(epoch_totals[:, 1].sum()),
        }
        return Fit(DenseModel(Layers(sizes, state.values)), losses, details)
