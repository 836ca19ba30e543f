"""Continue training a saved network on current data, checkpointing after each update."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from fraudsieve.kernels.dense import Adam, Layers, Loss, measure_shard
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.shards import Shards
from fraudsieve.models.training import shard_count
from fraudsieve.operators.preparation import Preparation
from fraudsieve.runtime import create_local_df
from fraudsieve.sources.model_store import SavedModel, publish_model
from fraudsieve.sources.versions import VersionedFolder


@dataclass(frozen=True)
class _Progress:
    """A training checkpoint: the last evaluated optimizer state, its gradient, and the loss history."""

    state: Adam
    gradient: np.ndarray
    losses: list[list]

    @classmethod
    def resume(cls, folder: VersionedFolder, fingerprint: str) -> _Progress | None:
        version = folder.tagged(fingerprint)
        if version is None:
            return None
        path = version.path
        state, gradient = (
            np.frombuffer(folder.files.read_bytes(f"{path}/{name}"))
            for name in ("state", "gradient")
        )
        return cls(
            Adam.from_vector(state),
            gradient,
            folder.files.read_json(f"{path}/losses.json"),
        )

    def store(self, folder: VersionedFolder, fingerprint: str) -> None:
        with folder.new_version(fingerprint) as version:
            folder.files.write_bytes(
                f"{version.path}/state", self.state.to_vector().tobytes()
            )
            folder.files.write_bytes(
                f"{version.path}/gradient", self.gradient.tobytes()
            )
            folder.files.write_json(f"{version.path}/losses.json", self.losses)


def _training_fingerprint(
    preparation: Preparation, network: DenseModel, learning_rate: float
) -> str:
    """Hash all inputs that affect the updates. Rows are represented by an order-independent checksum."""
    layout = preparation.layout
    row_hash = xxhash64(layout.key_column(), layout.label_column(), layout.vector())
    checksum = preparation.rows.agg(bit_xor(row_hash)).first()[0]
    settings = (
        checksum,
        preparation.split,
        preparation.scaling.row_count,
        tuple(network.layers.sizes),
        learning_rate,
    )
    return hashlib.sha256(
        repr(settings).encode() + network.layers.values.tobytes()
    ).hexdigest()


def continue_training(
    preparation: Preparation,
    network: DenseModel,
    output: str,
    updates: int = 20,
    learning_rate: float = 0.001,
) -> DataFrame:
    """Run full-batch Adam updates on the training split, without dropout.

    Returns ``train_loss`` and ``test_loss`` at each step, starting from 0 updates. One pass computes both
    losses and the gradient. Checkpoints are stored in ``<output>/progress``. A later call resumes from there if
    the rows, split, network and learning rate are unchanged, and otherwise restarts. The updated network is
    published to ``<output>/model``.
    """
    spark = preparation.rows.sparkSession
    balance = preparation.split.train_balance.require_both()
    loss = Loss(balance.positive_only()[1])
    layer_sizes = network.layers.sizes
    folder = VersionedFolder(spark, f"{output}/progress")
    fingerprint = _training_fingerprint(preparation, network, learning_rate)
    checkpoint = _Progress.resume(folder, fingerprint)

    tag_cols = (col("label"), col("split") == "test")
    with Shards.of(
        preparation.examples(),
        shard_count(preparation.split.row_count),
        network.width,
        *tag_cols,
    ) as shards:
        while checkpoint is None or len(checkpoint.losses) <= updates:
            if checkpoint is None:
                state, losses = Adam.starting_at(network.layers.values), []
            else:
                state, losses = (
                    checkpoint.state.step(checkpoint.gradient, learning_rate),
                    checkpoint.losses,
                )
            sums = shards.total(
                partial(measure_shard, Layers(layer_sizes, state.values), loss)
            )
            train_loss, test_loss, test_rows = sums[:3]
            loss_row = [
                len(losses),
                train_loss / balance.rows,
                test_loss / test_rows if test_rows else None,
            ]
            checkpoint = _Progress(state, sums[3:] / balance.rows, [*losses, loss_row])
            checkpoint.store(folder, fingerprint)

    updated_model = DenseModel(Layers(layer_sizes, checkpoint.state.values))
    metadata = {
        "updates": len(checkpoint.losses) - 1,
        "train_rows": balance.rows,
        "train_frauds": balance.frauds,
    }
    publish_model(
        spark,
        SavedModel(updated_model, preparation.scaling, metadata),
        f"{output}/model",
    )
    return create_local_df(
        spark, checkpoint.losses, "update_no int, train_loss double, test_loss double"
    )
