"""Types and helpers shared by all trainers."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fraudsieve.models.scorer import Scorer
from fraudsieve.operators.weights import ClassBalance, weight_by_class

ROWS_FOR_ONE_SHARD = 2048


@dataclass(frozen=True)
class TrainingSet:
    """Training examples (``row_id``, ``features``, ``label``), validated to contain both classes."""

    examples: DataFrame
    width: int
    balance: ClassBalance

    def __post_init__(self) -> None:
        self.balance.require_both()

    @classmethod
    def of(cls, examples: DataFrame, width: int) -> TrainingSet:
        return cls(examples, width, ClassBalance.of(examples))


def shard_count(rows: int) -> int:
    """Return the number of shards to use when aggregating exact statistics.

    The result depends only on the row count, so every cluster fits the same model. Each shard sends a
    model-sized message per pass, so shard count and shard size both grow with the square root of the
    row count: 7 shards for 80,000 rows, and 7,000 for 100 billion.
    """
    return max(math.ceil(math.sqrt(rows / ROWS_FOR_ONE_SHARD)), 1)


def shuffle_deterministically(examples: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and shuffle rows by ID only, so seeded sampling is reproducible across layouts and task retries."""
    return examples.repartition(num_partitions, "row_id").sortWithinPartitions(
        xxhash64("row_id"), "row_id"
    )


def to_estimator_input(
    examples: DataFrame, class_weights: tuple[float, float]
) -> DataFrame:
    """Build the ``features``, ``label`` and ``weight`` columns that Spark ML estimators expect."""
    vector = array_to_vector("features").alias("features")
    return examples.select(
        vector, "label", weight_by_class(class_weights).alias("weight")
    )


@dataclass(frozen=True)
class Fit:
    """A fitted model, its mean training loss per epoch (if applicable), and the settings chosen during the fit."""

    model: Scorer
    epoch_losses: list[float] = field(default_factory=list)
    details: dict[str, int | float] = field(default_factory=dict)


class Trainer(Protocol):
    """A dataclass of hyperparameters that fits one kind of model. Its fields are recorded with each run."""

    name: str

    def fit(self, train: TrainingSet) -> Fit: ...
