"""Cross-validation on the training split."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from fraudsieve.functions.hashing import fold_number
from fraudsieve.functions.sqltext import total
from fraudsieve.kernels.dense import Layers
from fraudsieve.kernels.newton import logistic_sums
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.scorer import Scorer
from fraudsieve.models.shards import Shards
from fraudsieve.models.training import Trainer, TrainingSet, shard_count
from fraudsieve.operators.metrics import class_aggregates, roc_auc
from fraudsieve.operators.records import with_scores
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.runtime import cached, run_concurrently, create_local_df

FOLDS = 4
# A second fit keeps the cores busy while the first is between jobs. Each fit caches working data, so cap it at two.
MAX_CONCURRENT_FITS = 2
MAX_NEWTON_PASSES = 100
# Newton's method converges quadratically, so the remaining error is far smaller than this step size.
STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Folds:
    """Cached examples with a ``fold_no`` column, and the class counts of each fold."""

    examples: DataFrame
    width: int
    held_out: Sequence[ClassBalance]

    @classmethod
    @contextmanager
    def of(
        cls, examples: DataFrame, width: int, num_folds: int = FOLDS
    ) -> Iterator[Folds]:
        with cached(
            examples.withColumn("fold_no", fold_number(col("row_id"), num_folds))
        ) as folds_df:
            counts = folds_df.groupBy("fold_no").agg(*class_aggregates()).collect()
            balances = {
                row.fold_no: ClassBalance(row.normals, row.frauds) for row in counts
            }
            yield cls(
                folds_df,
                width,
                [
                    balances.get(fold_no, ClassBalance(0, 0))
                    for fold_no in range(num_folds)
                ],
            )

    def rest(self, fold_no: int) -> ClassBalance:
        """Return the combined class counts of all folds except ``fold_no``."""
        return sum(
            (
                balance
                for index, balance in enumerate(self.held_out)
                if index != fold_no
            ),
            ClassBalance(0, 0),
        )

    def fit_without(self, fold_no: int, trainer: Trainer) -> Scorer:
        train_df = self.examples.filter(col("fold_no") != fold_no)
        return trainer.fit(TrainingSet(train_df, self.width, self.rest(fold_no))).model

    def fold(self, fold_no: int) -> DataFrame:
        return self.examples.filter(col("fold_no") == fold_no)


def out_of_fold_scores(folds: Folds, trainer: Trainer) -> DataFrame:
    """Score each fold with a model trained on the other folds. Every training set must contain both classes."""
    fold_numbers = range(len(folds.held_out))
    for fold_no in fold_numbers:
        folds.rest(fold_no).require_both()
    fit_jobs = [
        partial(folds.fit_without, fold_no, trainer) for fold_no in fold_numbers
    ]
    models = run_concurrently(
        folds.examples.sparkSession, fit_jobs, MAX_CONCURRENT_FITS
    )
    scored_dfs = (
        with_scores(folds.fold(fold_no), model) for fold_no, model in enumerate(models)
    )
    return reduce(DataFrame.unionByName, scored_dfs).drop("features")


def fit_logistic_grid(
    folds: Folds, trials: Sequence[tuple[float, int]]
) -> list[DenseModel]:
    """Fit one model per (C, held-out fold) pair, minimizing the ``LogisticTrainer`` objective on the other folds.

    Spark ML would make about twenty passes over the data per model. Here all models share each pass,
    and Newton's method needs about ten. Each pass sends O(width^2) values per model, so this suits up
    to a few hundred features. A step that increases a model's loss is halved.
    """
    dim = folds.width + 1
    c = np.array([c_value for c_value, _ in trials])
    held_out_folds = np.array([fold_no for _, fold_no in trials])
    class_weights = np.array(
        [folds.rest(fold_no).balanced() for fold_no in held_out_folds]
    )
    penalty_mask = np.append(np.ones(folds.width), 0)

    best_params = np.zeros((len(trials), dim))
    step = np.zeros((len(trials), dim))
    best_loss = np.full(len(trials), np.inf)
    num_shards = shard_count(sum(balance.rows for balance in folds.held_out))
    with Shards.of(
        folds.examples, num_shards, folds.width, lit(1), col("label"), col("fold_no")
    ) as shards:
        for _ in range(MAX_NEWTON_PASSES):
            new_params = best_params + step
            sums = shards.total(
                partial(logistic_sums, new_params, class_weights, held_out_folds)
            ).reshape(len(trials), -1)
            loss = c * sums[:, 0] + (penalty_mask * new_params**2).sum(axis=1) / 2
            gradient = c[:, None] * sums[:, 1 : 1 + dim] + penalty_mask * new_params
            hessian = c[:, None, None] * sums[:, 1 + dim :].reshape(
                -1, dim, dim
            ) + np.diag(penalty_mask)

            accepted = loss <= best_loss * (1 + 1e-12)
            best_params[accepted], best_loss[accepted] = (
                new_params[accepted],
                loss[accepted],
            )
            step[accepted] = -np.linalg.solve(
                hessian[accepted], gradient[accepted, :, None]
            )[..., 0]
            step[~accepted] /= 2
            if np.abs(step).max() < STEP_TOLERANCE:
                return [
                    DenseModel(Layers((folds.width, 1), params))
                    for params in best_params + step
                ]
    raise RuntimeError(
        f"The logistic models did not converge in {MAX_NEWTON_PASSES} passes"
    )


def search_regularization(folds: Folds, c_values: Sequence[float]) -> DataFrame:
    """Return the logistic model's ROC-AUC per C and fold, or null if the held-out or training data lacks a class."""
    grid = list(product(map(float, c_values), range(len(folds.held_out))))
    trials = [
        (c, fold)
        for c, fold in grid
        if folds.held_out[fold].has_both and folds.rest(fold).has_both
    ]
    auc = (
        _held_out_auc(folds, trials, fit_logistic_grid(folds, trials)) if trials else {}
    )
    return create_local_df(
        folds.examples.sparkSession,
        [
            (
                c,
                fold,
                folds.held_out[fold].rows,
                folds.held_out[fold].frauds,
                auc.get((c, fold)),
            )
            for c, fold in grid
        ],
        "c_value double, fold_no int, fold_rows bigint, fold_frauds bigint, roc_auc double",
    )


def _held_out_auc(
    folds: Folds, trials: Sequence[tuple[float, int]], models: Sequence[DenseModel]
) -> dict[tuple[float, int], float]:
    """Compute each trial's ROC-AUC by joining its coefficients to its held-out fold and ranking rows by margin."""
    coefficients_df = create_local_df(
        folds.examples.sparkSession,
        [
            (*trial, model.layers.values.tolist())
            for trial, model in zip(trials, models, strict=True)
        ],
        "c_value double, fold_no int, coefficients array<double>",
    )
    margin_sql = total(
        [f"features[{index}] * coefficients[{index}]" for index in range(folds.width)]
    )
    scored_df = folds.examples.join(broadcast(coefficients_df), "fold_no").withColumn(
        "score", expr(margin_sql)
    )
    return {
        (row.c_value, row.fold_no): row.roc_auc
        for row in roc_auc(scored_df, ["c_value", "fold_no"]).collect()
    }
