"""Test that cross-validation fits folds concurrently without holding the data for every fit in memory at once."""

import threading

import numpy as np
import pytest

from fraudsieve.kernels.dense import Layers
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.training import Fit
from fraudsieve.models.validation import Folds, out_of_fold_scores


def test_fits_two_folds_concurrently_and_scores_each_with_its_own_model(spark):
    barrier = threading.Barrier(2, timeout=60)
    fit_slots = threading.Semaphore(2)

    class StubTrainer:
        """Trainer whose model outputs the held-out fold number as its margin."""

        name = "FoldTeller"

        def fit(self, train):
            assert fit_slots.acquire(blocking=False)
            barrier.wait()
            (held_out_fold,) = {0, 1, 2, 3} - {
                row.fold_no for row in train.examples.collect()
            }
            fit_slots.release()
            return Fit(DenseModel(Layers((1, 1), np.array([0.0, held_out_fold]))))

    examples_df = spark.range(80).selectExpr(
        "id AS row_id", "array(double(id)) AS features", "int(id % 2) AS label"
    )
    with Folds.of(examples_df, 1) as folds:
        scored_rows = out_of_fold_scores(folds, StubTrainer()).collect()
    assert sorted(row.row_id for row in scored_rows) == list(range(80))
    assert [row.score for row in scored_rows] == pytest.approx(
        [1 / (1 + np.exp(-row.fold_no)) for row in scored_rows]
    )
