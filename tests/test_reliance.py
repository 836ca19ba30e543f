import numpy as np
import pytest

from fraudsieve.kernels.dense import Layers
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.scorer import Scorer
from fraudsieve.operators.reliance import permutation_importance, with_donor_features
from fraudsieve.queries import training
from fraudsieve.runtime import create_local_df
from tests.plans import assert_plan_scales

FEATURE_NAMES = ("strong", "weak", "ignored")
VECTORS = np.random.default_rng(1).standard_normal((900, 3))
LABELS = (VECTORS @ [2, 0.7, 0] > 2).astype(int)


class StepModel(Scorer):
    """Stub model with a maximum probability of exactly 0.5, which only the network's inclusive threshold flags."""

    kind, width = "network", 3

    def row_function(self):
        return np.vectorize(lambda row: 0.5 * (row[1] > 0), signature="(n)->()")


MODELS = {
    "line": DenseModel(Layers((3, 1), np.array([4.0, 1.4, 0.0, -4.0]))),
    "step": StepModel(),
}


def examples(spark, row_ids=range(900), partitions=3):
    rows = [
        (row_id, int(LABELS[row_id]), VECTORS[row_id].tolist()) for row_id in row_ids
    ]
    return create_local_df(
        spark, rows, "row_id long, label int, features array<double>"
    ).repartition(partitions)


def collect_donors(df, **options):
    return np.array(
        [row.donor for row in sorted(with_donor_features(df, **options).collect())]
    )


def test_donor_permutation_depends_on_seed_but_not_row_order_or_partitioning(spark):
    donors = collect_donors(examples(spark))
    assert (
        sorted(map(tuple, donors)) == sorted(map(tuple, VECTORS))
        and (donors != VECTORS).all()
    )
    assert np.array_equal(
        donors, collect_donors(examples(spark, range(899, -1, -1), partitions=1))
    )
    assert not np.array_equal(donors, collect_donors(examples(spark), seed=7))


def test_permutation_importance_matches_numpy(spark):
    importance_df = permutation_importance(examples(spark), MODELS, FEATURE_NAMES)
    results = importance_df.collect()
    donors = collect_donors(examples(spark))
    is_fraud = LABELS == 1

    def evaluate_model(name, vectors):
        scores = MODELS[name].row_function()(vectors)
        squared_errors = (scores - LABELS) ** 2
        flags = scores >= 0.5 if name == "step" else scores > 0.5
        return (
            squared_errors[is_fraud].mean() + squared_errors[~is_fraud].mean()
        ) / 2, flags

    for row in results:
        permuted = VECTORS.copy()
        permuted[:, row.feature_pos - 1] = donors[:, row.feature_pos - 1]
        (loss, flags), (new_loss, new_flags) = evaluate_model(
            row.model, VECTORS
        ), evaluate_model(row.model, permuted)
        assert (row.base_loss, row.loss_increase) == pytest.approx(
            (loss, new_loss - loss)
        )
        assert row.frauds_lost == flags[is_fraud].sum() - new_flags[is_fraud].sum()
        assert row.alarms_added == new_flags[~is_fraud].sum() - flags[~is_fraud].sum()
        assert row.decisions_changed == (flags != new_flags).sum()
    ranked_features = [
        row.feature for row in sorted(results, key=lambda row: (row.model, row.rank))
    ]
    assert ranked_features == [*FEATURE_NAMES, "weak", "strong", "ignored"]
    assert [row.loss_increase for row in results if row.feature == "ignored"] == [0, 0]
    assert_plan_scales(importance_df)


def test_permutation_importance_with_single_row_empty_input_and_feature_count_mismatch(
    spark,
):
    results = permutation_importance(
        examples(spark, [0]), MODELS, FEATURE_NAMES
    ).collect()
    assert [
        (row.rank, row.loss_increase, row.decisions_changed) for row in results
    ] == [(None, None, 0)] * 6
    assert permutation_importance(examples(spark, []), MODELS, FEATURE_NAMES).isEmpty()
    with pytest.raises(ValueError, match="line, step"):
        permutation_importance(examples(spark), MODELS, FEATURE_NAMES[:2])


def test_every_saved_model_has_an_important_feature(spark, data_dir):
    results = training.feature_reliance(spark, data_dir).collect()
    top_features = [row for row in results if row.rank == 1]
    assert (
        len(results) == 90
        and len(top_features) == 3
        and all(row.loss_increase > 0.005 for row in top_features)
    )
