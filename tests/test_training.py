import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fraudsieve.kernels.dense import Adam, Layers, Loss
from fraudsieve.layout import FEATURES, TRANSACTIONS, scaled_names
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.models.training import TrainingSet
from fraudsieve.operators import run_log
from fraudsieve.operators.metrics import METRICS
from fraudsieve.operators.preparation import Preparation
from fraudsieve.plans import end_to_end, train
from fraudsieve.plans.continue_training import continue_training
from fraudsieve.plans.prepare import prepare_table
from fraudsieve.queries import training
from fraudsieve.queries.inputs import prepared, transactions
from fraudsieve.runtime import create_local_df
from fraudsieve.sources import model_store
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.files import Files
from fraudsieve.sources.prepared import open_prepared
from fraudsieve.sources.tables import table_path
from fraudsieve.sources.versions import VersionedFolder
from tests import brute_force, samples

SMALL_FOREST = ForestTrainer(trees=3, max_depth=3)


@pytest.fixture(scope="module", params=["given rows", "odd rows"])
def learnable_dir(request, tmp_path_factory) -> str:
    """Return a data directory with enough transactions to train a model."""
    if request.param == "given rows":
        return request.getfixturevalue("data_dir")
    return samples.write_tables(
        tmp_path_factory.mktemp("many"),
        {"card_transactions": samples.edge_case_transactions(6000)},
    )


@pytest.fixture(scope="module")
def expected(learnable_dir):
    return brute_force.prepared(learnable_dir)


def test_logistic_coefficients_and_holdout_scores_match_reference_optimum(
    spark, learnable_dir, expected
):
    ids, features, labels, is_train = expected
    *weights, intercept = brute_force.logistic_optimum(
        features[is_train], labels[is_train], 0.1
    )
    terms_pdf = (
        training.logistic_coefficients(spark, learnable_dir)
        .orderBy("feature_pos")
        .toPandas()
    )
    assert terms_pdf.term.tolist() == ["intercept", *FEATURES]
    assert terms_pdf.coefficient.tolist() == pytest.approx(
        [intercept, *weights], abs=1e-4
    )
    assert terms_pdf.odds_ratio.tolist() == pytest.approx(np.exp(terms_pdf.coefficient))

    scored_pdf = (
        training.train_logistic_run(spark, learnable_dir)
        .toPandas()
        .set_index("txn_id")
        .loc[ids[~is_train]]
    )
    expected_scores = brute_force.sigmoid(features[~is_train] @ weights + intercept)
    assert scored_pdf.fraud_probability.tolist() == pytest.approx(
        expected_scores, abs=1e-4
    )
    assert (scored_pdf.predicted_class == (scored_pdf.fraud_probability > 0.5)).all()


def test_regularization_search_matches_numpy(spark, learnable_dir, expected):
    ids, features, labels, is_train = expected
    folds = np.array([int(brute_force.md5(f"fold:{key}")[0], 16) % 4 for key in ids])
    results = training.logistic_c_search(spark, learnable_dir).collect()
    assert len(results) == 16
    for row in results:
        val_mask = is_train & (folds == row.fold_no)
        fit_mask = is_train & (folds != row.fold_no)
        weights = brute_force.logistic_optimum(
            features[fit_mask], labels[fit_mask], row.c_value
        )[:-1]
        margins = brute_force.margins(features[val_mask], weights)
        assert tuple(row)[2:] == pytest.approx(
            (
                val_mask.sum(),
                labels[val_mask].sum(),
                brute_force.auc(labels[val_mask], margins),
            )
        )


@pytest.mark.parametrize(
    "query",
    [training.train_forest_run, training.train_network_run],
    ids=["forest", "network"],
)
def test_trained_model_detects_fraud_in_holdout(spark, learnable_dir, expected, query):
    ids, _, _, is_train = expected
    scored_pdf = query(spark, learnable_dir).toPandas()
    assert sorted(scored_pdf.txn_id) == sorted(ids[~is_train])
    assert brute_force.auc(scored_pdf.label, scored_pdf.fraud_probability) >= 0.95
    assert scored_pdf.predicted_class[scored_pdf.label == 0].mean() <= 0.1
    assert scored_pdf.predicted_class[scored_pdf.label == 1].mean() >= (
        0.55 if query is training.train_network_run else 0.3
    )


def test_sharded_network_auc_is_comparable_to_sequential_training(spark, tables_root):
    ids, features, labels, is_train = brute_force.prepared(f"{tables_root}/sf0.1")
    layer_sizes = (30, 64, 32, 1)
    rng = np.random.default_rng(0)
    loss = Loss((labels[is_train] == 0).sum() / labels[is_train].sum())
    state = Adam.starting_at(Layers.random(layer_sizes, 42).values)
    for _ in range(20):
        shuffled_indices = rng.permutation(np.flatnonzero(is_train))
        for batch in np.split(shuffled_indices, range(512, len(shuffled_indices), 512)):
            layers = Layers(layer_sizes, state.values)
            gradient = loss.with_gradient(
                layers, features[batch], labels[batch] == 1, 0.3, rng
            )[1]
            state = state.step(gradient / len(batch), 0.001)
    sequential_auc = brute_force.auc(
        labels[~is_train],
        Layers(layer_sizes, state.values).probability(features[~is_train]),
    )

    examples = zip(
        ids[is_train].tolist(), features[is_train].tolist(), labels[is_train].tolist()
    )
    examples = create_local_df(
        spark, examples, "row_id bigint, features array<double>, label int"
    )
    for shards in (None, 32):
        result = NetworkTrainer(shards=shards).fit(TrainingSet.of(examples, 30))
        assert (
            brute_force.auc(
                labels[~is_train], result.model.row_function()(features[~is_train])
            )
            >= sequential_auc - 0.005
        )
        assert result.details["updates"] >= state.steps


def test_failed_run_is_logged_with_params(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="hidden layer"):
        train.run_experiment(
            prepared(spark, odd_dir).splits(),
            [NetworkTrainer(hidden_units=())],
            str(tmp_path),
        )
    tracker = ExperimentRecord(spark, str(tmp_path))
    (run,) = tracker.runs().collect()
    assert (run.run_name, run.run_status, dict(run.params)["hidden_units"]) == (
        "NeuralNetwork",
        "FAILED",
        "()",
    )
    assert tracker.metrics().isEmpty()


def test_models_are_trained_and_published_from_plain_csv_splits(spark, tmp_path):
    for name, count in {"train": 40, "test": 10}.items():
        lines = [
            f"{index % 2 * 4 + index % 3},{index % 5},{index % 2}"
            for index in range(count)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join(["a,b_scaled,label", *lines]))
    result = train.train_and_compare(
        spark, str(tmp_path), f"{tmp_path}/runs", trainers=[LogisticTrainer()]
    )
    (metrics,) = result.comparison
    assert (metrics.test_rows, metrics.test_frauds, metrics.roc_auc) == (10, 5, 1)
    train.fit_and_publish(
        open_prepared(spark, str(tmp_path)), f"{tmp_path}/model", LogisticTrainer()
    )
    assert model_store.load_model(spark, f"{tmp_path}/model").scaling.features == [
        "a",
        "b_scaled",
    ]

    (tmp_path / "test.csv").write_text("a,b_scaled,label\n1,,0")
    with pytest.raises(ValueError, match="without finite features"):
        open_prepared(spark, str(tmp_path)).splits()


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir):
    transactions_df = transactions(spark, odd_dir)
    ids, _, _, is_train = brute_force.prepared(odd_dir)
    is_holdout = col("txn_id").isin(ids[~is_train].tolist())
    label = col("fraud_class")
    flipped_df = transactions_df.withColumn(
        "fraud_class", when(is_holdout, 1 - label).otherwise(label)
    )
    trainers = [LogisticTrainer(), SMALL_FOREST, NetworkTrainer(epochs=2)]
    results = [
        train.fit_models(Preparation.fit(df, TRANSACTIONS).splits(), trainers)
        for df in (transactions_df, flipped_df)
    ]
    assert [result.model.to_table() for result in results[0]] == [
        result.model.to_table() for result in results[1]
    ]


def test_cross_validation_scores_every_training_row(spark, learnable_dir, expected):
    ids, _, _, is_train = expected
    scored_pdf = training.forest_cross_validation(spark, learnable_dir).toPandas()
    assert sorted(scored_pdf.txn_id) == sorted(ids[is_train]) and set(
        scored_pdf.fold_no
    ) == {0, 1, 2, 3}
    assert brute_force.auc(scored_pdf.label, scored_pdf.fraud_probability) >= 0.92


def test_cross_validation_reports_each_fold(spark, odd_dir, tmp_path):
    scores_df, fold_metrics = train.cross_validate(
        prepared(spark, odd_dir).splits(), SMALL_FOREST, str(tmp_path)
    )
    (report_path,) = tmp_path.glob("*/folds.json")
    assert json.loads(report_path.read_text()) == [
        fold.asDict() for fold in fold_metrics
    ]
    expected_aucs = [
        brute_force.auc(fold.label, fold.score)
        for _, fold in scores_df.toPandas().groupby("fold_no")
    ]
    assert [fold.roc_auc for fold in fold_metrics] == pytest.approx(expected_aucs)


def test_discriminative_features_have_high_importance(spark, learnable_dir, expected):
    _, features, labels, is_train = expected
    mean_diffs = np.abs(
        features[is_train & (labels == 1)].mean(axis=0)
        - features[is_train & (labels == 0)].mean(axis=0)
    )
    importance_pdf = (
        training.forest_feature_importance(spark, learnable_dir)
        .orderBy("feature_pos")
        .toPandas()
    )
    assert (
        importance_pdf.importance.sum() == pytest.approx(1)
        and importance_pdf.importance[np.argsort(mean_diffs)[-8:]].sum() >= 0.55
    )
    assert importance_pdf.sort_values(
        "importance_rank"
    ).importance.is_monotonic_decreasing


def test_publish_forest_returns_tree_statistics(spark, odd_dir):
    _, _, labels, is_train = brute_force.prepared(odd_dir)
    trees_pdf = training.publish_forest(spark, odd_dir).toPandas()
    assert (
        trees_pdf.tree_no.tolist() == list(range(100))
        and trees_pdf.root_feature.nunique() > 1
    )
    assert (
        trees_pdf.depth.max() <= 10
        and (trees_pdf.node_count == 2 * trees_pdf.leaf_count - 1).all()
    )
    assert trees_pdf.leaf_count.between(trees_pdf.depth + 1, 2**trees_pdf.depth).all()
    assert set(zip(trees_pdf.train_rows, trees_pdf.train_frauds)) == {
        (is_train.sum(), labels[is_train].sum())
    }


def test_raw_row_scores_are_unchanged_after_model_reload(spark, odd_dir):
    scored_pdf = training.models_save_reload(spark, odd_dir).toPandas()
    assert scored_pdf.groupby("model").size().to_dict() == {
        trainer.name: 29 for trainer in train.ALL_TRAINERS
    }
    assert scored_pdf.probability_before.between(
        0, 1
    ).all() and scored_pdf.probability_before.equals(scored_pdf.probability_after)


def test_all_three_models_are_compared(spark, learnable_dir):
    results = training.train_and_compare(spark, learnable_dir).collect()
    assert [tuple(row)[:2] for row in results] == [
        (1, "LogisticRegression"),
        (2, "RandomForest"),
        (3, "NeuralNetwork"),
    ]
    for row in results:
        assert (row.test_rows, row.test_frauds) == (
            row.tp + row.fp + row.fn + row.tn,
            row.tp + row.fn,
        )
        assert row.roc_auc >= 0.95 and row.recall == row.tp / row.test_frauds
    assert (
        train.comparison_report(results).splitlines()[2].split()[2]
        == f"{results[1].roc_auc:.4f}"
    )


def test_runs_are_logged_with_params_losses_and_models(spark, odd_dir, tmp_path):
    prepare_table(
        transactions(spark, odd_dir), TRANSACTIONS, f"{tmp_path}/prepared", "csv"
    )
    for trainers in (
        [LogisticTrainer()],
        [SMALL_FOREST, NetworkTrainer(learning_rate=0.01)],
    ):
        result = train.train_and_compare(
            spark, f"{tmp_path}/prepared", f"{tmp_path}/runs", "trial", trainers
        )
    tracker = ExperimentRecord(spark, f"{tmp_path}/runs")
    runs = {row.run_name: row for row in tracker.runs().collect()}
    assert len(runs) == 3 and dict(runs["LogisticRegression"].params)["c"] == "0.1"
    assert {"shards": "None", "mixes_per_epoch": "1"}.items() <= dict(
        runs["NeuralNetwork"].params
    ).items()
    assert {"shards_used": "1", "updates": "20"}.items() <= runs[
        "NeuralNetwork"
    ].details.items()

    network_run_id = runs["NeuralNetwork"].run_id
    metric_rows = tracker.metrics().where(col("run_id") == network_run_id).collect()
    metrics = {(row.metric_name, row.step_no): row.metric_value for row in metric_rows}
    losses = [metrics.pop(("train_loss", step)) for step in (4, 9, 14, 19)]
    assert (
        metrics == {(name, 0): result.comparison[1][name] for name in METRICS}
        and losses[-1] < losses[0]
    )

    example = json.loads(
        Path(tracker.run_folder(network_run_id), "input_example.json").read_text()
    )
    assert list(example["features"]) == scaled_names(FEATURES)
    model = model_store.load_model(
        spark, f"{tracker.run_folder(network_run_id)}/model"
    ).model
    prediction = (
        result.predictions.where(col("model") == "NeuralNetwork")
        .orderBy("row_id")
        .first()
    )
    assert model.row_function()(
        np.array([list(example["features"].values())])
    ) == pytest.approx(prediction.score)
    assert (
        run_log.compare_runs(tracker.runs(), tracker.metrics())
        .agg(F.min("auc_rank"))
        .first()[0]
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic_run,
        training.train_forest_run,
        training.train_network_run,
        training.publish_forest,
        training.forest_cross_validation,
        training.network_continue_training,
    ],
    ids=lambda query: query.__name__,
)
def test_training_raises_on_single_class_data(spark, tmp_path, query):
    tables = {
        "card_transactions": samples.transactions(30, fraud_share=0),
        "dense_units": samples.dense_units(),
    }
    with pytest.raises(ValueError, match="needs both classes"):
        query(spark, samples.write_tables(tmp_path, tables))


def test_regularization_search_returns_null_auc_without_both_classes(spark, empty_dir):
    assert {
        tuple(row)[2:] for row in training.logistic_c_search(spark, empty_dir).collect()
    } == {(0, 0, None)}


def test_continued_training_matches_reference_adam_and_resumes(
    spark, odd_dir, tmp_path
):
    _, features, labels, is_train = brute_force.prepared(odd_dir)
    network = model_store.load_dense(
        spark, table_path(odd_dir, "dense_units"), "network"
    )
    pos_weight = (labels[is_train] == 0).sum() / labels[is_train].sum()
    params = network.layers.values
    first_moment = 0
    second_moment = 0
    expected_losses = []
    for step in range(1, 8):
        layers = Layers(network.layers.sizes, params)
        p = layers.probability(features)
        row_loss = np.where(
            labels == 1, pos_weight * np.log1p(np.exp(-p)), np.log1p(np.exp(p))
        )
        expected_losses.append(
            (step - 1, row_loss[is_train].mean(), row_loss[~is_train].mean())
        )
        gradient = (
            Loss(pos_weight).with_gradient(
                layers, features[is_train], labels[is_train] == 1
            )[1]
            / is_train.sum()
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        params = params - 0.001 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )

    preparation = prepared(spark, odd_dir)
    continue_training(preparation, network, str(tmp_path), updates=2)
    resumed_losses = continue_training(
        preparation, network, str(tmp_path), updates=6
    ).collect()
    assert np.array(resumed_losses) == pytest.approx(
        np.array(expected_losses), abs=1e-7
    )
    assert len(VersionedFolder(spark, f"{tmp_path}/progress").versions()) == 7
    updated_model = model_store.load_model(spark, f"{tmp_path}/model").model
    assert updated_model.layers.values == pytest.approx(layers.values, abs=1e-6)
    assert (
        training.network_continue_training(spark, odd_dir).collect()[:7]
        == resumed_losses
    )


def test_continued_training_restarts_when_input_data_changes(spark, odd_dir, tmp_path):
    network = model_store.load_dense(
        spark, table_path(odd_dir, "dense_units"), "network"
    )
    transactions_df = transactions(spark, odd_dir)
    modified_df = transactions_df.withColumn("v1", -col("v1"))

    def train_and_get_losses(df, subdir):
        return continue_training(
            Preparation.fit(df, TRANSACTIONS), network, f"{tmp_path}/{subdir}", 1
        ).collect()

    original_losses = train_and_get_losses(transactions_df, "shared")
    assert (
        train_and_get_losses(modified_df, "shared")
        == train_and_get_losses(modified_df, "own")
        != original_losses
    )
    assert (
        train_and_get_losses(transactions_df.repartition(3), "shared")
        == original_losses
    )
    assert len(VersionedFolder(spark, f"{tmp_path}/shared/progress").versions()) == 4


def test_interrupted_publish_preserves_previous_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    dataset = prepare_table(
        transactions(spark, odd_dir), TRANSACTIONS, f"{tmp_path}/in"
    )
    model_dir = f"{tmp_path}/model"
    train.fit_and_publish(dataset, model_dir, LogisticTrainer())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "write_json", raise_interrupted)
        train.fit_and_publish(dataset, model_dir, SMALL_FOREST)
    assert model_store.load_model(spark, model_dir).model.kind == "logistic"
    train.fit_and_publish(dataset, model_dir, SMALL_FOREST)
    assert model_store.load_model(spark, model_dir).model.kind == "forest"


def test_pipeline_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_pipeline():
        return end_to_end.run_all_stages(
            transactions(spark, odd_dir), TRANSACTIONS, str(tmp_path), "a", SMALL_FOREST
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "load_model", raise_interrupted)
        run_pipeline()
    assert sorted(run_pipeline().collect(), key=str) == sorted(
        run_pipeline().collect(), key=str
    )
    stages = [
        VersionedFolder(spark, f"{tmp_path}/{name}")
        for name in ("prepared", "model", "decisions")
    ]
    assert [len(stage.versions()) for stage in stages] == [1, 1, 1]


def test_pipeline_scores_holdout_and_unlabelled_rows(spark, odd_dir):
    ids, _, _, is_train = brute_force.prepared(odd_dir)
    decisions_pdf = training.raw_to_decisions(spark, odd_dir).toPandas()
    assert sorted(decisions_pdf.txn_id[decisions_pdf.label.isna()]) == [5, 6, 7]
    assert sorted(decisions_pdf.txn_id[decisions_pdf.label.notna()]) == sorted(
        ids[~is_train]
    )
    assert (decisions_pdf.is_fraud == (decisions_pdf.prediction == "FRAUD")).all()


def test_pipeline_detects_fraud_end_to_end(spark, learnable_dir):
    decisions_pdf = training.raw_to_decisions(spark, learnable_dir).toPandas().dropna()
    assert brute_force.auc(decisions_pdf.label, decisions_pdf.fraud_probability) >= 0.95
