"""Tests for the experiment run lifecycle, backtesting and model promotion."""

import json
from dataclasses import dataclass, replace
from datetime import date, timedelta
from pathlib import Path
from typing import ClassVar

import numpy as np
import pytest
from pyspark.sql.functions import when

from fraudsieve.kernels.dense import Layers
from fraudsieve.layout import FEATURES, TRANSACTIONS
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.models.training import Fit
from fraudsieve.operators.metrics import METRICS
from fraudsieve.operators.scaling import Scaling
from fraudsieve.plans import promote, train
from fraudsieve.plans.backtest import backtest, backtest_runs, expanding_windows
from fraudsieve.queries import training
from fraudsieve.queries.inputs import prepared, transactions
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.files import Files
from fraudsieve.sources.model_store import (
    ModelNotFoundError,
    SavedModel,
    load_model,
    publish_model,
)
from tests import brute_force, samples


def make_linear_model(weight: float) -> DenseModel:
    """Build a linear model over the six features that predict fraud in the sample data."""
    return DenseModel(Layers((30, 1), np.array([weight] * 6 + [0.0] * 25)))


@dataclass(frozen=True)
class FixedTrainer:
    name: ClassVar[str] = "Fixed"

    weight: float = 1.0

    def fit(self, train_data) -> Fit:
        return Fit(make_linear_model(self.weight))


def read_folder_contents(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_run_is_persisted_on_start_and_metrics_on_completion(spark, tmp_path):
    tracker = ExperimentRecord(spark, str(tmp_path))
    reader = ExperimentRecord(spark, str(tmp_path))
    with tracker.start_run("trial", "a/b", {"depth": 3}, {"rows": 7}) as run:
        run.log("f1", 0.5)
        (running,) = reader.runs().collect()
        assert (running.run_status, running.ended_at, dict(running.params)) == (
            "RUNNING",
            None,
            {"depth": "3"},
        )
        assert reader.metrics().isEmpty()
    (finished,) = reader.runs().collect()
    assert (finished.run_id, finished.run_status, finished.details) == (
        run.run_id,
        "FINISHED",
        {"rows": "7"},
    )
    assert (
        running.started_at == finished.started_at <= finished.ended_at
        and finished.error_text is None
    )
    assert [row[:4] for row in reader.metrics().collect()] == [
        (run.run_id, "f1", 0, 0.5)
    ]


@pytest.mark.parametrize(
    ("error", "status"), [(ValueError, "FAILED"), (KeyboardInterrupt, "KILLED")]
)
def test_aborted_run_records_error_and_discards_metrics_and_artifacts(
    spark, tmp_path, error, status
):
    tracker = ExperimentRecord(spark, str(tmp_path))
    with pytest.raises(error), tracker.start_run("trial", "model", {}) as run:
        run.log("f1", 0.5)
        Files(spark).write_json(f"{run.folder}/half.json", 1)
        raise error("on purpose")
    assert tracker.runs().select("run_status", "error_text").collect() == [
        (status, f"{error.__name__}: on purpose")
    ]
    assert tracker.metrics().isEmpty() and not Path(run.folder).exists()


def test_trainer_failure_does_not_affect_other_runs(spark, odd_dir, tmp_path):
    trainers = [
        NetworkTrainer(hidden_units=()),
        LogisticTrainer(),
        ForestTrainer(trees=2, max_depth=2),
    ]
    with pytest.raises(ValueError, match="hidden layer"):
        train.run_experiment(prepared(spark, odd_dir).splits(), trainers, str(tmp_path))
    tracker = ExperimentRecord(spark, str(tmp_path))
    logistic, network, forest = tracker.runs().orderBy("run_name").collect()
    assert [run.run_status for run in (logistic, network, forest)] == [
        "FINISHED",
        "FAILED",
        "FINISHED",
    ]
    assert "hidden layer" in network.error_text
    assert dict(tracker.metrics().groupBy("run_id").count().collect()) == {
        logistic.run_id: 5,
        forest.run_id: 5,
    }
    assert (
        load_model(spark, f"{tracker.run_folder(forest.run_id)}/model").model.kind
        == "forest"
    )


@pytest.fixture(scope="module")
def weeks(spark):
    """Return five weeks of transactions as a Spark DataFrame, and the valid rows as a pandas DataFrame.

    Only the second and third weeks contain fraud, and the fourth is empty. Some rows fall on week boundaries.
    """
    rows = []
    for i, (txn_id, merchant, _, *values) in enumerate(
        samples.edge_case_transactions(400)
    ):
        week = 1 + i % 2 if values[-1] == 1 else (0, 1, 2, 4)[i % 4]
        offset = [timedelta(0), timedelta(days=7, microseconds=-1), timedelta(days=3)][
            i % 3
        ]
        rows.append(
            (txn_id, merchant, samples.START + timedelta(weeks=week) + offset, *values)
        )
    table = samples.table("card_transactions", rows)
    pdf = table.to_pandas()
    pdf = pdf[
        np.isfinite(pdf[list(FEATURES)]).all(axis=1) & pdf.fraud_class.isin([0, 1])
    ]
    return spark.createDataFrame(table), pdf.assign(
        week=pdf.arrived_at.dt.to_period("W").dt.start_time.dt.date
    )


def test_backtest_trains_only_on_prior_periods_and_records_every_run(
    spark, weeks, tmp_path
):
    df, pdf = weeks
    runs = backtest(
        df, TRANSACTIONS, "arrived_at", str(tmp_path), [LogisticTrainer()]
    ).orderBy("period_start")
    runs, tracker = runs.collect(), ExperimentRecord(spark, str(tmp_path))
    assert [run.period_start for run in runs] == [
        date(2025, 3, day) for day in (3, 10, 17, 31)
    ]
    assert [run.run_status for run in runs] == [
        "FAILED",
        "FAILED",
        "FINISHED",
        "FINISHED",
    ]
    for run in runs:
        train_pdf = pdf[pdf.week < run.period_start]
        test_pdf = pdf[pdf.week == run.period_start]
        assert (run.train_rows, run.train_frauds) == (
            len(train_pdf),
            train_pdf.fraud_class.sum(),
        )
        assert (run.test_rows, run.test_frauds) == (
            len(test_pdf),
            test_pdf.fraud_class.sum(),
        )
        assert json.loads(run.settings)["c"] == "0.1"
        if run.run_status == "FAILED":
            assert "needs both classes" in run.error_text and {
                run.tp,
                run.fp,
                run.fn,
                run.tn,
                run.roc_auc,
            } == {None}
            continue
        x_train = train_pdf[list(FEATURES)].to_numpy()
        x_test = test_pdf[list(FEATURES)].to_numpy()
        y_test = test_pdf.fraud_class
        mean = x_train.mean(0)
        stddev = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(0, ddof=1), np.inf)
        y_train = train_pdf.fraud_class.to_numpy(int)
        *weights, intercept = brute_force.logistic_optimum(
            (x_train - mean) / stddev, y_train, 0.1
        )
        margins = (
            brute_force.margins((x_test - mean) / stddev, np.array(weights)) + intercept
        )
        assert (run.tp, run.fp) == (
            (margins[y_test == 1] > 0).sum(),
            (margins[y_test == 0] > 0).sum(),
        )
        assert run.roc_auc == (
            pytest.approx(brute_force.auc(y_test, margins), abs=1e-3)
            if y_test.any()
            else None
        )
        assert load_model(
            spark, f"{tracker.run_folder(run.run_id)}/model"
        ).scaling.means == pytest.approx(mean)
    assert sorted(row.metric_name for row in tracker.metrics().collect()) == sorted(
        2 * METRICS
    )


def test_backtest_rerun_preserves_previous_runs(spark, weeks, tmp_path):
    def run_backtest(df):
        return backtest(
            df,
            TRANSACTIONS,
            "arrived_at",
            str(tmp_path),
            [FixedTrainer()],
            period="year",
        ).collect()

    (first_run,) = run_backtest(weeks[0])
    files = {
        path: content
        for path, content in read_folder_contents(tmp_path).items()
        if "_current" not in path.name
    }
    (second_run,) = run_backtest(weeks[0])
    assert (
        run_backtest(weeks[0].limit(0)) == []
        and files.items() <= read_folder_contents(tmp_path).items()
    )
    assert set(backtest_runs(ExperimentRecord(spark, str(tmp_path))).collect()) == {
        first_run,
        second_run,
    }


def test_weekly_backtest_meets_minimum_auc(spark, data_dir):
    runs = (
        training.weekly_backtest_runs(spark, data_dir)
        .orderBy("week_start", "model")
        .collect()
    )
    assert [run.model for run in runs] == ["LogisticRegression", "RandomForest"] * (
        len(runs) // 2
    )
    assert [run.run_status for run in runs] == ["FAILED"] * 2 + ["FINISHED"] * (
        len(runs) - 2
    )
    assert (
        min(
            run.roc_auc
            for run in runs
            if run.train_frauds >= 100 and run.test_frauds >= 20
        )
        >= 0.88
    )


def run_retraining(spark, df, base_dir, served_model, **options):
    publish_model(spark, served_model, f"{base_dir}/model")
    files_before = read_folder_contents(f"{base_dir}/model")
    result = promote.retrain_and_promote(
        df, TRANSACTIONS, f"{base_dir}/model", f"{base_dir}/runs", **options
    )
    assert (
        read_folder_contents(f"{base_dir}/model") == files_before
    ) != result.decision.promoted
    return result


@pytest.mark.parametrize(
    ("served", "new", "min_gain", "promoted"),
    [
        (-1.0, 1.0, 0, True),
        (1.0, -1.0, 0, False),
        (1.0, 0.5, 0, False),
        (0.0, 1.0, 0.6, False),
    ],
    ids=["win", "loss", "tie", "too small a win"],
)
def test_model_is_promoted_only_if_auc_gain_exceeds_minimum(
    spark, odd_dir, tmp_path, served, new, min_gain, promoted
):
    df = transactions(spark, odd_dir)
    trainer = FixedTrainer(new)
    result = run_retraining(
        spark,
        df,
        tmp_path,
        SavedModel(make_linear_model(served)),
        trainer=trainer,
        min_gain=min_gain,
    )
    assert result.decision.promoted == promoted and result.after.model.layers.values[
        0
    ] == (new if promoted else served)
    assert result.after.notes.get("run_id") == (result.run_id if promoted else None)

    _, vectors, labels, is_train = brute_force.prepared(odd_dir)
    tracker = ExperimentRecord(spark, f"{tmp_path}/runs")
    logged = dict(tracker.metrics().select("metric_name", "metric_value").collect())
    for name, weight in {"served_roc_auc": served, "roc_auc": new}.items():
        assert logged[name] == pytest.approx(
            brute_force.auc(labels[~is_train], weight * vectors[~is_train, :6].sum(1))
        )
    assert tracker.runs().first().details["promoted"] == str(promoted)


def test_served_model_is_evaluated_with_its_own_scaling(spark, odd_dir, tmp_path):
    reversed_scaling = Scaling(FEATURES[::-1], 2, [0.0] * 30, [1.0] * 30)
    served = SavedModel(
        DenseModel(Layers((30, 1), np.array([0.0] * 24 + [1.0] * 6 + [0.0]))),
        reversed_scaling,
    )
    result = run_retraining(
        spark, transactions(spark, odd_dir), tmp_path, served, trainer=FixedTrainer(0.0)
    )
    assert result.decision.served_roc_auc > 0.9 and not result.decision.promoted
    with pytest.raises(ValueError, match="features that the table lacks"):
        layout = replace(TRANSACTIONS, features=FEATURES[1:])
        promote.retrain_and_promote(
            transactions(spark, odd_dir),
            layout,
            f"{tmp_path}/model",
            f"{tmp_path}/runs",
        )


def test_promotion_requires_both_classes_and_a_served_model(spark, odd_dir, tmp_path):
    (ids, _, _, is_train), df = brute_force.prepared(odd_dir), transactions(
        spark, odd_dir
    )

    def clear_fraud_labels(txn_ids):
        return df.withColumn(
            "fraud_class",
            when(df.txn_id.isin(txn_ids.tolist()), 0).otherwise(df.fraud_class),
        )

    result = run_retraining(
        spark,
        clear_fraud_labels(ids[~is_train]),
        tmp_path,
        SavedModel(make_linear_model(-1)),
        trainer=FixedTrainer(),
    )
    assert result.decision == promote.Decision(
        None, None, 0, False, "the holdout lacks a class"
    )
    with pytest.raises(ValueError, match="needs both classes"):
        run_retraining(
            spark,
            clear_fraud_labels(ids[is_train]),
            tmp_path,
            SavedModel(make_linear_model(-1)),
            trainer=FixedTrainer(),
        )
    with pytest.raises(ModelNotFoundError):
        promote.retrain_and_promote(
            df, TRANSACTIONS, f"{tmp_path}/nothing", f"{tmp_path}/runs"
        )


def test_interrupted_promotion_leaves_served_model_intact(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_write_json = Files.write_json

    def interrupt_model_write(fs, path, value):
        if f"{tmp_path}/model/0000000002" in path:
            raise KeyboardInterrupt
        original_write_json(fs, path, value)

    monkeypatch.setattr(Files, "write_json", interrupt_model_write)
    with pytest.raises(KeyboardInterrupt):
        run_retraining(
            spark,
            transactions(spark, odd_dir),
            tmp_path,
            SavedModel(make_linear_model(-1)),
            trainer=FixedTrainer(),
        )
    assert load_model(spark, f"{tmp_path}/model").model.layers.values[0] == -1
    assert (
        ExperimentRecord(spark, f"{tmp_path}/runs").runs().first().run_status
        == "KILLED"
    )


def test_promotion_does_not_overwrite_concurrently_published_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    def publish_during_fit(*_):
        publish_model(spark, SavedModel(make_linear_model(7)), f"{tmp_path}/model")
        return Fit(make_linear_model(1))

    monkeypatch.setattr(FixedTrainer, "fit", publish_during_fit)
    with pytest.raises(promote.ServedModelChangedError):
        run_retraining(
            spark,
            transactions(spark, odd_dir),
            tmp_path,
            SavedModel(make_linear_model(-1)),
            trainer=FixedTrainer(),
        )
    assert load_model(spark, f"{tmp_path}/model").model.layers.values[0] == 7


def test_forest_with_higher_auc_is_served_after_retraining(spark, data_dir):
    ids, _, _, is_train = brute_force.prepared(data_dir)
    pdf = training.retrain_and_promote(spark, data_dir).toPandas()
    old_auc, new_auc = (
        brute_force.auc(pdf.label, pdf[name])
        for name in ("saved_probability", "new_probability")
    )
    assert (
        sorted(pdf.txn_id) == sorted(ids[~is_train])
        and set(pdf.promoted) == {new_auc > old_auc}
        and new_auc >= 0.95
    )
    assert pdf.served_probability.equals(
        pdf.new_probability if new_auc > old_auc else pdf.saved_probability
    )
