"""Training jobs: fit models on the training split, score the holdout set, log each run and publish a model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from fraudsieve.layout import scaled_names
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.models.scorer import Scorer
from fraudsieve.models.training import Fit, Trainer, TrainingSet
from fraudsieve.models.validation import Folds, out_of_fold_scores
from fraudsieve.operators.metrics import CONFUSION_COUNTS, METRICS, evaluate
from fraudsieve.operators.preparation import Splits, first_example
from fraudsieve.operators.run_log import (
    COMPARED_METRICS,
    LOSS_LOG_INTERVAL,
    LOSS_METRIC,
)
from fraudsieve.runtime import run_concurrently, create_local_df, write_parquet
from fraudsieve.sources.experiments import ExperimentRecord, Run
from fraudsieve.sources.files import Files
from fraudsieve.sources.model_store import SavedModel, publish_model, save_model
from fraudsieve.sources.plain_splits import PlainCsvSplits
from fraudsieve.sources.prepared import PreparedFiles, open_prepared
from fraudsieve.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "card_fraud"
ALL_TRAINERS = (LogisticTrainer(), ForestTrainer(), NetworkTrainer())

COMPARISON_SCHEMA = ", ".join(
    ["model_no int", "model string"]
    + [f"{name} bigint" for name in ("test_rows", "test_frauds", *CONFUSION_COUNTS)]
    + [f"{name} double" for name in METRICS]
)


@dataclass(frozen=True)
class ExperimentResult:
    """Holdout predictions (``row_id``, ``label``, ``score`` and ``flagged`` per ``model``) and per-model metrics.

    ``models`` maps run IDs to fitted models, in the same order as ``comparison``.
    """

    predictions: DataFrame
    comparison: list[Row]
    models: dict[str, SavedModel]


def score_with_models(examples: DataFrame, models: Mapping[str, Scorer]) -> DataFrame:
    """Score the examples with all models in a single pass, returning one row per example and model."""
    score_cols = [
        model.probability("features").alias(f"score_{index}")
        for index, model in enumerate(models.values())
    ]
    prediction_structs = [
        struct(
            lit(name).alias("model"),
            score.alias("score"),
            model.flags(score).alias("flagged"),
        )
        for index, (name, model) in enumerate(models.items())
        for score in [col(f"score_{index}")]
    ]
    return examples.select("row_id", "label", *score_cols).select(
        "row_id", "label", inline(array(*prediction_structs))
    )


def compare_models(predictions_df: DataFrame, model_names: Sequence[str]) -> list[Row]:
    """Return holdout metrics in ``model_names`` order. For an empty holdout, ROC-AUC is None and the rest are 0."""
    metrics_by_model = {
        row.model: row.asDict() for row in evaluate(predictions_df, ["model"]).collect()
    }
    defaults = {
        "frauds": 0,
        "normals": 0,
        **dict.fromkeys(CONFUSION_COUNTS, 0),
        **dict.fromkeys(METRICS, 0.0),
        "roc_auc": None,
    }
    rows = []
    for model_no, name in enumerate(model_names, 1):
        metrics = metrics_by_model.get(name, defaults)
        sizes = {
            "test_rows": metrics["frauds"] + metrics["normals"],
            "test_frauds": metrics["frauds"],
        }
        rows.append(
            Row(
                model_no=model_no,
                model=name,
                **sizes,
                **{key: metrics[key] for key in (*CONFUSION_COUNTS, *METRICS)},
            )
        )
    return rows


def comparison_report(comparison: Sequence[Row]) -> str:
    """Format each model's F1, ROC-AUC and recall to four decimal places, without selecting a best model."""

    def format_line(name: str, cells: Sequence[str]) -> str:
        return f"{name:<20}" + "".join(f"{cell:>9}" for cell in cells)

    def format_metrics(row: Row) -> list[str]:
        return [
            "-" if row[name] is None else f"{row[name]:.4f}"
            for name in COMPARED_METRICS
        ]

    return "\n".join(
        [
            format_line("model", COMPARED_METRICS),
            *(format_line(row.model, format_metrics(row)) for row in comparison),
        ]
    )


def fit_models(splits: Splits, trainers: Sequence[Trainer]) -> list[Fit]:
    """Fit the models concurrently on the training split, which must contain both classes."""
    training_set = TrainingSet(
        splits.train, len(splits.scaling.features), splits.train_balance
    )
    return run_concurrently(
        splits.train.sparkSession,
        [partial(trainer.fit, training_set) for trainer in trainers],
    )


def to_saved_model(fit_result: Fit, trainer: Trainer, splits: Splits) -> SavedModel:
    """Bundle a fitted model with its scaling, hyperparameters and training metadata."""
    balance = splits.train_balance
    notes = {
        "settings": asdict(trainer),
        "train_rows": balance.rows,
        "train_frauds": balance.frauds,
    }
    return SavedModel(fit_result.model, splits.scaling, notes | fit_result.details)


def start_model_run(
    record: ExperimentRecord,
    experiment: str,
    splits: Splits,
    trainer: Trainer,
    details: Mapping[str, Any],
) -> AbstractContextManager[Run]:
    """Start a tracked run with the trainer's hyperparameters and the training set size."""
    balance = splits.train_balance
    sizes = {
        "feature_count": len(splits.scaling.features),
        "train_rows": balance.rows,
        "train_frauds": balance.frauds,
    }
    return record.start_run(experiment, trainer.name, asdict(trainer), sizes | details)


def record_fit(
    run: Run, splits: Splits, trainer: Trainer, fit_result: Fit, metrics: Row
) -> SavedModel:
    """Log the model, holdout metrics, every fifth epoch's loss and, for a neural network, an input example."""
    spark = splits.test.sparkSession
    saved = to_saved_model(fit_result, trainer, splits)
    save_model(spark, saved, f"{run.folder}/model")
    example = (
        first_example(splits.test).first() if saved.model.kind == "network" else None
    )
    if example:
        feature_names = scaled_names(
            name.removesuffix("_scaled") for name in splits.scaling.features
        )
        features = dict(zip(feature_names, example.features, strict=True))
        Files(spark).write_json(
            f"{run.folder}/input_example.json",
            {"row_id": example.row_id, "features": features},
        )
    for name in METRICS:
        run.log(name, metrics[name])
    for epoch in range(
        LOSS_LOG_INTERVAL - 1, len(fit_result.epoch_losses), LOSS_LOG_INTERVAL
    ):
        run.log(LOSS_METRIC, fit_result.epoch_losses[epoch], epoch)
    run.details |= fit_result.details | {
        name: metrics[name] for name in ("test_rows", "test_frauds", *CONFUSION_COUNTS)
    }
    return saved


def run_model(
    record: ExperimentRecord,
    experiment: str,
    splits: Splits,
    trainer: Trainer,
    details: Mapping[str, Any] | None = None,
) -> ExperimentResult:
    """Fit and evaluate one model in its own run, which is logged before training starts."""
    with start_model_run(record, experiment, splits, trainer, details or {}) as run:
        (fit_result,) = fit_models(splits, [trainer])
        scored_df = score_with_models(splits.test, {trainer.name: fit_result.model})
        predictions_df = write_parquet(scored_df, f"{run.folder}/predictions")
        comparison = compare_models(predictions_df, [trainer.name])
        saved = record_fit(run, splits, trainer, fit_result, comparison[0])
    log.info("Finished run %s", run.run_id)
    return ExperimentResult(predictions_df, comparison, {run.run_id: saved})


def run_experiment(
    splits: Splits,
    trainers: Sequence[Trainer],
    record_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
) -> ExperimentResult:
    """Fit and evaluate the models concurrently, and add a comparison report to the experiment tracker.

    A failed model is logged as a ``FAILED`` run with its error, which is re-raised after the other runs finish.
    """
    spark = splits.train.sparkSession
    model_names = [trainer.name for trainer in trainers]
    if not model_names or len(set(model_names)) < len(model_names):
        raise ValueError(
            f"A comparison needs models with different names, not {model_names}"
        )
    tracker = ExperimentRecord(spark, record_dir)
    results = run_concurrently(
        spark,
        [
            partial(run_model, tracker, experiment, splits, trainer)
            for trainer in trainers
        ],
    )
    comparison = [
        Row(**result.comparison[0].asDict() | {"model_no": model_no})
        for model_no, result in enumerate(results, 1)
    ]
    models = {
        run_id: saved for result in results for run_id, saved in result.models.items()
    }
    tracker.add_report(min(models), f"{comparison_report(comparison)}\n")
    return ExperimentResult(
        reduce(DataFrame.union, (result.predictions for result in results)),
        comparison,
        models,
    )


def compare_and_publish(
    files: PreparedFiles | PlainCsvSplits,
    record_dir: str,
    model_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    trainers: Sequence[Trainer] = ALL_TRAINERS,
    model_to_publish: str = ForestTrainer.name,
) -> DataFrame:
    """Fit and evaluate all models, publish ``model_to_publish`` without refitting it, and return per-model metrics."""
    model_names = [trainer.name for trainer in trainers]
    if model_to_publish not in model_names:
        raise ValueError(
            f"The model to publish must be one of {model_names}, not '{model_to_publish}'"
        )
    splits = files.splits()
    result = run_experiment(splits, trainers, record_dir, experiment)
    run_id, saved = list(result.models.items())[model_names.index(model_to_publish)]
    publish_model(
        files.spark, replace(saved, notes=saved.notes | {"run_id": run_id}), model_dir
    )
    sizes = (
        len(splits.scaling.features),
        splits.train_balance.rows,
        splits.train_balance.frauds,
    )
    schema = f"{COMPARISON_SCHEMA}, feature_count int, train_rows bigint, train_frauds bigint"
    return create_local_df(
        files.spark, [(*metrics, *sizes) for metrics in result.comparison], schema
    )


def train_and_compare(
    spark: SparkSession,
    prepared_dir: str,
    record_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    trainers: Sequence[Trainer] = ALL_TRAINERS,
) -> ExperimentResult:
    """Train and compare models (all three by default) on prepared splits or plain ``train.csv`` and ``test.csv``."""
    return run_experiment(
        open_prepared(spark, prepared_dir).splits(), trainers, record_dir, experiment
    )


def cross_validate(
    splits: Splits, trainer: Trainer, output: str
) -> tuple[DataFrame, list[Row]]:
    """Compute out-of-fold scores for the training split without using the holdout set.

    Writes and returns the ``scores`` and each fold's counts and five metrics (``folds.json``).
    """
    folder = VersionedFolder(splits.train.sparkSession, output)
    with folder.new_version() as version:
        with Folds.of(splits.train, len(splits.scaling.features)) as folds:
            scores_df = write_parquet(
                out_of_fold_scores(folds, trainer), f"{version.path}/scores"
            )
        fold_metrics = sorted(evaluate(scores_df, ["fold_no"]).collect())
        folder.files.write_json(
            f"{version.path}/folds.json", [fold.asDict() for fold in fold_metrics]
        )
    for fold in fold_metrics:
        log.info("Fold %d: %s", fold.fold_no, {name: fold[name] for name in METRICS})
    return scores_df, fold_metrics


def fit_and_publish(
    split_files: PreparedFiles | PlainCsvSplits,
    model_dir: str,
    trainer: Trainer = ForestTrainer(),
    tag: str = "",
) -> Version:
    """Fit a model on the prepared training files only, and publish it with its scaling and feature order."""
    splits = split_files.splits(with_test=False)
    (fit_result,) = fit_models(splits, [trainer])
    version = publish_model(
        split_files.spark, to_saved_model(fit_result, trainer, splits), model_dir, tag
    )
    log.info("Published %s as %s", trainer.name, version.path)
    return version
