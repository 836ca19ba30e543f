"""Train, validate, publish and compare models on the prepared transactions.

Training raises ``ValueError`` unless the data contains both classes. A backtest records the failure and continues.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from fraudsieve.layout import FEATURES, TRANSACTIONS
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.models.scorer import Scorer
from fraudsieve.models.training import Fit, Trainer
from fraudsieve.models.validation import Folds, search_regularization
from fraudsieve.operators.metrics import CONFUSION_COUNTS, weighted_losses
from fraudsieve.operators.preparation import examples
from fraudsieve.operators.reliance import permutation_importance
from fraudsieve.operators.run_log import COMPARED_METRICS
from fraudsieve.plans import calibrate, promote, train
from fraudsieve.plans.backtest import backtest
from fraudsieve.plans.continue_training import continue_training
from fraudsieve.plans.end_to_end import run_all_stages
from fraudsieve.plans.prepare import prepare_table
from fraudsieve.queries.inputs import prepared, materialize_splits, transactions
from fraudsieve.runtime import (
    cached,
    run_concurrently,
    create_local_df,
    create_scratch_dir,
    repartition_if_small,
)
from fraudsieve.sources.model_store import (
    SavedModel,
    load_dense,
    load_forest,
    load_model,
    publish_model,
)
from fraudsieve.sources.tables import table_path

C_VALUES = (0.001, 0.01, 0.1, 1.0)


def _train_and_predict(
    spark: SparkSession, data_dir: str, trainer: Trainer
) -> DataFrame:
    result = train.run_experiment(
        materialize_splits(spark, data_dir),
        [trainer],
        create_scratch_dir(spark, "runs"),
    )
    return result.predictions.select(
        col("row_id").alias("txn_id"),
        "label",
        col("score").alias("fraud_probability"),
        col("flagged").cast("int").alias("predicted_class"),
    )


def train_logistic_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic regression baseline, log the run and model, and return the holdout predictions."""
    return _train_and_predict(spark, data_dir, LogisticTrainer())


def train_forest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest, log the run and model, and return the holdout predictions."""
    return _train_and_predict(spark, data_dir, ForestTrainer())


def train_network_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural network, log the run, losses and model, and return the holdout predictions."""
    return _train_and_predict(spark, data_dir, NetworkTrainer())


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the splits, train and log all three models, and return the holdout metrics for each."""
    output_dir = create_scratch_dir(spark, "comparison")
    prepare_table(transactions(spark, data_dir), TRANSACTIONS, f"{output_dir}/prepared")
    result = train.train_and_compare(
        spark, f"{output_dir}/prepared", f"{output_dir}/runs"
    )
    return create_local_df(spark, result.comparison, train.COMPARISON_SCHEMA)


def publish_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the prepared training files, publish and reload it, and return a summary of each tree."""
    output_dir = create_scratch_dir(spark, "publishing")
    prepared_files = prepare_table(
        transactions(spark, data_dir), TRANSACTIONS, f"{output_dir}/prepared"
    )
    train.fit_and_publish(prepared_files, f"{output_dir}/model")
    saved = load_model(spark, f"{output_dir}/model")
    features = saved.scaling.features
    train_counts = (saved.notes["train_rows"], saved.notes["train_frauds"])
    return create_local_df(
        spark,
        [
            (
                *shape,
                None if root_feature_idx is None else features[root_feature_idx],
                len(features),
                *train_counts,
            )
            for *shape, root_feature_idx in saved.model.tree_shapes()
        ],
        "tree_no int, depth int, leaf_count int, node_count int, root_feature string, feature_count int, "
        "train_rows bigint, train_frauds bigint",
    )


def raw_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the data, train and publish the forest, then return decisions for holdout and unlabeled transactions."""
    return run_all_stages(
        transactions(spark, data_dir),
        TRANSACTIONS,
        create_scratch_dir(spark, "stages"),
        run_id="first",
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model and return its coefficients and odds ratios, per standard deviation of each feature."""
    (fit_result,) = train.fit_models(
        materialize_splits(spark, data_dir), [LogisticTrainer()]
    )
    *weights, intercept = fit_result.model.layers.values.tolist()
    terms = enumerate(zip(("intercept", *FEATURES), (intercept, *weights), strict=True))
    return create_local_df(
        spark,
        [
            (position, term, coefficient, math.exp(coefficient))
            for position, (term, coefficient) in terms
        ],
        "feature_pos int, term string, coefficient double, odds_ratio double",
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest and rank the features by Gini importance."""
    (fit_result,) = train.fit_models(
        prepared(spark, data_dir).splits(), [ForestTrainer()]
    )
    importances = fit_result.model.importances().tolist()
    ranked_indices = sorted(range(len(FEATURES)), key=lambda index: -importances[index])
    return create_local_df(
        spark,
        [
            (index + 1, FEATURES[index], importances[index], rank)
            for rank, index in enumerate(ranked_indices, 1)
        ],
        "feature_pos int, feature string, importance double, importance_rank int",
    )


def logistic_c_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic model's regularization on the training split, to check the default C."""
    with Folds.of(
        prepared(spark, data_dir).splits().train, TRANSACTIONS.width
    ) as folds:
        return search_regularization(folds, C_VALUES)


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's out-of-fold predictions for the training split, and report five metrics per fold."""
    scored_df, _ = train.cross_validate(
        prepared(spark, data_dir).splits(),
        ForestTrainer(),
        create_scratch_dir(spark, "folds"),
    )
    return scored_df.select(
        col("row_id").alias("txn_id"),
        "fold_no",
        "label",
        col("score").alias("fraud_probability"),
    )


def models_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout before and after a save/load round trip. Reloaded models apply their own scaling to raw rows."""
    preparation = prepared(spark, data_dir)
    output_dir = create_scratch_dir(spark, "models")
    splits = preparation.splits()
    fit_results = train.fit_models(splits, train.ALL_TRAINERS)

    def save_and_load(trainer: Trainer, fit_result: Fit) -> SavedModel:
        publish_model(
            spark,
            train.to_saved_model(fit_result, trainer, splits),
            f"{output_dir}/{trainer.name}",
        )
        return load_model(spark, f"{output_dir}/{trainer.name}")

    trainer_results = list(zip(train.ALL_TRAINERS, fit_results, strict=True))
    reloaded_models = run_concurrently(
        spark, [partial(save_and_load, *pair) for pair in trainer_results]
    )

    rescaled_cols = [
        saved.scaling.vector().alias(f"rescaled_{index}")
        for index, saved in enumerate(reloaded_models)
    ]
    holdout_df = examples(
        preparation.raw(train=False),
        TRANSACTIONS,
        splits.scaling.vector(),
        *rescaled_cols,
    )
    score_structs = [
        struct(
            lit(trainer.name).alias("model"),
            fit_result.model.probability("features").alias("probability_before"),
            reloaded_models[index]
            .model.probability(f"rescaled_{index}")
            .alias("probability_after"),
        )
        for index, (trainer, fit_result) in enumerate(trainer_results)
    ]
    scored_df = holdout_df.select(
        col("row_id").alias("txn_id"), "label", array(*score_structs).alias("models")
    )
    return scored_df.select("txn_id", "label", inline("models")).select(
        "model", "txn_id", "label", "probability_before", "probability_after"
    )


def network_continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the saved network for 20 resumable full-batch steps on current data, returning both losses after each."""
    network = load_dense(spark, table_path(data_dir, "dense_units"), "network")
    return continue_training(
        prepared(spark, data_dir), network, create_scratch_dir(spark, "continued")
    )


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved network's class-weighted training loss and standard log loss for each split."""
    network = load_dense(spark, table_path(data_dir, "dense_units"), "network")
    examples_df = repartition_if_small(prepared(spark, data_dir).examples())
    return weighted_losses(
        examples_df.select("split", "label", network.margin("features").alias("margin"))
    )


def _load_saved_models(spark: SparkSession, data_dir: str) -> dict[str, Scorer]:
    units_path = table_path(data_dir, "dense_units")
    return {
        LogisticTrainer.name: load_dense(spark, units_path, "logistic"),
        ForestTrainer.name: load_forest(spark, table_path(data_dir, "forest_nodes")),
        NetworkTrainer.name: load_dense(spark, units_path, "network"),
    }


def calibrate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the three saved models on the training split and return raw and calibrated holdout probabilities."""
    models = _load_saved_models(spark, data_dir)
    splits = prepared(spark, data_dir).splits()
    output_dir = create_scratch_dir(spark, "calibrations")
    calibrate.store_calibrations(repartition_if_small(splits.train), models, output_dir)
    scores_df = calibrate.calibrated_scores(
        splits.test, models, calibrate.load_calibrations(spark, output_dir)
    )
    return scores_df.selectExpr(
        "model",
        "row_id AS txn_id",
        "label",
        "raw_probability",
        "calibrated_probability",
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three saved models' confusion counts, F1, ROC-AUC and recall on one holdout, without retraining."""
    models = _load_saved_models(spark, data_dir)
    holdout_df = repartition_if_small(prepared(spark, data_dir).splits().test)
    with cached(
        train.score_with_models(holdout_df, models).drop("row_id")
    ) as predictions_df:
        comparison = train.compare_models(predictions_df, list(models))
    return create_local_df(spark, comparison, train.COMPARISON_SCHEMA).select(
        "model_no", "model", *CONFUSION_COUNTS, *COMPARED_METRICS
    )


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance on the holdout for each saved model."""
    return permutation_importance(
        prepared(spark, data_dir).splits().test,
        _load_saved_models(spark, data_dir),
        FEATURES,
    )


def weekly_backtest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model and the forest on each week after training on earlier weeks, logging every run."""
    runs_df = backtest(
        transactions(spark, data_dir),
        TRANSACTIONS,
        "arrived_at",
        create_scratch_dir(spark, "runs"),
    )
    return runs_df.drop("backtest_id", "run_id").withColumnRenamed(
        "period_start", "week_start"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a new forest if it ranks the holdout better than the saved one. Return saved, new and served scores."""
    output_dir = create_scratch_dir(spark, "promotion")
    publish_model(
        spark,
        load_model(spark, table_path(data_dir, "forest_nodes")),
        f"{output_dir}/model",
    )
    result = promote.retrain_and_promote(
        transactions(spark, data_dir),
        TRANSACTIONS,
        f"{output_dir}/model",
        f"{output_dir}/runs",
    )
    models = {
        "saved_probability": result.before,
        "new_probability": result.new,
        "served_probability": result.after,
    }
    scores_df = promote.holdout_probabilities(result.preparation, models)
    return scores_df.withColumnRenamed("row_id", "txn_id").withColumn(
        "promoted", lit(result.decision.promoted)
    )
