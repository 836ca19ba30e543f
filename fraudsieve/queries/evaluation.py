"""Queries that evaluate models from their logged scores and training runs from their logged metrics.

Metrics only include rows with a score in [0, 1] and a label of 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudsieve.functions.decisions import decision_columns
from fraudsieve.operators import (
    curves,
    cutoffs,
    estimates,
    metrics,
    run_log,
    score_log,
    significance,
)
from fraudsieve.plans import maintain
from fraudsieve.runtime import create_scratch_dir
from fraudsieve.sources.tables import read_table

BY_MODEL = ["model_name"]
REVIEW_EXPERIMENT = "holdout_review"


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.labelled_scores(_read_score_log(spark, data_dir))


def format_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid logged score to a decision, using the decision rule for its model type."""
    flagged = col("flagged")
    return score_log.valid_scores(_read_score_log(spark, data_dir)).select(
        "score_id",
        flagged.cast("int").alias("predicted_class"),
        *decision_columns(col("score"), flagged),
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, and fraud-class precision, recall and F1."""
    return metrics.confusion(_scored(spark, data_dir), BY_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(_scored(spark, data_dir), BY_MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's area under the ROC curve to within 0.001 using a histogram."""
    return estimates.approximate_roc_auc(_scored(spark, data_dir), BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return curves.roc_curve(_scored(spark, data_dir), BY_MODEL)


def precision_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision and the threshold that maximizes its F1."""
    return curves.precision_recall_summary(_scored(spark, data_dir), BY_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and metrics at every threshold from 1% to 99%."""
    return curves.threshold_sweep(_scored(spark, data_dir), BY_MODEL)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's weekly cost using the threshold that minimized cost over the preceding weeks."""
    return cutoffs.backtest_cutoffs(
        _scored(spark, data_dir), read_table(spark, data_dir, "card_transactions")
    )


def approx_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's threshold and recall at false positive rates of 1, 10 and 50 per 1,000."""
    return estimates.alert_thresholds(_scored(spark, data_dir), BY_MODEL)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed fraud rate across ten score bins."""
    return curves.calibration(_scored(spark, data_dir), BY_MODEL)


def metrics_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification errors and the missed fraud amount per model and merchant."""
    return score_log.errors_by_merchant(
        _scored(spark, data_dir), read_table(spark, data_dir, "card_transactions")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model pair's decisions on shared transactions, to assess replacing one with the other."""
    return score_log.agreement(_read_score_log(spark, data_dir))


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model pair's ROC-AUC difference on shared transactions is statistically significant."""
    return significance.auc_differences(_read_score_log(spark, data_dir))


def upsert_latest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the latest-decisions table through incremental upserts."""
    return maintain.catch_up_decisions(
        _read_score_log(spark, data_dir), create_scratch_dir(spark, "decisions")
    )


def log_evaluation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a run with five metrics for each model in the score log, and return the logged metrics."""
    return maintain.record_evaluations(
        _read_score_log(spark, data_dir),
        create_scratch_dir(spark, "runs"),
        REVIEW_EXPERIMENT,
    )


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neural network run's training loss at every fifth epoch."""
    return run_log.epoch_losses(read_table(spark, data_dir, "batch_losses"))


def merge_epoch_loss_into_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the epoch losses into a stored copy of the metric log, and return the merged log."""
    metric_log_df, batch_losses_df = (
        read_table(spark, data_dir, name) for name in ("run_metric_log", "batch_losses")
    )
    return maintain.merge_losses_into_log(
        metric_log_df, batch_losses_df, create_scratch_dir(spark, "metric-log")
    )


def compare_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's finished runs with their hyperparameters and final metrics, ranked by ROC-AUC."""
    runs_df, metric_log_df = (
        read_table(spark, data_dir, name)
        for name in ("training_runs", "run_metric_log")
    )
    return run_log.compare_runs(runs_df, metric_log_df)
