"""Query training run logs, which can contain duplicate, corrected and invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    sort_array,
    transform,
)

from fraudsieve.functions.vectors import is_finite
from fraudsieve.operators.ordering import latest_per_key, with_rank
from fraudsieve.runtime import checkpoint_to_scratch

LOSS_METRIC = "train_loss"
LOSS_LOG_INTERVAL = 5
METRIC_KEYS = ("run_id", "metric_name", "step_no")
COMPARED_METRICS = ("f1", "roc_auc", "recall")


def _current(
    log_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str] = ("logged_at",),
) -> DataFrame:
    """Return the latest finite value for each key, choosing the larger value on a tie."""
    return latest_per_key(
        log_df.filter(is_finite(col(value_col))), keys, [*order_by, value_col]
    )


def latest_metrics(metric_log_df: DataFrame) -> DataFrame:
    """Return the latest finite value per run, metric and step."""
    return _current(metric_log_df, METRIC_KEYS, "metric_value").select(
        *METRIC_KEYS, "metric_value"
    )


def epoch_losses(
    batch_losses_df: DataFrame, interval: int = LOSS_LOG_INTERVAL
) -> DataFrame:
    """Return the unweighted mean batch loss for every ``interval``-th epoch, keyed by 0-based epoch number."""
    sampled_df = batch_losses_df.filter(pmod("epoch_no", lit(interval)) == interval - 1)
    latest_df = _current(sampled_df, ["run_id", "epoch_no", "batch_no"], "loss")
    by_epoch = latest_df.groupBy("run_id", col("epoch_no").alias("step_no"))
    return by_epoch.agg(count("*").alias("batches"), avg("loss").alias(LOSS_METRIC))


def finished_runs(runs_df: DataFrame, metric_log_df: DataFrame) -> DataFrame:
    """Return finished runs with their sorted settings and their final F1, ROC-AUC and recall."""
    filtered_df = metric_log_df.filter(col("metric_name").isin(*COMPARED_METRICS))
    latest_df = _current(
        filtered_df, ["run_id", "metric_name"], "metric_value", ["step_no", "logged_at"]
    )
    metrics_df = (
        latest_df.groupBy("run_id")
        .pivot("metric_name", list(COMPARED_METRICS))
        .max("metric_value")
    )

    valid_params = F.filter(
        "params",
        lambda param: param.param_name.isNotNull() & param.param_value.isNotNull(),
    )
    formatted_params = transform(
        sort_array(valid_params),
        lambda param: concat_ws("=", param.param_name, param.param_value),
    )
    finished_df = runs_df.filter(col("run_status") == "FINISHED").select(
        "run_id",
        "experiment",
        "run_name",
        concat_ws(";", formatted_params).alias("settings"),
    )
    return finished_df.join(metrics_df, "run_id", "left")


def compare_runs(runs_df: DataFrame, metric_log_df: DataFrame) -> DataFrame:
    """Return finished runs with a 1-based ``auc_rank`` within each experiment, null for runs without ROC-AUC."""
    finished_df = checkpoint_to_scratch(
        finished_runs(runs_df, metric_log_df), "finished-runs"
    )
    return with_rank(finished_df, "experiment", "roc_auc", "auc_rank")
