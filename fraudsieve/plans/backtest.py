"""Walk-forward backtesting: test on each period after training on all earlier ones, to avoid look-ahead bias."""

from __future__ import annotations

import itertools
import logging
import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_entries, to_json, trunc, when

from fraudsieve.functions.sqltext import quoted
from fraudsieve.layout import Layout
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.training import Trainer
from fraudsieve.operators.metrics import CONFUSION_COUNTS, class_aggregates
from fraudsieve.operators.preparation import Splits, examples, filter_usable_rows
from fraudsieve.operators.scaling import (
    Scaling,
    explode_features,
    moment_aggregates,
    running_moments,
)
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.plans.train import run_model
from fraudsieve.runtime import cached, collect_if_small, run_concurrently
from fraudsieve.sources.experiments import FINISHED, ExperimentRecord

log = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "backtest"
BACKTESTED = (LogisticTrainer(), ForestTrainer())
PERIODS = ("week", "month", "quarter", "year")
SIZES = ("train_rows", "train_frauds", "test_rows", "test_frauds")
MAX_PERIODS = 1000


def expanding_windows(
    df: DataFrame, layout: Layout, time_column: str, period: str = "week"
) -> Iterator[tuple[date, Splits, ClassBalance]]:
    """Yield the start date, splits and holdout class counts of each period that has a valid row.

    The period is the holdout, and all earlier periods form the training set. Both are scaled with training set
    statistics, merged from per-period moments computed in one pass. Each split is a time range filter, so its
    scan skips files and row groups outside that range. Rows with a null time are excluded.
    """
    if period not in PERIODS:
        raise ValueError(f"A period is one of {PERIODS}, not '{period}'")
    event_time = col(quoted(time_column))
    valid_df = filter_usable_rows(df, layout).filter(event_time.isNotNull())
    passthrough_cols = trunc(event_time.cast("date"), period).alias(
        "start"
    ), layout.label_column().alias("label")
    exploded_df = explode_features(valid_df, layout.vector(), *passthrough_cols)
    with cached(
        exploded_df.groupBy("start", "feature_pos").agg(
            *moment_aggregates(), *class_aggregates()
        )
    ) as moments_df:
        class_counts = collect_if_small(
            moments_df.filter("feature_pos = 1").select("start", "normals", "frauds"),
            MAX_PERIODS,
        )
        if class_counts is None:
            raise ValueError(
                f"The rows fall in over {MAX_PERIODS} periods; choose a longer one than a {period}"
            )
        cumulative_stats = running_moments(moments_df, "start").collect()
    balances = {
        row["start"]: ClassBalance(row["normals"], row["frauds"])
        for row in class_counts.to_pylist()
    }

    def is_before(day: date | None) -> Column:
        return (
            event_time < lit(day).cast(df.schema[time_column].dataType)
            if day
            else lit(True)
        )

    train_balance, scaling = ClassBalance(0, 0), Scaling(
        list(layout.features), 0, [None] * layout.width, [None] * layout.width
    )
    period_ends = [*sorted(balances)[1:], None]
    for (start, feature_stats), end in zip(
        itertools.groupby(sorted(cumulative_stats), lambda row: row.start), period_ends
    ):
        split_dfs = valid_df.filter(is_before(start)), valid_df.filter(
            ~is_before(start) & is_before(end)
        )
        train_df, test_df = (
            examples(split_df, layout, scaling.vector()) for split_df in split_dfs
        )
        yield start, Splits(train_df, test_df, scaling, train_balance), balances[start]
        train_balance += balances[start]
        means, stddevs = zip(
            *((row.mean_value, row.std_value) for row in feature_stats)
        )
        scaling = Scaling(
            list(layout.features), train_balance.rows, list(means), list(stddevs)
        )


def backtest(
    df: DataFrame,
    layout: Layout,
    time_column: str,
    tracking_dir: str,
    trainers: Sequence[Trainer] = BACKTESTED,
    period: str = "week",
    experiment: str = DEFAULT_EXPERIMENT,
    parallelism: int = 3,
) -> DataFrame:
    """Log a run for each period and model, and return the runs in the ``backtest_runs`` schema.

    A failed run is logged with its error and does not stop the others. The first period has no training data, so
    its runs always fail. Each run caches its own training rows, so ``parallelism`` bounds memory usage.
    """
    spark = df.sparkSession
    backtest_id = uuid.uuid4().hex
    tracker = ExperimentRecord(spark, tracking_dir)

    def try_run_model(
        start: date, splits: Splits, test_balance: ClassBalance, trainer: Trainer
    ) -> None:
        details = {"backtest_id": backtest_id, "period_start": start}
        details |= {"test_rows": test_balance.rows, "test_frauds": test_balance.frauds}
        try:
            run_model(tracker, experiment, splits, trainer, details)
        except Exception as error:
            log.warning(
                "%s failed for the %s from %s: %s", trainer.name, period, start, error
            )

    windows = expanding_windows(df, layout, time_column, period)
    run_concurrently(
        spark,
        [
            partial(try_run_model, *window, trainer)
            for window in windows
            for trainer in trainers
        ],
        parallelism,
    )
    return backtest_runs(tracker).filter(col("backtest_id") == backtest_id)


def backtest_runs(tracker: ExperimentRecord) -> DataFrame:
    """Return all backtest runs with their settings and sizes. Only finished runs have confusion counts and ROC-AUC."""
    details = col("details")
    is_finished = col("run_status") == FINISHED
    auc_df = (
        tracker.metrics()
        .filter("metric_name = 'roc_auc'")
        .select("run_id", col("metric_value").alias("roc_auc"))
    )
    return (
        tracker.runs()
        .filter(details["backtest_id"].isNotNull())
        .join(auc_df, "run_id", "left")
        .select(
            details["backtest_id"].alias("backtest_id"),
            "run_id",
            details["period_start"].cast("date").alias("period_start"),
            col("run_name").alias("model"),
            "run_status",
            to_json(map_from_entries("params")).alias("settings"),
            "error_text",
            *(details[name].cast("bigint").alias(name) for name in SIZES),
            *(
                when(is_finished, details[name].cast("bigint")).alias(name)
                for name in CONFUSION_COUNTS
            ),
            "roc_auc",
        )
    )
