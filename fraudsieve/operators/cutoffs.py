"""Select alert thresholds by cost and backtest them on later periods.

Each alert costs one review, and each missed fraud costs its amount. Scores are pre-aggregated to one row per
model, period and whole percentage, so later stages do not grow with the scoring log. Only frauds are joined to
their transactions. Amounts are summed in whole cents, so ties break deterministically on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from fraudsieve.functions.vectors import is_finite
from fraudsieve.operators.curves import threshold_index
from fraudsieve.operators.metrics import CONFUSION_COUNTS, is_fraud, sums

PERIODS = ("day", "week", "month", "quarter", "year")
REVIEW_COST = 5.0
DEFAULT_PCT = 50

_GROUP_KEYS = ("model_name", "period_start")


def _histogram(scored: DataFrame, transactions: DataFrame, period: str) -> DataFrame:
    """Sum ``normals``, ``frauds`` and fraud ``cents`` by model, period and highest percentage exceeded (``passed``)."""
    day = col("scored_at").cast("date")
    amount = col("amount")
    period_start = day if period == "day" else trunc(day, period)
    bucket_keys = (*_GROUP_KEYS, "passed")
    bucketed = scored.filter(day.isNotNull()).withColumns(
        {
            "period_start": period_start,
            "passed": threshold_index(col("score"), 100, strictly=True),
        }
    )
    cents = when(is_finite(amount) & (amount > 0), F.round(amount * 100))
    # Pre-aggregate so that null or heavily duplicated ids do not skew the join.
    frauds = (
        bucketed.filter(is_fraud())
        .groupBy(*bucket_keys, "txn_id")
        .agg(count("*").alias("frauds"))
    )
    fraud_amounts = frauds.join(
        transactions.select("txn_id", "amount"), "txn_id", "left"
    )
    fraud_amounts = fraud_amounts.select(
        *bucket_keys, "frauds", (col("frauds") * cents).alias("cents")
    )
    normals = bucketed.filter(~is_fraud()).select(*bucket_keys, lit(1).alias("normals"))
    return (
        fraud_amounts.unionByName(normals, allowMissingColumns=True)
        .groupBy(*bucket_keys)
        .agg(*sums("normals", "frauds", "cents"))
    )


def _cutoff_outcomes(
    scored: DataFrame, transactions: DataFrame, period: str, review_cost: float
) -> DataFrame:
    """Compute confusion counts and cents ``missed`` and ``spent`` per model, period and threshold from 1% to 99%."""
    if period not in PERIODS:
        raise ValueError(f"A period is one of {PERIODS}, not '{period}'")
    if not 0 <= review_cost < math.inf:
        raise ValueError(
            f"A review must cost a finite amount of 0 or more, not {review_cost}"
        )
    thresholds = explode(sequence(lit(1), lit(99)))
    exploded = _histogram(scored, transactions, period).withColumn(
        "threshold_pct", thresholds
    )
    flagged = col("passed") >= col("threshold_pct")
    cases = {
        "tp": (flagged, "frauds"),
        "fp": (flagged, "normals"),
        "fn": (~flagged, "frauds"),
        "tn": (~flagged, "normals"),
        "missed": (~flagged, "cents"),
    }
    totals = (
        zeroifnull(F.sum(when(condition, col(sum_col)))).alias(name)
        for name, (condition, sum_col) in cases.items()
    )
    cost_cents = (col("tp") + col("fp")) * float(round(review_cost * 100)) + col(
        "missed"
    )
    return (
        exploded.groupBy(*_GROUP_KEYS, "threshold_pct")
        .agg(*totals)
        .withColumn("spent", cost_cents)
    )


def _min_cost_outcome(cost: Column) -> Column:
    """Select the lowest-cost outcome, breaking ties by the highest threshold, which raises the fewest alerts."""
    outcome = struct("threshold_pct", *CONFUSION_COUNTS, "missed", "spent")
    return min_by(outcome, struct(cost, -col("threshold_pct"))).alias("chosen")


def backtest_cutoffs(
    scored: DataFrame,
    transactions: DataFrame,
    period: str = "week",
    review_cost: float = REVIEW_COST,
    history: int | None = None,
) -> DataFrame:
    """Evaluate each model and period at the threshold that minimized cost over the preceding periods.

    ``scored`` holds labelled scores with ``model_name``, ``txn_id`` and ``scored_at``, and ``transactions`` holds one
    ``amount`` per ``txn_id``. A score above ``threshold_pct`` percent raises an alert. The threshold is selected on
    the model's last ``history`` periods with scores (all by default); the first period uses 50%. ``cost`` is reported
    with ``default_cost``, the cost at a fixed 50%, and ``hindsight_cost``, the period's minimum over all thresholds.

    Scores are not deduplicated, and those without a timestamp are excluded. A missed fraud whose amount is unknown,
    negative or non-finite has zero cost.
    """
    if history is not None and history < 1:
        raise ValueError(
            f"A cut-off needs at least one period of history, not {history}"
        )
    period_window = Window.partitionBy("model_name", "threshold_pct").orderBy(
        "period_start"
    )
    lookback_window = period_window.rowsBetween(
        -history if history else Window.unboundedPreceding, -1
    )
    outcomes = _cutoff_outcomes(scored, transactions, period, review_cost).withColumns(
        {
            "spent_before": F.sum("spent").over(lookback_window),
            "past_periods": count("*").over(lookback_window),
        }
    )
    is_default = col("threshold_pct") == DEFAULT_PCT
    per_period = outcomes.groupBy(*_GROUP_KEYS, "past_periods").agg(
        _min_cost_outcome(coalesce("spent_before", (~is_default).cast("double"))),
        (F.max(when(is_default, col("spent"))) / 100).alias("default_cost"),
        (F.min("spent") / 100).alias("hindsight_cost"),
    )
    return per_period.select(
        *_GROUP_KEYS,
        "past_periods",
        *(f"chosen.{name}" for name in ("threshold_pct", *CONFUSION_COUNTS)),
        (col("chosen.missed") / 100).alias("missed_amount"),
        (col("chosen.spent") / 100).alias("cost"),
        "default_cost",
        "hindsight_cost",
    )
