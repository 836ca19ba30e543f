"""ROC and precision-recall curves, threshold sweeps and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from fraudsieve.operators.metrics import CONFUSION_COUNTS, class_aggregates, rates
from fraudsieve.operators.ordering import compute_range_boundaries, running_totals


def _curve_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts with each distinct score as the threshold, flagging rows at or above it."""
    score_counts = scored.groupBy(*by, "score").agg(*class_aggregates())
    totals = running_totals(
        score_counts,
        by,
        "score",
        ["frauds", "normals"],
        compute_range_boundaries(scored, "score"),
        descending=True,
    )
    tp = col("frauds_so_far")
    fp = col("normals_so_far")
    return totals.select(
        *by,
        col("score").alias("threshold"),
        col("frauds").alias("frauds_here"),
        tp.alias("tp"),
        fp.alias("fp"),
        (col("frauds_in_all") - tp).alias("fn"),
        (col("normals_in_all") - fp).alias("tn"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every point of the ROC and precision-recall curves. A rate is null if its class is missing."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    return _curve_points(scored, by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        try_divide(tp, tp + fn).alias("true_positive_rate"),
        try_divide(fp, fp + tn).alias("false_positive_rate"),
        *rates("precision"),
    )


def precision_recall_summary(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute average precision and the highest threshold that maximizes F1. Both are null for groups without frauds."""
    points = _curve_points(scored, by).select("*", *rates("precision", "recall", "f1"))
    summary = points.groupBy(*by).agg(
        F.sum("frauds_here").alias("frauds"),
        F.sum(col("precision") * col("frauds_here")).alias("summed_precision"),
        F.max(struct("f1", "threshold", "precision", "recall")).alias("best"),
    )
    best_point = when(col("frauds") > 0, col("best"))
    return summary.select(
        *by,
        "frauds",
        try_divide("summed_precision", "frauds").alias("average_precision"),
        *(
            best_point[name].alias(f"best_{name}")
            for name in ("threshold", "f1", "precision", "recall")
        ),
    )


def threshold_index(score: Column, steps: int, strictly: bool) -> Column:
    """Return the largest k with ``k / steps < score``, or ``k / steps <= score`` if ``strictly`` is false.

    Floating-point multiplication can cross a threshold: 0.07 * 100 is greater than 7. The product is
    therefore only used to find the nearest threshold, which is then compared directly with the score.
    """
    nearest_index = floor(score * steps + 0.5).cast("int")
    meets_threshold = (
        score > nearest_index / steps if strictly else score >= nearest_index / steps
    )
    return when(meets_threshold, nearest_index).otherwise(nearest_index - 1)


def threshold_sweep(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates when flagging scores above each whole percentage from 1 to 99.

    Scores are pre-aggregated into one bucket per percentage, so the sweep does not grow with the row count.
    """
    score_bucket = threshold_index(col("score"), 100, strictly=True).alias("passed")
    histogram = scored.groupBy(*by, score_bucket).agg(*class_aggregates())
    exploded = histogram.withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
    flagged = col("passed") >= col("threshold_pct")
    cases = (
        (flagged, "frauds"),
        (flagged, "normals"),
        (~flagged, "frauds"),
        (~flagged, "normals"),
    )
    counts = [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in zip(CONFUSION_COUNTS, cases, strict=True)
    ]
    return (
        exploded.groupBy(*by, "threshold_pct")
        .agg(*counts)
        .select("*", *rates("precision", "recall", "f1"))
    )


def calibration(scored: DataFrame, by: Sequence[str], num_bins: int = 10) -> DataFrame:
    """Compare mean score with observed fraud rate in equal-width score bins. A score of 1 falls in the last bin."""
    bin_index = least(
        threshold_index(col("score"), num_bins, strictly=False), lit(num_bins - 1)
    ).alias("band")
    error = col("score") - col("label")
    return scored.groupBy(*by, bin_index).agg(
        count("*").alias("row_count"),
        F.sum("label").alias("frauds"),
        avg("score").alias("mean_score"),
        avg("label").alias("fraud_rate"),
        avg(error * error).alias("brier_score"),
    )
