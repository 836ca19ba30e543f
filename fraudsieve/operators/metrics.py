"""Classification metrics per group of scored rows.

Scored rows have a ``label`` (1 fraud, 0 normal), a ``score`` from 0 to 1 and, for threshold-based
metrics, a boolean ``flagged``. Metrics are unweighted and reported for the fraud class only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fraudsieve.functions.decisions import safe_divide, sigmoid, softplus
from fraudsieve.operators.ordering import (
    RANGE_COLUMN,
    compute_range_boundaries,
    with_range,
)

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
RATES = ("accuracy", "precision", "recall", "f1")
METRICS = (*RATES, "roc_auc")


def is_fraud() -> Column:
    return col("label") == 1


def class_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``frauds`` and ``normals`` counts."""
    return [
        count_if(is_fraud()).alias("frauds"),
        count_if(~is_fraud()).alias("normals"),
    ]


def confusion_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``tp``, ``fp``, ``fn`` and ``tn`` counts."""
    fraud, flagged = is_fraud(), col("flagged")
    conditions = (
        flagged & fraud,
        flagged & ~fraud,
        ~flagged & fraud,
        ~flagged & ~fraud,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COUNTS, conditions, strict=True)
    ]


def sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def rates(*names: str) -> list[Column]:
    """Compute the named rates (all four by default) from the confusion counts. Undefined rates are 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    fractions = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return [safe_divide(*fractions[name]).alias(name) for name in names or RATES]


def confusion(scored: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Compute the confusion counts and all four rates per group. Supports streaming DataFrames."""
    return scored.groupBy(*by).agg(*confusion_aggregates()).select("*", *rates())


def count_ordered_pairs(
    buckets: DataFrame,
    by: Sequence[str],
    order_col: str,
    extra_sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ordered buckets, adding to ``pairs`` the (fraud, normal) pairs whose normal is in a lower bucket."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    normals_below = coalesce(F.sum("normals").over(preceding_window), lit(0)).cast(
        "double"
    )
    pair_counts = buckets.withColumn(
        "pairs", col("pairs") + col("frauds") * normals_below
    )
    return pair_counts.groupBy(*by).agg(
        *sums("pairs", "frauds", "normals", *extra_sum_cols)
    )


def tied_pairs() -> Column:
    """Count the (fraud, normal) pairs within a bucket as ties, weighting each by 0.5."""
    return col("frauds").cast("double") * col("normals") / 2


def pair_fraction(pairs_col: str) -> Column:
    """Return a pair count as a fraction of all (fraud, normal) pairs, or null if a class is missing."""
    return try_divide(col(pairs_col), col("frauds").cast("double") * col("normals"))


def _with_auc(
    scored: DataFrame,
    by: Sequence[str],
    extra_aggs: Sequence[Column],
    extra_names: Sequence[str],
) -> DataFrame:
    score_counts = (
        scored.groupBy(*by, "score")
        .agg(*class_aggregates(), *extra_aggs)
        .withColumn("pairs", tied_pairs())
    )
    bucketed = with_range(
        score_counts, "score", compute_range_boundaries(scored, "score")
    )
    per_range = count_ordered_pairs(bucketed, [*by, RANGE_COLUMN], "score", extra_names)
    per_group = count_ordered_pairs(per_range, by, RANGE_COLUMN, extra_names)
    return per_group.select(
        *by, "frauds", "normals", *extra_names, pair_fraction("pairs").alias("roc_auc")
    )


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC-AUC: the fraction of (fraud, normal) pairs where the fraud scores higher, with ties as 0.5.

    Pairs are counted without being materialized, first within score ranges and then across them.
    The input is read twice, so persist or cache it if it is expensive to compute.
    """
    return _with_auc(scored, by, [], [])


def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts, confusion counts and all five metrics per group."""
    per_group = _with_auc(scored, by, confusion_aggregates(), CONFUSION_COUNTS)
    return per_group.select(
        *by, "frauds", "normals", *CONFUSION_COUNTS, *rates(), "roc_auc"
    )


def weighted_losses(margins: DataFrame) -> DataFrame:
    """Compute the mean class-weighted loss per ``split`` from each row's ``margin``.

    Frauds are weighted by the training normal-to-fraud ratio in both splits. ``training_loss`` treats the
    probability as the logit, matching the network's training; ``margin_loss`` is the standard log loss.
    """
    outputs = {"training_loss": sigmoid(col("margin")), "margin_loss": col("margin")}
    loss_aggs = []
    for name, output in outputs.items():
        loss_aggs.append(
            F.sum(when(is_fraud(), softplus(-output)).otherwise(0.0)).alias(
                f"{name}_frauds"
            )
        )
        loss_aggs.append(
            F.sum(when(~is_fraud(), softplus(output)).otherwise(0.0)).alias(
                f"{name}_normals"
            )
        )
    per_split = margins.groupBy("split").agg(*class_aggregates(), *loss_aggs)

    # There are at most two rows to collect, and both need the weight from the training split.
    pos_weight = F.max(
        when(col("split") == "train", try_divide("normals", "frauds"))
    ).alias("pos_weight")
    with_weight = per_split.agg(
        pos_weight, collect_list(struct("*")).alias("splits")
    ).select("pos_weight", inline("splits"))
    row_count = col("frauds") + col("normals")
    mean_losses = [
        (
            (col("pos_weight") * col(f"{name}_frauds") + col(f"{name}_normals"))
            / row_count
        ).alias(name)
        for name in outputs
    ]
    return with_weight.select(
        "split", row_count.alias("row_count"), "pos_weight", *mean_losses
    )
