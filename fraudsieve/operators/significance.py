"""DeLong's test for a significant difference in two models' ROC-AUC on the same transactions (DeLong et al., 1988).

The placement value of a fraud is the fraction of normal transactions that score lower; that of a normal transaction
is the fraction of frauds that score higher. Both are computed from running totals over score ranges, which avoids
a (fraud, normal) cross join and never sends all of a model's scores to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, least, posexplode, when

from fraudsieve.operators.metrics import is_fraud
from fraudsieve.operators.ordering import (
    latest_per_key,
    compute_range_boundaries,
    running_totals,
)
from fraudsieve.operators.score_log import DECISION_KEYS, labelled_scores, model_pairs
from fraudsieve.runtime import checkpoint_to_scratch

PAIR_KEYS = ("model_a", "model_b")
_CELL_KEYS = (*PAIR_KEYS, "label", "score_a", "score_b")
# Standard normal quantile for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96


def _class_count_aggregates() -> list[Column]:
    rows, label = col("rows"), col("label")
    return [
        F.sum(rows * label).alias("frauds"),
        F.sum(rows * (1 - label)).alias("normals"),
    ]


def _placements(counts_df: DataFrame) -> DataFrame:
    """Compute the placement values ``of_fraud`` and ``of_normal`` per model pair, ``side`` and ``score``."""
    long_df = counts_df.select(
        *PAIR_KEYS,
        "label",
        "rows",
        posexplode(array("score_a", "score_b")).alias("side", "score"),
    )
    per_score_df = long_df.groupBy(*PAIR_KEYS, "side", "score").agg(
        *_class_count_aggregates()
    )
    totals_df = running_totals(
        per_score_df,
        [*PAIR_KEYS, "side"],
        "score",
        ["frauds", "normals"],
        compute_range_boundaries(long_df, "score"),
    )
    return totals_df.selectExpr(
        *PAIR_KEYS,
        "side",
        "score",
        "try_divide(normals_so_far - normals / 2, normals_in_all) AS of_fraud",
        "try_divide(frauds_in_all - frauds_so_far + frauds / 2, frauds_in_all) AS of_normal",
    )


def auc_differences(
    log_df: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Return both ROC-AUCs, the standard error of their difference and ``significant`` per model pair in a score log.

    Uses the latest labelled score per model and transaction. Each pair is compared on the transactions that both
    models scored with the same label. The statistics are null unless these include at least two of each class.
    """
    scores_df = labelled_scores(log_df).filter(col("txn_id").isNotNull())
    pairs_df = model_pairs(
        latest_per_key(scores_df, DECISION_KEYS, ["scored_at", "row_id"]),
        ["txn_id", "label"],
        "score",
    )
    renamed_df = pairs_df.select(
        "a.model_name", "b.model_name", "label", "a.score", "b.score"
    ).toDF(*_CELL_KEYS)
    aggregated_df = renamed_df.groupBy(*_CELL_KEYS).agg(count("*").alias("rows"))
    counts_df = checkpoint_to_scratch(aggregated_df, "score-pairs")
    placements_df = checkpoint_to_scratch(_placements(counts_df), "placements")
    for side, name in enumerate("ab"):
        side_df = placements_df.filter(col("side") == side).withColumnRenamed(
            "score", f"score_{name}"
        )
        placement = (
            when(is_fraud(), col("of_fraud")).otherwise(col("of_normal")).alias(name)
        )
        counts_df = counts_df.join(side_df, [*PAIR_KEYS, f"score_{name}"]).select(
            *counts_df.columns, placement
        )

    per_class_df = counts_df.groupBy(*PAIR_KEYS, "label").agg(
        F.sum("rows").alias("rows"),
        *(expr(f"sum(rows * {name}) / sum(rows) AS auc_{name}") for name in "ab"),
        expr(
            "sum(rows * pow(a - b, 2)) - pow(sum(rows * (a - b)), 2) / sum(rows) AS squares"
        ),
        expr("min(a - b) < max(a - b) AS varies"),
    )
    per_pair_df = per_class_df.groupBy(*PAIR_KEYS).agg(
        *_class_count_aggregates(),
        *(
            F.max(when(is_fraud(), col(name))).alias(name)
            for name in ("auc_a", "auc_b")
        ),
        expr(
            "sqrt(sum(try_divide(if(varies, greatest(squares, 0), 0) / rows, rows - 1))) AS std_error"
        ),
    )
    result_df = per_pair_df.withColumn(
        "significant", expr("abs(auc_a - auc_b)") > critical_value * col("std_error")
    )
    is_testable = least("frauds", "normals") >= 2
    stat_cols = (
        when(is_testable, col(name)).alias(name)
        for name in ("auc_a", "auc_b", "std_error", "significant")
    )
    return result_df.select(*PAIR_KEYS, "frauds", "normals", *stat_cols)
