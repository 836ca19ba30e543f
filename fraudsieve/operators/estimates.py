"""Approximate metrics and quantiles with bounded error, for tables too large to sort."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    log,
    log1p,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from fraudsieve.functions.decisions import safe_divide
from fraudsieve.functions.vectors import is_finite
from fraudsieve.operators import metrics
from fraudsieve.operators.lookups import look_up
from fraudsieve.operators.scaling import explode_features
from fraudsieve.runtime import checkpoint_to_scratch, get_target_parallelism

CELLS_PER_LOGIT = 512


def _partition_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per task slot, not per input split, since one task merges all of a group's sketches."""
    return df.coalesce(get_target_parallelism(df.sparkSession))


def _logit_bucket(score: Column) -> Column:
    """Map scores to non-decreasing bucket indices. Buckets are narrower near 0 and 1, where scores concentrate."""
    max_bucket = 1000 * CELLS_PER_LOGIT
    bucket = floor((log(score) - log1p(-score)) * CELLS_PER_LOGIT)
    return when(score == 0, -max_bucket).when(score == 1, max_bucket).otherwise(bucket)


def approximate_roc_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Estimate ROC-AUC to within ``tolerance`` from a histogram of the scores.

    Only pairs in the same bucket can be miscounted, each by 0.5, so the histogram also gives an
    error bound. Groups whose bound exceeds the tolerance fall back to the exact computation.
    """
    histogram = scored.groupBy(*by, _logit_bucket(col("score")).alias("cell")).agg(
        *metrics.class_aggregates(), (F.min("score") < F.max("score")).alias("mixed")
    )
    histogram = histogram.withColumn("pairs", metrics.tied_pairs())
    histogram = histogram.withColumn(
        "doubtful", when(col("mixed"), col("pairs")).otherwise(0.0)
    )
    pair_counts = metrics.count_ordered_pairs(histogram, by, "cell", ["doubtful"])
    exceeds_tolerance = coalesce(
        metrics.pair_fraction("doubtful") > tolerance, lit(False)
    ).alias("too_rough")
    estimates = checkpoint_to_scratch(
        pair_counts.select(
            *by,
            "frauds",
            "normals",
            metrics.pair_fraction("pairs").alias("roc_auc"),
            exceeds_tolerance,
        ),
        "auc-estimates",
    )
    accepted = estimates.filter("NOT too_rough").drop("too_rough")
    fallback_groups = estimates.filter("too_rough").select(*by)
    if fallback_groups.isEmpty():
        return accepted
    return accepted.unionByName(
        metrics.roc_auc(
            look_up(scored, fallback_groups, by, salt_by="score", how="left_semi"), by
        )
    )


def alert_thresholds(
    scored: DataFrame,
    by: Sequence[str],
    alarms_per_1000: Sequence[int] = (1, 10, 50),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate a threshold for each false alarm budget, and compute exact counts of the rows it flags.

    Each threshold is the score of a normal row, with a relative rank error of at most ``rank_error`` among normal rows.
    """
    percentiles = [1 - budget / 1000 for budget in alarms_per_1000]
    normals = _partition_for_sketching(scored.filter(~metrics.is_fraud()))
    thresholds = normals.groupBy(*by).agg(
        percentile_approx("score", percentiles, math.ceil(1 / rank_error)).alias("cuts")
    )

    def aggregate_outcome(index: int, budget: int) -> Column:
        flagged = col("score") > col("cuts")[index]
        return struct(
            lit(budget).alias("alarms_per_1000"),
            F.max(col("cuts")[index]).alias("threshold"),
            count_if(flagged & ~metrics.is_fraud()).alias("false_alarms"),
            count_if(flagged & metrics.is_fraud()).alias("frauds_caught"),
        )

    outcomes = array(
        *(
            aggregate_outcome(index, budget)
            for index, budget in enumerate(alarms_per_1000)
        )
    ).alias("outcomes")
    alert_counts = (
        look_up(scored, thresholds, by, salt_by="row_id")
        .groupBy(*by)
        .agg(*metrics.class_aggregates(), outcomes)
    )
    return alert_counts.select(*by, "normals", "frauds", inline("outcomes")).select(
        *by,
        "alarms_per_1000",
        "normals",
        "frauds",
        "threshold",
        "false_alarms",
        "frauds_caught",
        safe_divide(col("frauds_caught"), col("frauds")).alias("recall"),
    )


def feature_quantiles(
    df: DataFrame, vector: Column, num_bins: int = 32, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the quantiles that divide each feature's finite values into ``num_bins`` equal-frequency bins."""
    values = explode_features(_partition_for_sketching(df), vector).filter(
        is_finite(col("value"))
    )
    quantiles = percentile_approx(
        "value", [k / num_bins for k in range(1, num_bins)], math.ceil(1 / rank_error)
    )
    per_feature = values.groupBy("feature_pos").agg(
        count("*").alias("value_count"), quantiles.alias("cuts")
    )
    return per_feature.select(
        "feature_pos", "value_count", posexplode("cuts").alias("index", "cut_value")
    ).select(
        "feature_pos", (col("index") + 1).alias("cut_no"), "value_count", "cut_value"
    )
