"""Model-agnostic permutation importance: the increase in loss when a feature is permuted (Breiman, 2001).

Rows are hashed by id into small buckets (rings), and each row takes its permuted value from the next row in its
bucket, wrapping around. This permutes every column without a global sort and is deterministic across clusters and
file layouts. All features and models share one shuffle, and scores are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    first,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from fraudsieve.kernels.lists import as_matrix
from fraudsieve.models.scorer import Scorer
from fraudsieve.operators.metrics import is_fraud
from fraudsieve.runtime import get_target_parallelism

RING_ROWS = 256
SEED = 42


def with_donor_features(
    examples: DataFrame, seed: int = SEED, bucket_size: int = RING_ROWS
) -> DataFrame:
    """Add ``donor``, the ``features`` of another row, using each row as a donor once. ``row_id`` must be unique.

    Buckets hold roughly ``bucket_size`` to ``2 * bucket_size`` rows. A row alone in its bucket is its own donor.
    """
    row_hash = xxhash64(lit(seed), "row_id")
    num_buckets = max(examples.count() // bucket_size, 1)
    # Set the partition count explicitly to prevent coalescing, since downstream scoring is expensive per byte.
    bucketed_df = examples.withColumn("_ring", pmod(row_hash, num_buckets)).repartition(
        get_target_parallelism(examples.sparkSession), "_ring"
    )
    bucket_window = Window.partitionBy("_ring").orderBy(row_hash, "row_id")
    donor = coalesce(
        lead("features").over(bucket_window), first("features").over(bucket_window)
    )
    return bucketed_df.withColumn("donor", donor).drop("_ring")


def _permuted_probabilities(model: Scorer) -> Column:
    """Return the baseline probability, then the probability with each feature in turn set to the donor's value."""
    width, predict = model.width, model.row_function()

    @arrow_udf("array<double>")
    def score(features: pa.Array, donors: pa.Array) -> pa.Array:
        base_matrix = as_matrix(features, width)
        donor_matrix = as_matrix(donors, width)
        variants = (
            np.where(np.arange(1, width + 1) == pos, donor_matrix, base_matrix)
            for pos in range(width + 1)
        )
        scores = np.column_stack(list(map(predict, variants)))
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, width + 1, dtype=np.int32), scores.ravel()
        )

    return score("features", "donor")


def _score_permutations(
    paired_df: DataFrame, models: Mapping[str, Scorer]
) -> DataFrame:
    """Return baseline and permuted scores and decisions, one row per example, ``model`` and ``feature_pos``."""
    score_cols = {name: f"scores_{index}" for index, name in enumerate(models)}
    scored_df = paired_df.select(
        "label",
        *(
            _permuted_probabilities(models[name]).alias(score_cols[name])
            for name in models
        ),
    )
    model_structs = (
        struct(lit(name).alias("model"), col(score_cols[name]).alias("scores"))
        for name in models
    )
    stacked_df = scored_df.select("label", inline(array(*model_structs)))
    exploded_scores = posexplode("scores").alias("feature_pos", "after")
    comparison_df = stacked_df.select(
        "label", "model", col("scores")[0].alias("before"), exploded_scores
    ).filter("feature_pos > 0")

    def flag_by_model(score_col: str) -> Column:
        return coalesce(
            *(
                when(col("model") == name, models[name].flags(col(score_col)))
                for name in models
            )
        )

    return comparison_df.withColumns(
        {"was_flagged": flag_by_model("before"), "is_flagged": flag_by_model("after")}
    )


def _balanced_mean(value: Column) -> Column:
    return (avg(when(is_fraud(), value)) + avg(when(~is_fraud(), value))) / 2


def permutation_importance(
    examples: DataFrame,
    models: Mapping[str, Scorer],
    features: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Compute permutation importance for each ``model`` and ``feature`` on labelled examples.

    ``base_loss`` is the class-balanced mean squared error of the probability. ``rank`` orders a model's features by
    descending ``loss_increase``, breaking ties by position. ``frauds_lost`` and ``alarms_added`` are net counts;
    ``decisions_changed`` counts both directions. Unused features get exactly 0, and correlated features may each
    appear unimportant. If a class is missing, losses and ranks are null. Empty input returns no rows.
    """
    if mismatched := [
        name for name, model in models.items() if model.width != len(features)
    ]:
        raise ValueError(
            f"The examples have {len(features)} features, which is not the width of {', '.join(mismatched)}"
        )
    scored_df = _score_permutations(
        with_donor_features(examples.select("row_id", "label", "features"), seed),
        models,
    )
    base_loss, permuted_loss = (
        (col(score_col) - col("label")) ** 2 for score_col in ("before", "after")
    )
    flag_delta = col("is_flagged").cast("long") - col("was_flagged").cast("long")
    importance_df = scored_df.groupBy("model", "feature_pos").agg(
        _balanced_mean(base_loss).alias("base_loss"),
        _balanced_mean(permuted_loss - base_loss).alias("loss_increase"),
        F.sum(when(is_fraud(), -flag_delta).otherwise(0)).alias("frauds_lost"),
        F.sum(when(~is_fraud(), flag_delta).otherwise(0)).alias("alarms_added"),
        count_if(flag_delta != 0).alias("decisions_changed"),
    )
    rank_window = Window.partitionBy("model").orderBy(
        desc("loss_increase"), "feature_pos"
    )
    rank = when(col("loss_increase").isNotNull(), row_number().over(rank_window)).alias(
        "rank"
    )
    name = element_at(lit(list(features)), col("feature_pos")).alias("feature")
    return importance_df.select(
        "model", "feature_pos", name, rank, *importance_df.columns[2:]
    )
