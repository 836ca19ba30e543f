"""Analyze the log of historical model scores for transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from fraudsieve.functions.decisions import is_flagged, prediction_name
from fraudsieve.functions.vectors import is_finite
from fraudsieve.operators.metrics import (
    CONFUSION_COUNTS,
    confusion_aggregates,
    rates,
    sums,
)
from fraudsieve.operators.ordering import latest_per_key

DECISION_SCHEMA = (
    "txn_id bigint, model_name string, score_id bigint, scored_at timestamp_ntz, score double, "
    "prediction string, is_fraud boolean"
)
DECISION_KEYS = ("txn_id", "model_name")
DECISION_RECENCY = ("scored_at", "score_id")


def valid_scores(log_df: DataFrame) -> DataFrame:
    """Filter to scores in [0, 1] and add ``flagged`` using the decision rule for each row's ``model_kind``."""
    valid_df = log_df.filter(col("score").between(0.0, 1.0))
    return valid_df.withColumn("flagged", is_flagged(col("score"), col("model_kind")))


def labelled_scores(log_df: DataFrame) -> DataFrame:
    """Return valid scores with a known label, in the schema that the metrics expect."""
    labelled_df = valid_scores(log_df).filter(col("true_class").isin(0, 1))
    return labelled_df.withColumnsRenamed({"true_class": "label", "score_id": "row_id"})


def latest_decisions(log_df: DataFrame) -> DataFrame:
    """Return the latest decision per transaction and model."""
    valid_df = valid_scores(log_df).filter(col("txn_id").isNotNull())
    return latest_per_key(valid_df, DECISION_KEYS, DECISION_RECENCY).select(
        *DECISION_KEYS,
        "score_id",
        "scored_at",
        "score",
        prediction_name(col("flagged")).alias("prediction"),
        col("flagged").alias("is_fraud"),
    )


def errors_by_merchant(scored_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Compute confusion counts and missed amount per model and merchant. Unknown merchants are grouped under null.

    Scores are pre-aggregated per transaction and model so that null or hot join keys do not skew the join.
    """
    counts_df = scored_df.groupBy("txn_id", "model_name").agg(*confusion_aggregates())
    amount = when(is_finite(col("amount")), col("amount")).alias("amount")
    joined_df = counts_df.join(
        transactions_df.select("txn_id", "merchant_id", amount), "txn_id", "left"
    )
    missed_amount = coalesce(F.sum(col("fn") * col("amount")), lit(0.0)).alias(
        "missed_amount"
    )
    totals_df = joined_df.groupBy("model_name", "merchant_id").agg(
        *sums(*CONFUSION_COUNTS), missed_amount
    )
    return totals_df.select(
        "model_name",
        "merchant_id",
        *CONFUSION_COUNTS,
        *rates("precision", "recall"),
        "missed_amount",
    )


def model_pairs(
    latest_df: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return each group's model pairs as name-ordered structs ``a`` and ``b``. Expects one row per group and model."""
    decision = struct("model_name", *value_cols)
    grouped_df = latest_df.groupBy(*keys).agg(
        sort_array(collect_list(decision)).alias("decisions")
    )
    exploded_df = grouped_df.select(
        *keys, "decisions", posexplode("decisions").alias("index", "a")
    )
    return exploded_df.select(
        *keys,
        "a",
        explode(F.slice("decisions", col("index") + 2, size("decisions"))).alias("b"),
    )


def agreement(log_df: DataFrame) -> DataFrame:
    """Compare the latest decisions and scores of each model pair on their shared transactions.

    The log is scanned once. Each transaction's array holds one decision per model, regardless of how often it was
    scored, and its pairs are aggregated map-side.
    """
    pairs_df = model_pairs(latest_decisions(log_df), ["txn_id"], "score", "is_fraud")
    a_flagged = col("a.is_fraud")
    b_flagged = col("b.is_fraud")
    return pairs_df.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        count("*").alias("shared_txns"),
        count_if(a_flagged & b_flagged).alias("both_flag"),
        count_if(a_flagged & ~b_flagged).alias("only_a"),
        count_if(~a_flagged & b_flagged).alias("only_b"),
        count_if(~a_flagged & ~b_flagged).alias("neither"),
        avg(F.abs(col("a.score") - col("b.score"))).alias("mean_abs_gap"),
    )
