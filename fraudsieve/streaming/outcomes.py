"""Stream-stream join of scores and confirmed labels, which may arrive in either order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.layout import Layout
from fraudsieve.operators.ordering import latest_per_key
from fraudsieve.operators.score_log import valid_scores
from fraudsieve.sources.upserts import UpsertTable
from fraudsieve.streaming.runner import start

OUTCOME_SCHEMA = "score_id bigint, txn_id bigint, model_name string, is_fraud boolean, label int, outcome string, is_matched boolean"


def outcomes_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the outcomes table, keyed by ``score_id``. Matched rows always take precedence over unmatched rows."""
    return UpsertTable(
        spark, location, OUTCOME_SCHEMA, ["score_id"], newest=["is_matched"]
    )


def join_scores_with_labels(
    score_log: DataFrame,
    transactions: DataFrame,
    layout: Layout,
    output: str,
    every: str | None = None,
) -> tuple[StreamingQuery, UpsertTable]:
    """Write each valid score immediately as ``unmatched``, then upsert its outcome when its transaction arrives.

    The outcome is ``tp``, ``fp``, ``fn`` or ``tn``, or ``unlabelled`` if the label is not 0 or 1. Late data is
    never dropped, so the join retains a few columns of both streams in on-disk state. Scores with a null
    transaction ID are excluded from the join.
    """
    scores_df = valid_scores(score_log).select(
        "score_id", "txn_id", "model_name", col("flagged").alias("is_fraud")
    )
    label = when(layout.labelled(), layout.label_column().cast("int")).alias("label")
    labels_df = transactions.select(layout.key_column().alias("txn_id"), label)
    outcome = expr(
        "CASE WHEN label IS NULL THEN 'unlabelled' WHEN is_fraud THEN if(label = 1, 'tp', 'fp') "
        "ELSE if(label = 1, 'fn', 'tn') END"
    )
    joined_df = scores_df.filter(col("txn_id").isNotNull()).join(labels_df, "txn_id")
    matched_df = joined_df.withColumns({"outcome": outcome, "is_matched": lit(True)})
    unmatched_df = scores_df.withColumns(
        {"outcome": lit("unmatched"), "is_matched": lit(False)}
    )
    table = outcomes_table(score_log.sparkSession, output)

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        table.apply(latest_per_key(batch_df, ["score_id"], ["is_matched"]), tag)

    updates_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return (
        start(updates_df, table.folder, upsert_batch, every=every, large_state=True),
        table,
    )
