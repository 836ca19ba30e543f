"""Streaming queries that process all available input and return the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.layout import LOADED_LINES, TRANSACTIONS
from fraudsieve.runtime import create_scratch_dir
from fraudsieve.sources.tables import stream_table, table_path
from fraudsieve.streaming import monitors, outcomes, service


def _await_and_read(monitor: monitors.Monitor) -> DataFrame:
    query, table = monitor
    query.awaitTermination()
    return table.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines and return the class counts and quarantined line count per file."""
    lines_df = stream_table(spark, data_dir, "transaction_lines")
    query, store = monitors.ingest_lines(
        lines_df, LOADED_LINES, create_scratch_dir(spark, "lines")
    )
    query.awaitTermination()
    return store.file_counts()


def stream_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update class counts and scaler statistics from the transaction stream."""
    transactions_df = stream_table(spark, data_dir, "card_transactions")
    return _await_and_read(
        monitors.track_scaling(
            transactions_df, TRANSACTIONS, create_scratch_dir(spark, "scaling")
        )
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's daily confusion matrix and classification metrics from a stream of labelled scores."""
    scores_df = stream_table(spark, data_dir, "score_log")
    return _await_and_read(
        monitors.track_daily_metrics(
            scores_df, create_scratch_dir(spark, "daily-metrics")
        )
    )


def stream_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming records with the saved forest and incrementally update each batch's counts."""
    records_df = stream_table(spark, data_dir, "feature_records")
    model_dir = table_path(data_dir, "forest_nodes")
    return _await_and_read(
        monitors.track_batches(
            records_df, model_dir, create_scratch_dir(spark, "batches")
        )
    )


def stream_hourly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly counts of requests, rejections and detected fraud from the request stream."""
    requests_df = stream_table(spark, data_dir, "scoring_requests")
    model_dir = table_path(data_dir, "forest_nodes")
    return _await_and_read(
        monitors.track_hourly_decisions(
            requests_df, model_dir, create_scratch_dir(spark, "hours")
        )
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of single and batch requests and return the decisions."""
    requests_df = stream_table(spark, data_dir, "scoring_requests")
    model_dir = table_path(data_dir, "forest_nodes")
    query, response_store = service.serve(
        requests_df, model_dir, create_scratch_dir(spark, "answers")
    )
    query.awaitTermination()
    return response_store.decisions().drop("detail", "model_version")


def stream_match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming scores with ground-truth transaction labels and return each decision's outcome."""
    scores_df, transactions_df = (
        stream_table(spark, data_dir, name)
        for name in ("score_log", "card_transactions")
    )
    monitor = outcomes.join_scores_with_labels(
        scores_df, transactions_df, TRANSACTIONS, create_scratch_dir(spark, "outcomes")
    )
    return _await_and_read(monitor).drop("is_matched")
