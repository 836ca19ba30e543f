"""Streaming jobs that maintain tables of counts or statistics. Late data is never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.layout import Layout
from fraudsieve.operators import requests
from fraudsieve.operators.metrics import confusion
from fraudsieve.operators.preparation import filter_usable_rows
from fraudsieve.operators.records import summarize_batches
from fraudsieve.operators.scaling import (
    explode_features,
    mean_and_deviation,
    moment_aggregates,
)
from fraudsieve.operators.score_log import labelled_scores
from fraudsieve.sources.csv_files import number_batch_lines, stream_text
from fraudsieve.sources.line_store import LineStore
from fraudsieve.sources.model_store import load_model
from fraudsieve.sources.upserts import UpsertTable
from fraudsieve.streaming.runner import start_upsert_stream, start

Monitor = tuple[StreamingQuery, UpsertTable]


def _start_monitor(
    agg_df: DataFrame,
    keys: Sequence[str],
    output: str,
    every: str | None,
    large_state: bool,
) -> Monitor:
    schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in agg_df.schema
    )
    table = UpsertTable(agg_df.sparkSession, output, schema, keys)
    return start_upsert_stream(agg_df, table, every, large_state), table


def track_scaling(
    transactions: DataFrame, layout: Layout, output: str, every: str | None = None
) -> Monitor:
    """Track class counts, means and standard deviations, equivalent to a batch fit on all usable rows so far."""
    exploded_df = explode_features(
        filter_usable_rows(transactions, layout),
        layout.vector(),
        layout.label_column().alias("label"),
    )
    fraud_count = count_if(col("label") == 1).alias("fraud_count")
    moments_df = exploded_df.groupBy("feature_pos").agg(
        *moment_aggregates(), fraud_count
    )
    stats_df = moments_df.select(
        "feature_pos", "row_count", "fraud_count", *mean_and_deviation()
    )
    return _start_monitor(stats_df, ["feature_pos"], output, every, large_state=False)


def track_daily_metrics(
    score_log: DataFrame, output: str, every: str | None = None
) -> Monitor:
    """Track confusion matrix counts and rates by model and scoring date."""
    scored_day = col("scored_at").cast("date").alias("scored_day")
    daily_metrics_df = confusion(labelled_scores(score_log), ["model_name", scored_day])
    return _start_monitor(
        daily_metrics_df, ["model_name", "scored_day"], output, every, large_state=False
    )


def track_batches(
    records: DataFrame, model_dir: str, output: str, every: str | None = None
) -> Monitor:
    """Track outcome counts per ``batch_id`` as its records arrive across micro-batches."""
    model = load_model(records.sparkSession, model_dir).model
    return _start_monitor(
        summarize_batches(records, model), ["batch_id"], output, every, large_state=True
    )


def track_hourly_decisions(
    request_log: DataFrame,
    model_dir: str,
    output: str,
    every: str | None = None,
    remember: str | None = None,
) -> Monitor:
    """Track hourly request, reject and detected fraud counts. Deduplicate requests, within ``remember`` if set."""
    model = load_model(request_log.sparkSession, model_dir).model
    scored_df = requests.score_requests(
        requests.filter_by_endpoint(request_log), model
    ).drop("endpoint", "results", "payload")
    deduplicated_df = requests.deduplicate_request_stream(scored_df, remember)
    return _start_monitor(
        requests.count_per_hour(deduplicated_df),
        ["hour_start"],
        output,
        every,
        large_state=True,
    )


def ingest_lines(
    lines_df: DataFrame, layout: Layout, output: str, every: str | None = None
) -> tuple[StreamingQuery, LineStore]:
    """Ingest CSV lines arriving in any order, producing typed rows, quarantined rows and per-file counts."""
    store = LineStore(lines_df.sparkSession, output, layout)
    return start(lines_df, store.folder, store.append, every=every), store


def ingest_files(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    output: str,
    every: str | None = None,
) -> tuple[StreamingQuery, LineStore]:
    """Ingest each CSV file (with header) in ``landing_dir`` once, producing the same tables as ``ingest_lines``."""
    store = LineStore(spark, output, layout)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        store.append(number_batch_lines(batch_df), tag)

    return (
        start(stream_text(spark, landing_dir), store.folder, write_batch, every=every),
        store,
    )
