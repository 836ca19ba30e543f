"""Schemas and readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.layout import FEATURES
from fraudsieve.sources.files import Files

MAX_BYTES_PER_TRIGGER = 64 << 30

_FEATURE_COLUMNS = ", ".join(f"{name} double" for name in FEATURES)

SCHEMAS = {
    "card_transactions": (
        f"txn_id bigint, merchant_id bigint, arrived_at timestamp_ntz, {_FEATURE_COLUMNS}, fraud_class int"
    ),
    "transaction_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "scoring_requests": (
        "request_id bigint, caller_id bigint, endpoint string, received_at timestamp_ntz, payload string"
    ),
    "feature_records": "record_id bigint, batch_id bigint, received_at timestamp_ntz, features array<double>",
    "score_log": (
        "score_id bigint, txn_id bigint, model_name string, model_kind string, scored_at timestamp_ntz, "
        "score double, true_class int"
    ),
    "training_runs": (
        "run_id bigint, experiment string, run_name string, run_status string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, params array<struct<param_name: string, param_value: string>>"
    ),
    "run_metric_log": "run_id bigint, metric_name string, step_no int, metric_value double, logged_at timestamp_ntz",
    "batch_losses": "run_id bigint, epoch_no int, batch_no int, batch_rows int, loss double, logged_at timestamp_ntz",
    "forest_nodes": (
        "node_id bigint, tree_no int, node_no int, feature_pos int, split_at double, left_no int, right_no int, "
        "normal_weight double, fraud_weight double"
    ),
    "dense_units": "unit_id bigint, model_name string, layer_no int, unit_no int, bias double, weights array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_at(spark, table_path(data_dir, name), name)


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, max_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream Parquet files as they arrive, in micro-batches of bounded size."""
    if Files(spark).is_file(path):
        # The streaming file source requires a directory or glob, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    return read_parquet_stream(spark, table_path(data_dir, name), name)
