"""Batch scoring. Each job loads its model before it writes anything, and a rerun replaces its output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from fraudsieve.functions.decisions import decision_columns
from fraudsieve.functions.payloads import json_object
from fraudsieve.layout import Layout
from fraudsieve.operators import requests
from fraudsieve.operators.preparation import filter_usable_rows
from fraudsieve.operators.records import validate_records, score_raw_rows
from fraudsieve.operators.scaling import Scaling
from fraudsieve.runtime import sharing_cache, repartition_if_small, write_parquet
from fraudsieve.sources.model_store import SavedModel, load_model
from fraudsieve.sources.tables import read_at
from fraudsieve.sources.versions import VersionedFolder


def read_requests(
    spark: SparkSession, path: str, endpoints: Sequence[str] = requests.ENDPOINTS
) -> DataFrame:
    """Read the logged requests for the given endpoints, including redelivered duplicates."""
    return requests.filter_by_endpoint(
        repartition_if_small(read_at(spark, path, "scoring_requests")), *endpoints
    )


def write_responses(answers: DataFrame, width: int, path: str) -> None:
    """Write a JSON line ``{"request_id": ..., "response": {...}}`` for each well-formed request."""
    json_line = json_object(request_id=col("request_id"), response=col("response"))
    requests.build_responses(answers, width).select(json_line).write.text(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_responses``, preserving each response's exact JSON text."""
    fields = [
        regexp_extract("value", r'\A\{"request_id":(-?\d+),"response":(.*)\}\z', group)
        for group in (1, 2)
    ]
    return spark.read.text(path).select(
        fields[0].cast("bigint").alias("request_id"), fields[1].alias("response")
    )


def process_requests(
    spark: SparkSession,
    source_path: str,
    model_dir: str,
    output_dir: str,
    endpoints: Sequence[str] = requests.ENDPOINTS,
) -> tuple[DataFrame, DataFrame]:
    """Score and deduplicate logged requests, writing ``decisions``, ``responses`` and ``quarantine``.

    Returns the decisions, each with its request's outcome counts, and the responses.
    """
    model = load_model(spark, model_dir).model
    scored_df = requests.deduplicate_requests(
        requests.score_requests(read_requests(spark, source_path, endpoints), model)
    )
    with VersionedFolder(spark, output_dir).new_version() as version:
        decisions_df = requests.decisions(
            scored_df, model.width, "endpoint", *requests.OUTCOME_COUNTS
        )
        write_tasks = [
            partial(write_parquet, decisions_df, f"{version.path}/decisions"),
            partial(
                write_parquet,
                requests.build_rejects(scored_df, model.width),
                f"{version.path}/quarantine",
            ),
            partial(
                write_responses, scored_df, model.width, f"{version.path}/responses"
            ),
        ]
        stored_decisions_df = sharing_cache(scored_df, write_tasks)[0]
    return stored_decisions_df, read_responses(spark, f"{version.path}/responses")


def decode_requests(
    spark: SparkSession, source_path: str, output_dir: str
) -> DataFrame:
    """Write the decoded ``requests`` and copy malformed ones to ``quarantine``. Return one row per transaction."""
    decoded_df = requests.decode(read_requests(spark, source_path))
    pruned_df = decoded_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
    with VersionedFolder(spark, output_dir).new_version() as version:
        stored_df = write_parquet(
            requests.deduplicate_requests(pruned_df), f"{version.path}/requests"
        )
        malformed_df = stored_df.filter(col("reason").isNotNull()).drop("transactions")
        write_parquet(malformed_df, f"{version.path}/quarantine")
    return requests.transactions(stored_df)


def partition_by_validity(
    records_df: DataFrame, width: int, output_dir: str
) -> DataFrame:
    """Check records, and write them to ``records/fit=valid`` and ``records/fit=rejected``. Returns both."""
    validity = when(col("status") == "ok", "valid").otherwise("rejected")
    validated_df = validate_records(records_df, width).withColumn("fit", validity)
    with VersionedFolder(records_df.sparkSession, output_dir).new_version() as version:
        validated_df.write.partitionBy("fit").parquet(f"{version.path}/records")
    return records_df.sparkSession.read.schema(validated_df.schema).parquet(
        f"{version.path}/records"
    )


def score_transactions(
    df: DataFrame, layout: Layout, saved: SavedModel, only: Column | None = None
) -> DataFrame:
    """Add ``score`` and ``flagged`` columns to a raw table, optionally filtered by the ``only`` predicate.

    If the model was saved without scaling, scaling is fitted on all usable rows before the predicate is applied.
    """
    scaling = saved.scaling or Scaling.fit(
        filter_usable_rows(df, layout), layout.features
    )
    filtered_df = df if only is None else df.filter(only)
    return score_raw_rows(
        repartition_if_small(filtered_df), layout, scaling, saved.model
    )


def backfill_decisions(
    df: DataFrame, layout: Layout, model_dir: str, output_dir: str
) -> DataFrame:
    """Write a decision for every row of a raw table, marking rows with a non-finite feature as ``rejected``."""
    spark = df.sparkSession
    scored_df = score_transactions(df, layout, load_model(spark, model_dir))
    status = when(col("score").isNull(), "rejected").otherwise("ok").alias("status")
    decisions_df = scored_df.select(
        layout.key_column(), status, *decision_columns(col("score"), col("flagged"))
    )
    with VersionedFolder(spark, output_dir).new_version() as version:
        return write_parquet(decisions_df, f"{version.path}/decisions")
