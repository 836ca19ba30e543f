"""Decode and score logged requests, and build their responses.

Each request remains a single row from decoding to response, with its transactions in arrays.
This preserves result order and avoids a shuffle for per-request counts, and a row is never
larger than its source payload.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    current_timestamp,
    flatten,
    format_string,
    get,
    hour,
    lit,
    posexplode_outer,
    struct,
    timestamp_add,
    transform,
    when,
    zip_with,
)

from fraudsieve.functions import payloads
from fraudsieve.functions.decisions import decision_columns
from fraudsieve.functions.payloads import BATCH_ENDPOINT, SINGLE_ENDPOINT
from fraudsieve.functions.vectors import all_elements_finite, length_error_message
from fraudsieve.models.scorer import Scorer

ENDPOINTS = (SINGLE_ENDPOINT, BATCH_ENDPOINT)
OUTCOME_COUNTS = ("total_transactions", "fraud_detected", "legitimate", "rejected")


def filter_by_endpoint(requests_df: DataFrame, *endpoints: str) -> DataFrame:
    """Filter requests to the given endpoints, defaulting to both scoring endpoints."""
    return requests_df.filter(col("endpoint").isin(*(endpoints or ENDPOINTS)))


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate a table by ``request_id``. Call this after scoring to avoid shuffling the payloads."""
    return requests_df.dropDuplicates(["request_id"])


def deduplicate_request_stream(
    stream_df: DataFrame, retention: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``request_id``.

    Ids are kept indefinitely by default. Set a minimum ``retention``, such as ``"7 days"``, to bound the state.
    Retention starts when the stream first processes a request, so no request is ever dropped as late data.
    """
    # Spark deduplicates map-side in batch queries only. Do it here so that a burst of duplicates cannot skew one task.
    prededuplicated_df = stream_df.mapInArrow(_deduplicate_batches, stream_df.schema)
    if retention is None:
        return deduplicate_requests(prededuplicated_df)
    watermarked_df = prededuplicated_df.withColumn(
        "met_at", current_timestamp()
    ).withWatermark("met_at", retention)
    return watermarked_df.dropDuplicatesWithinWatermark(["request_id"]).drop("met_at")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


def decode(requests_df: DataFrame) -> DataFrame:
    """Add ``transactions``, an array of vectors of any length. Malformed requests get null and a ``reason``.

    Features are parsed directly as doubles. They are reparsed as strings only where that fails,
    since a number may also arrive as a JSON string.
    """
    payload = col("payload")
    is_single = col("endpoint") == SINGLE_ENDPOINT
    doubles = col("quick")
    strings = col("texts")
    values = col("values")
    parse_failed = ~all_elements_finite(flatten(doubles))
    parsed_df = (
        requests_df.withColumn(
            "quick", payloads.parse_feature_arrays(payload, is_single, "double")
        )
        .withColumn(
            "texts",
            when(
                parse_failed,
                payloads.parse_feature_arrays(payload, is_single, "string"),
            ),
        )
        .withColumn(
            "values",
            when(strings.isNull(), doubles).otherwise(
                payloads.to_double_arrays(strings)
            ),
        )
        .withColumn("well_formed", all_elements_finite(flatten(values)))
    )
    error_message = (
        when(payload.isNull() | (payload == ""), "empty payload")
        .when(flatten(strings).isNotNull(), "a feature is not a finite number")
        .when(payloads.parse_object(payload).isNull(), "payload is not a JSON object")
        .when(strings.isNull(), "transactions is not an array of objects with features")
        .otherwise("features is not an array")
    )
    reason = when(~col("well_formed"), error_message)
    vectors = when(col("well_formed"), values)
    return parsed_df.select(
        *requests_df.columns, reason.alias("reason"), vectors.alias("transactions")
    )


def _position() -> Column:
    """Return the 1-based transaction position after ``posexplode_outer``, or 0 for a request with no transactions."""
    return coalesce(col("index") + 1, lit(0)).cast("bigint").alias("transaction_id")


def _status() -> Column:
    """Return the status of a malformed or empty request after ``posexplode_outer``. Callers chain the other cases."""
    return when(col("reason").isNotNull(), "malformed").when(
        col("index").isNull(), "empty"
    )


def transactions(decoded_df: DataFrame) -> DataFrame:
    """Explode to one row per transaction. A malformed or empty request gets one row with ``transaction_id`` 0."""
    exploded_df = decoded_df.select(
        "request_id",
        "reason",
        posexplode_outer("transactions").alias("index", "features"),
    )
    return exploded_df.select(
        "request_id",
        _position(),
        _status().otherwise("ok").alias("status"),
        array_size("features").alias("feature_count"),
        "features",
    )


def summarize_callers(decoded_df: DataFrame, width: int) -> DataFrame:
    """Count total and malformed requests, and valid and wrong-length transactions, per caller and endpoint."""
    sent_count = coalesce(array_size("transactions"), lit(0))
    valid_count = coalesce(
        array_size(
            F.filter("transactions", lambda vector: array_size(vector) == width)
        ),
        lit(0),
    )
    counts_df = decoded_df.select(
        "request_id",
        "caller_id",
        "endpoint",
        "reason",
        sent_count.alias("sent"),
        valid_count.alias("fitting"),
    )
    return (
        deduplicate_requests(counts_df)
        .groupBy("caller_id", "endpoint")
        .agg(
            count("*").alias("requests"),
            count("reason").alias("malformed_requests"),
            F.sum("fitting").alias("valid_transactions"),
            F.sum(col("sent") - col("fitting")).alias("wrong_length_transactions"),
            F.max("sent").cast("bigint").alias("largest_request"),
        )
    )


def score_requests(requests_df: DataFrame, model: Scorer) -> DataFrame:
    """Decode and score requests, returning one row per request.

    ``results`` holds each transaction's ``length``, ``score`` and ``flagged``; the last two are null
    for a length mismatch. The payload is retained only if the request or one of its transactions was rejected.
    """
    scored_df = decode(requests_df).withColumn(
        "scores", model.probabilities("transactions")
    )

    def build_result(vector: Column, score: Column) -> Column:
        return struct(
            array_size(vector).alias("length"),
            score.alias("score"),
            model.flags(score).alias("flagged"),
        )

    def count_results(predicate) -> Column:
        return coalesce(
            array_size(F.filter(col("results.flagged"), predicate)), lit(0)
        ).cast("bigint")

    counts_df = scored_df.withColumn(
        "results", zip_with("transactions", "scores", build_result)
    ).withColumns(
        {
            "fraud_detected": count_results(lambda flagged: flagged),
            "legitimate": count_results(lambda flagged: ~flagged),
            "rejected": count_results(lambda flagged: flagged.isNull()),
        }
    )
    has_reject = col("reason").isNotNull() | (col("rejected") > 0)
    return counts_df.withColumn(
        "total_transactions", col("fraud_detected") + col("legitimate")
    ).select(
        "request_id",
        "endpoint",
        "received_at",
        "reason",
        "results",
        *OUTCOME_COUNTS,
        when(has_reject, col("payload")).alias("payload"),
    )


def decisions(scored_df: DataFrame, width: int, *keep_cols: str) -> DataFrame:
    """Return one decision per transaction. A malformed or empty request gets one row with ``transaction_id`` 0."""
    exploded_df = scored_df.select(
        "request_id",
        "reason",
        *keep_cols,
        posexplode_outer("results").alias("index", "result"),
    )
    result = col("result")
    wrong_length = result["length"] != width
    return exploded_df.select(
        "request_id",
        _position(),
        _status().when(wrong_length, "wrong_length").otherwise("ok").alias("status"),
        when(wrong_length, length_error_message(width, result["length"])).alias(
            "detail"
        ),
        *decision_columns(result["score"], result["flagged"]),
        *keep_cols,
    )


def build_rejects(scored_df: DataFrame, width: int) -> DataFrame:
    """Return the payload and rejection reason for each request that is malformed or has wrong-length transactions."""

    def format_error(result: Column, index: Column) -> Column:
        message = format_string(
            "transaction %d: %s",
            index + 1,
            length_error_message(width, result["length"]),
        )
        return when(result["length"] != width, message)

    reason = coalesce("reason", array_join(transform("results", format_error), "; "))
    rejected_df = scored_df.filter(col("reason").isNotNull() | (col("rejected") > 0))
    return rejected_df.select(
        "request_id", "endpoint", "received_at", reason.alias("reason"), "payload"
    )


def build_responses(scored_df: DataFrame, width: int) -> DataFrame:
    """Build the JSON response body for each well-formed request."""
    results = transform(
        "results",
        lambda item, index: payloads.result_json(index + 1, item.score, item.flagged),
    )
    error_detail = payloads.json_plain_string(
        length_error_message(width, get("results", 0)["length"])
    )
    single_response = coalesce(
        get(results, 0), payloads.json_object(detail=error_detail)
    )
    batch_response = payloads.json_object(
        total_transactions=col("total_transactions"),
        fraud_detected=col("fraud_detected"),
        legitimate=col("legitimate"),
        results=payloads.json_array(results),
    )
    response = when(col("endpoint") == SINGLE_ENDPOINT, single_response).otherwise(
        batch_response
    )
    return scored_df.filter(col("reason").isNull()).select(
        "request_id", response.alias("response")
    )


def count_per_hour(scored_df: DataFrame) -> DataFrame:
    """Count requests, malformed requests and transaction outcomes per clock hour. Supports streaming input."""
    received_at = col("received_at")
    # Avoid date_trunc: it converts through the session time zone, which can have DST gaps.
    hour_start = timestamp_add(
        "HOUR", hour(received_at), received_at.cast("date").cast("timestamp_ntz")
    )
    return scored_df.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("requests"),
        count("reason").alias("malformed_requests"),
        *(
            F.sum(name).alias(name)
            for name in (
                "total_transactions",
                "rejected",
                "fraud_detected",
                "legitimate",
            )
        ),
    )
