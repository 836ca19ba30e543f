"""Validate, number and score flat records. Each row has one ``features`` vector and may belong to a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit, when

from fraudsieve.functions.vectors import (
    all_elements_finite,
    is_valid_vector,
    length_error_message,
)
from fraudsieve.layout import Layout
from fraudsieve.models.scorer import Scorer
from fraudsieve.operators.ordering import compute_range_boundaries, running_totals
from fraudsieve.operators.scaling import Scaling


def validate_records(records_df: DataFrame, width: int) -> DataFrame:
    """Add ``status`` (``ok`` or the first failed check), ``actual_length`` and, for a length mismatch, ``detail``."""
    vector = col("features")
    length = array_size("features")
    status = (
        when(vector.isNull(), "missing")
        .when(length != width, "wrong_length")
        .when(~all_elements_finite(vector), "not_finite")
        .otherwise("ok")
    )
    detail = when(length != width, length_error_message(width, length))
    return records_df.withColumns(
        {"status": status, "actual_length": length, "detail": detail}
    )


def valid_records(records_df: DataFrame, width: int) -> DataFrame:
    return records_df.filter(is_valid_vector(col("features"), width))


def with_batch_position(records_df: DataFrame) -> DataFrame:
    """Return each record's 1-based position in its batch, ordered by ``record_id``. Unbatched records get 1."""
    ids_df = records_df.select(
        "record_id", "batch_id", lit(1).cast("bigint").alias("position")
    )
    totals_df = running_totals(
        ids_df,
        ["batch_id"],
        "record_id",
        ["position"],
        compute_range_boundaries(records_df, "record_id"),
    )
    batched_df = totals_df.select(
        "record_id", "batch_id", col("position_so_far").alias("position")
    )
    return batched_df.unionByName(
        ids_df.filter(col("batch_id").isNull())
    ).withColumnRenamed("position", "transaction_id")


def with_scores(
    df: DataFrame, model: Scorer, vector: Column | None = None
) -> DataFrame:
    """Add ``score`` and ``flagged`` for a standardized vector, by default ``features``. Null vectors get nulls."""
    input_df = df.withColumn(
        "model_input", col("features") if vector is None else vector
    )
    scored_df = input_df.withColumn("score", model.probability("model_input")).drop(
        "model_input"
    )
    return scored_df.withColumn("flagged", model.flags(col("score")))


def score_records(
    records_df: DataFrame, model: Scorer, scaling: Scaling | None = None
) -> DataFrame:
    """Score every record; invalid records get nulls. Pass ``scaling`` if the vectors are not yet standardized."""
    vector = scaling.vector_from("features") if scaling else col("features")
    return with_scores(
        records_df, model, when(is_valid_vector(col("features"), model.width), vector)
    )


def score_raw_rows(
    raw_df: DataFrame, layout: Layout, scaling: Scaling, model: Scorer
) -> DataFrame:
    """Standardize and score every row of a raw table. Rows with a non-finite feature get nulls."""
    return with_scores(raw_df, model, when(layout.scorable(), scaling.vector()))


def summarize_batches(records_df: DataFrame, model: Scorer) -> DataFrame:
    """Score batched records and count the outcomes per batch. Supports streaming input."""
    scored_df = score_records(records_df.filter(col("batch_id").isNotNull()), model)
    flagged = col("flagged")
    return scored_df.groupBy("batch_id").agg(
        count(flagged).alias("total_transactions"),
        count_if(flagged).alias("fraud_detected"),
        count_if(~flagged).alias("legitimate"),
        count_if(flagged.isNull()).alias("rejected"),
        F.max("received_at").alias("last_received_at"),
    )
