"""Queries for scoring requests, records and raw transactions with the saved models.

A missing model raises ``ModelNotFoundError`` before any row is scored or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from fraudsieve.functions.decisions import decision_columns, round_probability
from fraudsieve.functions.payloads import BATCH_ENDPOINT, SINGLE_ENDPOINT
from fraudsieve.functions.vectors import unpack
from fraudsieve.layout import FEATURES, TRANSACTIONS, scaled_names
from fraudsieve.models.forest import Forest
from fraudsieve.models.scorer import Scorer
from fraudsieve.operators import explanations, records, requests
from fraudsieve.operators.ordering import first_per_key
from fraudsieve.operators.preparation import filter_usable_rows
from fraudsieve.operators.profiling import compare_with_prepared
from fraudsieve.plans import review, score
from fraudsieve.queries.inputs import transactions
from fraudsieve.runtime import create_scratch_dir, repartition_if_small
from fraudsieve.sources.model_store import SavedModel, load_dense, load_forest
from fraudsieve.sources.tables import read_table, table_path

NUM_FEATURES = len(FEATURES)
DECISION_COLUMNS = ("prediction", "fraud_probability", "is_fraud")
REVIEWS_PER_MERCHANT = 10


def _read_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_records")


def _load_saved_forest(spark: SparkSession, data_dir: str) -> Forest:
    return load_forest(spark, table_path(data_dir, "forest_nodes"))


def _run_scoring_job(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> tuple[DataFrame, DataFrame]:
    source_path = table_path(data_dir, "scoring_requests")
    model_dir = table_path(data_dir, "forest_nodes")
    return score.process_requests(
        spark, source_path, model_dir, create_scratch_dir(spark, "answers"), endpoints
    )


def _score_feature_records(
    spark: SparkSession, data_dir: str, model: Scorer
) -> DataFrame:
    scored_df = records.with_scores(
        records.valid_records(_read_feature_records(spark, data_dir), model.width),
        model,
    )
    return scored_df.select(
        "record_id", *decision_columns(col("score"), col("flagged"))
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse single and batch payloads into one typed vector per transaction, quarantining malformed requests."""
    return score.decode_requests(
        spark,
        table_path(data_dir, "scoring_requests"),
        create_scratch_dir(spark, "decoded"),
    )


def caller_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request counts and validation failures per caller and endpoint."""
    parsed_df = requests.decode(
        score.read_requests(spark, table_path(data_dir, "scoring_requests"))
    )
    return requests.summarize_callers(parsed_df, NUM_FEATURES)


def score_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each single-transaction request with the saved forest, or return its rejection reason."""
    decisions_df, _ = _run_scoring_job(spark, data_dir, SINGLE_ENDPOINT)
    scored_transaction_id = when(col("status") == "ok", col("transaction_id")).alias(
        "transaction_id"
    )
    return decisions_df.select(
        "request_id", "status", "detail", scored_transaction_id, *DECISION_COLUMNS
    )


def score_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score batch requests with the saved forest, returning one row per transaction with request-level counts."""
    decisions_df, _ = _run_scoring_job(spark, data_dir, BATCH_ENDPOINT)
    return decisions_df.select(
        "request_id",
        "transaction_id",
        "status",
        *DECISION_COLUMNS,
        *requests.OUTCOME_COUNTS,
    )


def encode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response for each well-formed request, read back from the JSON Lines output."""
    _, responses_df = _run_scoring_job(spark, data_dir, *requests.ENDPOINTS)
    return responses_df


def validate_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pending records into valid and rejected sets, and return each record's validation status."""
    validated_df = score.partition_by_validity(
        _read_feature_records(spark, data_dir),
        NUM_FEATURES,
        create_scratch_dir(spark, "checked"),
    )
    return validated_df.select("record_id", "status", "actual_length", "detail")


def unpack_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with one column per feature, named as in the prepared table."""
    valid_df = records.valid_records(
        _read_feature_records(spark, data_dir), NUM_FEATURES
    )
    return valid_df.selectExpr(
        "record_id", "batch_id", *unpack("features", scaled_names(FEATURES))
    )


def batch_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the records within each batch in submission order, for batches of any size."""
    return records.with_batch_position(_read_feature_records(spark, data_dir))


def score_records_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid record with the saved forest."""
    return _score_feature_records(spark, data_dir, _load_saved_forest(spark, data_dir))


def score_records_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid record with the saved logistic regression model."""
    return _score_feature_records(
        spark,
        data_dir,
        load_dense(spark, table_path(data_dir, "dense_units"), "logistic"),
    )


def score_records_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid record with the saved neural network."""
    return _score_feature_records(
        spark,
        data_dir,
        load_dense(spark, table_path(data_dir, "dense_units"), "network"),
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored, fraudulent, legitimate and rejected records per batch."""
    summary_df = records.summarize_batches(
        repartition_if_small(_read_feature_records(spark, data_dir)),
        _load_saved_forest(spark, data_dir),
    )
    return summary_df.drop("last_received_at")


def request_scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether input vectors are scaled like the prepared data, which scoring assumes but does not verify."""
    valid_df = records.valid_records(
        _read_feature_records(spark, data_dir), NUM_FEATURES
    )
    return compare_with_prepared(
        valid_df,
        filter_usable_rows(transactions(spark, data_dir), TRANSACTIONS),
        TRANSACTIONS,
    )


def score_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill decisions for all raw transactions by applying the preparation scaler and then the saved forest."""
    model_dir = table_path(data_dir, "forest_nodes")
    output_dir = create_scratch_dir(spark, "backfill")
    return score.backfill_decisions(
        transactions(spark, data_dir), TRANSACTIONS, model_dir, output_dir
    )


def top_risk_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top ten transactions by fraud probability for review."""
    transactions_df = transactions(spark, data_dir)
    is_eligible = col("merchant_id").isNotNull() & TRANSACTIONS.scorable()
    scored_df = score.score_transactions(
        transactions_df,
        TRANSACTIONS,
        SavedModel(_load_saved_forest(spark, data_dir)),
        only=is_eligible,
    )
    risk_df = scored_df.select(
        "merchant_id",
        "txn_id",
        "amount",
        round_probability(col("score")).alias("fraud_probability"),
        col("flagged").alias("is_fraud"),
    )
    order_by = [desc("fraud_probability"), "txn_id"]
    top_risk_df = first_per_key(
        risk_df, ["merchant_id"], order_by, REVIEWS_PER_MERCHANT, "risk_rank"
    )
    return top_risk_df.select(
        "merchant_id", "risk_rank", "txn_id", "amount", "fraud_probability", "is_fraud"
    )


def explain_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions to the fraud probability of each record flagged by the saved forest."""
    model_dir = table_path(data_dir, "forest_nodes")
    output_dir = create_scratch_dir(spark, "explanations")
    return explanations.explode_contributions(
        review.explain_flagged(
            _read_feature_records(spark, data_dir), model_dir, output_dir
        ),
        "record_id",
    )


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily per-feature drift of the scoring records against the prepared data baseline."""
    output_dir = create_scratch_dir(spark, "drift")
    review.store_baseline(
        transactions(spark, data_dir), TRANSACTIONS, f"{output_dir}/baseline"
    )
    drift_df, _ = review.report_drift(
        _read_feature_records(spark, data_dir),
        f"{output_dir}/baseline",
        f"{output_dir}/report",
    )
    return drift_df


def screen_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen out outliers whose distance from the prepared data exceeds that data's own 99.9th percentile."""
    output_dir = create_scratch_dir(spark, "screening")
    review.store_profile(
        transactions(spark, data_dir), TRANSACTIONS, f"{output_dir}/profile"
    )
    screened_df = review.screen_records(
        _read_feature_records(spark, data_dir),
        f"{output_dir}/profile",
        f"{output_dir}/screened",
    )
    return screened_df.select("record_id", "status", "distance", "distance_limit")
