"""Check each SQL-expressible query against its DuckDB reference on standard, edge-case and empty inputs."""

import pytest

from fraudsieve.queries import (
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.comparing import ROUNDING_TOLERANCES, assert_matches_sql
from tests.plans import assert_plan_scales

REFERENCE_SQL = {
    preparation.csv_ingest: preparation_sql.TYPED_LINES,
    preparation.csv_infer_types: preparation_sql.COLUMN_TYPES,
    preparation.class_counts: preparation_sql.CLASS_COUNTS,
    preparation.fraud_rows: preparation_sql.FRAUD_ROWS,
    preparation.feature_quality_report: preparation_sql.FEATURE_QUALITY,
    preparation.gini_best_splits: preparation_sql.BEST_GINI_SPLITS,
    preparation.assemble_feature_vectors: preparation_sql.FEATURE_VECTORS,
    preparation.scaler_stats: preparation_sql.SCALER_STATISTICS,
    preparation.scaler_stats_daily_merge: preparation_sql.SCALING_BY_DAY,
    preparation.standardize_any_width: preparation_sql.STANDARDIZED_ELEMENTS,
    preparation.train_sample: preparation_sql.TRAIN_SAMPLE,
    preparation.holdout_complement: preparation_sql.HOLDOUT,
    preparation.approx_split: preparation_sql.STABLE_SPLIT,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.input_example: preparation_sql.INPUT_EXAMPLE,
    preparation.prepare_splits: preparation_sql.PREPARED_SPLITS,
    preparation.prepare_train_only_scaling: preparation_sql.SPLITS_SCALED_ON_TRAIN,
    preparation.split_files_summary: preparation_sql.SPLIT_SUMMARY,
    preparation.prepare_from_csv: preparation_sql.PREPARED_LINES,
    preparation.splits_at_fixed_paths: preparation_sql.SPLIT_COLUMNS_BY_RUN,
    scoring.parse_requests: scoring_sql.PARSED_REQUESTS,
    scoring.caller_request_summary: scoring_sql.CALLER_SUMMARY,
    scoring.score_single_requests: scoring_sql.SINGLE_DECISIONS,
    scoring.score_batch_requests: scoring_sql.BATCH_DECISIONS,
    scoring.encode_responses: scoring_sql.RESPONSES,
    scoring.validate_feature_records: scoring_sql.RECORD_CHECKS,
    scoring.unpack_feature_records: scoring_sql.UNPACKED_RECORDS,
    scoring.batch_ordinals: scoring_sql.BATCH_ORDINALS,
    scoring.score_records_forest: scoring_sql.FOREST_DECISIONS,
    scoring.score_records_logistic: scoring_sql.LOGISTIC_DECISIONS,
    scoring.score_records_network: scoring_sql.NETWORK_DECISIONS,
    scoring.batch_summary: scoring_sql.BATCH_SUMMARY,
    scoring.request_scaling_check: scoring_sql.RANGE_CHECK,
    scoring.score_raw_transactions: scoring_sql.BACKFILLED_DECISIONS,
    scoring.top_risk_per_merchant: scoring_sql.TOP_RISKS,
    scoring.explain_flagged_records: scoring_sql.FEATURE_CONTRIBUTIONS,
    scoring.daily_feature_drift: scoring_sql.DAILY_DRIFT,
    evaluation.format_decisions: evaluation_sql.FORMATTED_DECISIONS,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.precision_recall_summary: evaluation_sql.PRECISION_RECALL_SUMMARY,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.threshold_backtest: evaluation_sql.WEEKLY_CUTOFFS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.metrics_by_merchant: evaluation_sql.ERRORS_BY_MERCHANT,
    evaluation.model_agreement: evaluation_sql.MODEL_AGREEMENT,
    evaluation.auc_difference_test: evaluation_sql.AUC_DIFFERENCES,
    evaluation.upsert_latest_decisions: evaluation_sql.LATEST_DECISIONS,
    evaluation.log_evaluation_runs: evaluation_sql.EVALUATION_RUN_METRICS,
    evaluation.epoch_loss: evaluation_sql.EPOCH_LOSSES,
    evaluation.merge_epoch_loss_into_run_log: evaluation_sql.MERGED_METRIC_LOG,
    evaluation.compare_logged_runs: evaluation_sql.RUN_COMPARISON,
    streams.stream_csv_ingest: streams_sql.FILE_COUNTS,
    streams.stream_scaler_stats: streams_sql.CURRENT_SCALING,
    streams.stream_daily_metrics: streams_sql.DAILY_METRICS,
    streams.stream_batch_summary: scoring_sql.BATCH_PROGRESS,
    streams.stream_hourly_decisions: streams_sql.HOURLY_DECISIONS,
    streams.stream_score_requests: streams_sql.STREAMED_DECISIONS,
    streams.stream_match_labels: streams_sql.SCORE_OUTCOMES,
    training.weighted_log_loss: training_sql.WEIGHTED_LOSSES,
    training.compare_saved_models: training_sql.SAVED_MODEL_COMPARISON,
}

# Free text and generated ids have no SQL equivalent; other tests cover them.
IGNORED_COLUMNS = {
    preparation.csv_ingest: ["reason"],
    evaluation.log_evaluation_runs: ["run_id"],
}

# Logged scores have few decimal places, so some produce exact ties when rounded for output.
TOLERANCES = {evaluation.format_decisions: ROUNDING_TOLERANCES}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    df = query(spark, input_dir)
    assert_plan_scales(df)
    assert_matches_sql(
        df,
        REFERENCE_SQL[query],
        input_dir,
        IGNORED_COLUMNS.get(query, ()),
        TOLERANCES.get(query),
    )
