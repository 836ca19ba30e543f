"""DuckDB SQL reference implementations of the evaluation queries."""

from fraudsieve.queries.shared_sql import (
    ACCURACY,
    CONFUSION_COUNT_EXPRS,
    VALID_SCORES_CTE,
    F1,
    FLAGGED_EXPR,
    PRECISION,
    RECALL,
    decision,
    rank_sum_auc_ctes,
)

_CURVE_POINTS_CTE = f"""{VALID_SCORES_CTE},
ties AS (
    SELECT model_name, score AS threshold, sum(label) AS frauds, sum(1 - label) AS normals FROM counted GROUP BY ALL),
points AS (
    SELECT *, sum(frauds) OVER down::BIGINT AS tp, sum(normals) OVER down::BIGINT AS fp,
           sum(frauds) OVER model - tp AS fn, sum(normals) OVER model - fp AS tn
    FROM ties WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY threshold DESC))"""

_LATEST_SCORES_CTE = f"""latest AS (
    SELECT *, {FLAGGED_EXPR} AS flagged FROM score_log WHERE score BETWEEN 0 AND 1 AND txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1)"""

FORMATTED_DECISIONS = f"""
SELECT score_id, flagged::INT AS predicted_class, {decision('flagged', 'score')}
FROM (SELECT *, {FLAGGED_EXPR} AS flagged FROM score_log WHERE score BETWEEN 0 AND 1)
"""

CONFUSION_METRICS = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, {CONFUSION_COUNT_EXPRS}, {ACCURACY}, {PRECISION}, {RECALL}, {F1} FROM counted GROUP BY model_name
"""

ROC_AUC = f"WITH {VALID_SCORES_CTE}, {rank_sum_auc_ctes('counted', 'model_name')} SELECT * FROM auc"

ROC_CURVE = f"""
WITH {_CURVE_POINTS_CTE}
SELECT model_name, threshold, tp, fp, tp / nullif(tp + fn, 0) AS true_positive_rate,
       fp / nullif(fp + tn, 0) AS false_positive_rate, {PRECISION}
FROM points
"""

PRECISION_RECALL_SUMMARY = f"""
WITH {_CURVE_POINTS_CTE}, rated AS (SELECT *, {PRECISION}, {RECALL}, {F1} FROM points),
best AS (
    SELECT model_name, threshold AS best_threshold, f1 AS best_f1, "precision" AS best_precision, recall AS best_recall
    FROM rated WHERE tp + fn > 0
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1)
SELECT * FROM (
    SELECT model_name, sum(frauds)::BIGINT AS frauds,
           sum("precision" * rated.frauds) / nullif(sum(rated.frauds), 0) AS average_precision
    FROM rated GROUP BY model_name) LEFT JOIN best USING (model_name)
"""

THRESHOLD_SWEEP = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, threshold_pct, {CONFUSION_COUNT_EXPRS}, {PRECISION}, {RECALL}, {F1}
FROM (SELECT model_name, label, range::INT AS threshold_pct, score > range / 100 AS flagged FROM counted, range(1, 100))
GROUP BY model_name, threshold_pct
"""

CALIBRATION = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, range::INT AS band, count(*) AS row_count, sum(label)::BIGINT AS frauds, avg(score) AS mean_score,
       avg(label) AS fraud_rate, avg((score - label) ** 2) AS brier_score
FROM counted JOIN range(10) ON range / 10 <= score AND (score < (range + 1) / 10 OR range = 9)
GROUP BY model_name, band
"""

ERRORS_BY_MERCHANT = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, merchant_id, {CONFUSION_COUNT_EXPRS}, {PRECISION}, {RECALL},
       coalesce(sum(amount) FILTER (label = 1 AND NOT flagged AND isfinite(amount)), 0) AS missed_amount
FROM counted LEFT JOIN card_transactions USING (txn_id) GROUP BY model_name, merchant_id
"""

MODEL_AGREEMENT = f"""
WITH {_LATEST_SCORES_CTE}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_txns,
       count(*) FILTER (a.flagged AND b.flagged) AS both_flag, count(*) FILTER (a.flagged AND NOT b.flagged) AS only_a,
       count(*) FILTER (b.flagged AND NOT a.flagged) AS only_b,
       count(*) FILTER (NOT a.flagged AND NOT b.flagged) AS neither, avg(abs(a.score - b.score)) AS mean_abs_gap
FROM latest a JOIN latest b ON a.txn_id = b.txn_id AND a.model_name < b.model_name GROUP BY model_a, model_b
"""

LATEST_DECISIONS = f"""
WITH {_LATEST_SCORES_CTE}
SELECT txn_id, model_name, score_id, scored_at, score,
       CASE WHEN flagged THEN 'FRAUD' ELSE 'LEGITIMATE' END AS prediction, flagged AS is_fraud
FROM latest
"""

EVALUATION_RUN_METRICS = f"""
SELECT 'holdout_review' AS experiment, model_name AS run_name, metric_name, 0 AS step_no, metric_value
FROM (SELECT model_name, accuracy, "precision", recall, f1, roc_auc
      FROM ({CONFUSION_METRICS}) JOIN ({ROC_AUC}) USING (model_name))
UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (accuracy, "precision", recall, f1, roc_auc))
"""

EPOCH_LOSSES = """
SELECT run_id, epoch_no AS step_no, count(*) AS batches, avg(loss) AS train_loss
FROM (SELECT * FROM batch_losses WHERE isfinite(loss)
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch_no, batch_no ORDER BY logged_at DESC, loss DESC) = 1)
WHERE (epoch_no::BIGINT + 1) % 5 = 0 GROUP BY run_id, epoch_no
"""

MERGED_METRIC_LOG = f"""
WITH logged AS (
    SELECT * FROM run_metric_log WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name, step_no ORDER BY logged_at DESC, metric_value DESC) = 1),
series AS (SELECT *, 'train_loss' AS metric_name FROM ({EPOCH_LOSSES}))
SELECT run_id, metric_name, step_no, coalesce(train_loss, metric_value) AS metric_value,
       CASE WHEN logged_at IS NULL THEN 'inserted' WHEN batches IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM logged FULL JOIN series USING (run_id, metric_name, step_no)
"""

RUN_COMPARISON = """
WITH final AS (
    SELECT * FROM run_metric_log WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY step_no DESC, logged_at DESC, metric_value DESC) = 1),
figures AS (
    SELECT run_id, max(metric_value) FILTER (metric_name = 'f1') AS f1,
           max(metric_value) FILTER (metric_name = 'roc_auc') AS roc_auc,
           max(metric_value) FILTER (metric_name = 'recall') AS recall
    FROM final GROUP BY run_id),
spelled AS (
    SELECT run_id, string_agg(p.param_name || '=' || p.param_value, ';' ORDER BY p.param_name, p.param_value) AS text
    FROM (SELECT run_id, unnest(params) AS p FROM training_runs) GROUP BY run_id)
SELECT run_id, experiment, run_name, coalesce(text, '') AS settings, f1, roc_auc, recall,
       CASE WHEN roc_auc IS NOT NULL THEN rank() OVER (PARTITION BY experiment ORDER BY roc_auc DESC NULLS LAST) END
           AS auc_rank
FROM training_runs LEFT JOIN figures USING (run_id) LEFT JOIN spelled USING (run_id) WHERE run_status = 'FINISHED'
"""

AUC_DIFFERENCES = f"""
WITH {VALID_SCORES_CTE},
latest AS (
    SELECT * FROM counted WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1),
shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, txn_id, label, a.score AS score_a, b.score AS score_b
    FROM latest a JOIN latest b USING (txn_id, label) WHERE a.model_name < b.model_name),
placed AS (
    SELECT own.model_a, own.model_b, own.label,
           avg(0.5::DOUBLE + (own.label - 0.5::DOUBLE) * sign(own.score_a - other.score_a)) AS a,
           avg(0.5::DOUBLE + (own.label - 0.5::DOUBLE) * sign(own.score_b - other.score_b)) AS b
    FROM shared own LEFT JOIN shared other
      ON own.model_a = other.model_a AND own.model_b = other.model_b AND own.label = 1 - other.label
    GROUP BY own.model_a, own.model_b, own.label, own.txn_id),
figures AS (
    SELECT model_a, model_b, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 0) AS normals,
           if(least(frauds, normals) >= 2, avg(a) FILTER (label = 1), NULL) AS auc_a,
           if(least(frauds, normals) >= 2, avg(b) FILTER (label = 1), NULL) AS auc_b,
           sqrt(var_samp(a - b) FILTER (label = 1) / frauds + var_samp(a - b) FILTER (label = 0) / normals) AS std_error
    FROM placed GROUP BY model_a, model_b)
SELECT *, abs(auc_a - auc_b) > 1.96 * std_error AS significant FROM figures
"""

WEEKLY_CUTOFFS = f"""
WITH {VALID_SCORES_CTE},
tried AS (
    SELECT model_name, date_trunc('week', scored_at)::DATE AS period_start, label, pct::INT AS threshold_pct,
           score > pct / 100 AS flagged, if(isfinite(amount) AND amount > 0, round(amount * 100), 0) AS cents
    FROM counted LEFT JOIN card_transactions USING (txn_id), range(1, 100) AS cutoffs(pct)),
outcomes AS (
    SELECT model_name, period_start, threshold_pct, {CONFUSION_COUNT_EXPRS},
           sum(if(label = 1 AND NOT flagged, cents, 0)) AS missed, 500 * (tp + fp) + missed AS spent
    FROM tried GROUP BY model_name, period_start, threshold_pct),
with_past AS (
    SELECT *, sum(spent) OVER past AS spent_before, count(*) OVER past AS past_periods FROM outcomes
    WINDOW past AS (
        PARTITION BY model_name, threshold_pct ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT model_name, period_start, past_periods, threshold_pct, tp, fp, fn, tn, missed / 100 AS missed_amount,
       spent / 100 AS cost, max(spent) FILTER (threshold_pct = 50) OVER own / 100 AS default_cost,
       min(spent) OVER own / 100 AS hindsight_cost
FROM with_past WINDOW own AS (PARTITION BY model_name, period_start)
QUALIFY if(past_periods = 0, threshold_pct = 50, row_number() OVER (own ORDER BY spent_before, threshold_pct DESC) = 1)
"""
