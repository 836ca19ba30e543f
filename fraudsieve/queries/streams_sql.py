"""DuckDB SQL equivalents of the streaming queries' output after all available input is processed."""

from fraudsieve.queries.shared_sql import (
    ACCURACY,
    SCORED_REQUESTS_CTES,
    CLASSIFIED_LINES_CTES,
    CONFUSION_COUNT_EXPRS,
    VALID_SCORES_CTE,
    F1,
    FLAGGED_EXPR,
    VALID_TRANSACTIONS_CTE,
    PRECISION,
    RECALL,
    decision,
    scaler_stats_ctes,
)

FILE_COUNTS = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT file_name, count(*) FILTER (status = 'accepted') AS total_records,
       count(*) FILTER (status = 'accepted' AND f[31] = '1') AS fraud_cases,
       count(*) FILTER (status = 'accepted' AND f[31] = '0') AS normal_cases,
       count(*) FILTER (status = 'quarantined') AS quarantined_lines
FROM classified GROUP BY file_name
"""

CURRENT_SCALING = f"""
WITH {VALID_TRANSACTIONS_CTE}, {scaler_stats_ctes('kept')}
SELECT pos::INT AS feature_pos, n AS row_count, (SELECT count(*) FROM kept WHERE label = 1) AS fraud_count,
       mean AS mean_value, std AS std_value
FROM stats
"""

DAILY_METRICS = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, scored_at::DATE AS scored_day, {CONFUSION_COUNT_EXPRS}, {ACCURACY}, {PRECISION}, {RECALL}, {F1}
FROM counted GROUP BY model_name, scored_day
"""

HOURLY_DECISIONS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS requests,
       count(*) FILTER (malformed) AS malformed_requests, count(p) AS total_transactions,
       count(*) FILTER (length <> 30) AS rejected, count(*) FILTER (p > 0.5) AS fraud_detected,
       count(*) FILTER (p <= 0.5) AS legitimate
FROM answered GROUP BY hour_start
"""

STREAMED_DECISIONS = f"WITH {SCORED_REQUESTS_CTES} SELECT request_id, transaction_id, endpoint, status, {decision()} FROM answered"

SCORE_OUTCOMES = f"""
SELECT score_id, s.txn_id, model_name, {FLAGGED_EXPR} AS is_fraud, if(fraud_class IN (0, 1), fraud_class, NULL) AS label,
       CASE WHEN t.txn_id IS NULL THEN 'unmatched' WHEN label IS NULL THEN 'unlabelled'
            ELSE if(is_fraud = (label = 1), 't', 'f') || if(is_fraud, 'p', 'n') END AS outcome
FROM score_log s LEFT JOIN card_transactions t ON s.txn_id = t.txn_id WHERE score BETWEEN 0 AND 1
"""
