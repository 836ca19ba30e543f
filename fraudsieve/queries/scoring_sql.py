"""DuckDB SQL equivalents of the scoring queries."""

from fraudsieve.queries.shared_sql import (
    ALL_FINITE,
    SCORED_REQUESTS_CTES,
    PARSED_REQUESTS_CTES,
    FEATURE_LIST,
    VALID_TRANSACTIONS_CTE,
    STANDARDIZE_EXPR,
    VALID_RECORDS_CTE,
    decision,
    dense_score_ctes,
    all_finite_sql,
    forest_score_ctes,
    scaled_columns_sql,
    scaler_stats_ctes,
)

_SCORED_TRANSACTIONS_CTES = f"""{VALID_TRANSACTIONS_CTE}, {scaler_stats_ctes('kept')},
scorable AS MATERIALIZED (
    SELECT txn_id AS id, {STANDARDIZE_EXPR} AS z
    FROM (SELECT txn_id, [{FEATURE_LIST}] AS x FROM card_transactions WHERE {ALL_FINITE}), scaling),
{forest_score_ctes('scorable')}"""

PARSED_REQUESTS = f"""
WITH {PARSED_REQUESTS_CTES}
SELECT request_id, transaction_id,
       CASE WHEN malformed THEN 'malformed' WHEN transaction_id = 0 THEN 'empty' ELSE 'ok' END AS status,
       length::INT AS feature_count, z AS features
FROM decoded
"""

CALLER_SUMMARY = f"""
WITH {PARSED_REQUESTS_CTES}
SELECT caller_id, endpoint, count(DISTINCT request_id) AS requests, count(*) FILTER (malformed) AS malformed_requests,
       count(*) FILTER (length = 30) AS valid_transactions, count(*) FILTER (length <> 30) AS wrong_length_transactions,
       max(transaction_id) AS largest_request
FROM decoded GROUP BY caller_id, endpoint
"""

SINGLE_DECISIONS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT request_id, status, CASE WHEN length <> 30 THEN 'Expected 30 features, got ' || length END AS detail,
       CASE WHEN status = 'ok' THEN transaction_id END AS transaction_id, {decision()}
FROM answered WHERE endpoint = '/predict'
"""

BATCH_DECISIONS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT request_id, transaction_id, status, {decision()},
       count(p) OVER request AS total_transactions, count(*) FILTER (p > 0.5) OVER request AS fraud_detected,
       count(*) FILTER (p <= 0.5) OVER request AS legitimate, count(*) FILTER (length <> 30) OVER request AS rejected
FROM answered WHERE endpoint = '/predict/batch' WINDOW request AS (PARTITION BY request_id)
"""

RESPONSES = f"""
WITH {SCORED_REQUESTS_CTES},
results AS (
    SELECT *, '{{"transaction_id":' || transaction_id || ',"prediction":"' || prediction || '","fraud_probability":'
              || fraud_probability || ',"is_fraud":' || is_fraud || '}}' AS result
    FROM (SELECT *, {decision()} FROM answered WHERE NOT malformed))
SELECT request_id,
       CASE WHEN endpoint = '/predict'
            THEN coalesce(any_value(result), '{{"detail":"Expected 30 features, got ' || any_value(length) || '"}}')
            ELSE '{{"total_transactions":' || count(p) || ',"fraud_detected":' || count(*) FILTER (is_fraud)
                 || ',"legitimate":' || count(*) FILTER (NOT is_fraud)
                 || ',"results":[' || coalesce(string_agg(result, ',' ORDER BY transaction_id), '') || ']}}'
       END AS response
FROM results GROUP BY request_id, endpoint
"""

RECORD_CHECKS = f"""
SELECT record_id,
       CASE WHEN features IS NULL THEN 'missing' WHEN len(features) <> 30 THEN 'wrong_length'
            WHEN {all_finite_sql('features')} THEN 'ok' ELSE 'not_finite' END AS status,
       len(features)::INT AS actual_length,
       CASE WHEN len(features) <> 30 THEN 'Expected 30 features, got ' || len(features) END AS detail
FROM feature_records
"""

UNPACKED_RECORDS = f"WITH {VALID_RECORDS_CTE} SELECT record_id, batch_id, {scaled_columns_sql('features')} FROM valid"

BATCH_ORDINALS = """
SELECT record_id, batch_id,
       CASE WHEN batch_id IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY batch_id ORDER BY record_id) END
           AS transaction_id
FROM feature_records
"""

FOREST_DECISIONS = f"WITH {VALID_RECORDS_CTE}, {forest_score_ctes('valid')} SELECT id AS record_id, {decision()} FROM forest"

LOGISTIC_DECISIONS = f"""
WITH {VALID_RECORDS_CTE}, {dense_score_ctes('valid', 'logistic', 1)} SELECT id AS record_id, {decision()} FROM logistic
"""

NETWORK_DECISIONS = f"""
WITH {VALID_RECORDS_CTE}, {dense_score_ctes('valid', 'network', 3)} SELECT id AS record_id, {decision('p >= 0.5')} FROM network
"""

BATCH_PROGRESS = f"""
WITH {VALID_RECORDS_CTE}, {forest_score_ctes('valid')}
SELECT batch_id, count(p) AS total_transactions, count(*) FILTER (p > 0.5) AS fraud_detected,
       count(*) FILTER (p <= 0.5) AS legitimate, count(*) - count(p) AS rejected, max(received_at) AS last_received_at
FROM feature_records LEFT JOIN forest ON id = record_id WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

BATCH_SUMMARY = f"SELECT * EXCLUDE (last_received_at) FROM ({BATCH_PROGRESS})"

RANGE_CHECK = f"""
WITH {VALID_TRANSACTIONS_CTE}, {scaler_stats_ctes('kept')}, {VALID_RECORDS_CTE},
ranges AS (
    SELECT pos, CASE WHEN std > 0 THEN (lowest - mean) / std WHEN std = 0 THEN 0 END AS prepared_min,
           CASE WHEN std > 0 THEN (highest - mean) / std WHEN std = 0 THEN 0 END AS prepared_max
    FROM (SELECT range AS pos FROM range(1, 31)) LEFT JOIN stats USING (pos))
SELECT pos::INT AS feature_pos, prepared_min, prepared_max, count(value) AS record_count, avg(value) AS record_mean,
       stddev_samp(value) AS record_std, count(*) FILTER (value < prepared_min) AS below_range,
       count(*) FILTER (value > prepared_max) AS above_range
FROM ranges LEFT JOIN (SELECT unnest(z) AS value, generate_subscripts(z, 1) AS pos FROM valid) USING (pos)
GROUP BY pos, prepared_min, prepared_max
"""

BACKFILLED_DECISIONS = f"""
WITH {_SCORED_TRANSACTIONS_CTES}
SELECT txn_id, CASE WHEN p IS NULL THEN 'rejected' ELSE 'ok' END AS status, {decision()}
FROM card_transactions LEFT JOIN forest ON id = txn_id
"""

TOP_RISKS = f"""
WITH {_SCORED_TRANSACTIONS_CTES}
SELECT merchant_id, row_number() OVER (PARTITION BY merchant_id ORDER BY round(p, 4) DESC, txn_id)::INT AS risk_rank,
       txn_id, amount, round(p, 4) AS fraud_probability, p > 0.5 AS is_fraud
FROM card_transactions JOIN forest ON id = txn_id WHERE merchant_id IS NOT NULL QUALIFY risk_rank <= 10
"""

_VISITED_NODES = " UNION ALL ".join(
    f"SELECT id, tree_no, node_no FROM walk_{depth}" for depth in range(1, 11)
)

FEATURE_CONTRIBUTIONS = f"""
WITH {VALID_RECORDS_CTE}, {forest_score_ctes('valid')},
shares AS (SELECT *, fraud_weight / (normal_weight + fraud_weight) AS share FROM forest_nodes),
base AS (SELECT avg(share) AS base_probability, count(*) AS trees FROM shares WHERE node_no = 0),
edges AS (
    SELECT child.tree_no, child.node_no, parent.feature_pos, child.share - parent.share AS credit
    FROM (SELECT *, unnest([left_no, right_no]) AS child_no FROM shares) AS parent
    JOIN shares AS child ON child.tree_no = parent.tree_no AND child.node_no = parent.child_no),
credits AS (
    SELECT id, feature_pos, sum(credit) AS credit
    FROM (SELECT DISTINCT * FROM ({_VISITED_NODES}) WHERE id IN (SELECT id FROM forest WHERE p > 0.5))
    JOIN edges USING (tree_no, node_no) GROUP BY ALL),
flagged AS (
    SELECT id, p, unnest(z) AS feature_value, generate_subscripts(z, 1)::INT AS feature_pos
    FROM valid JOIN forest USING (id) WHERE p > 0.5)
SELECT id AS record_id, feature_pos, feature_value, coalesce(credit, 0) / trees AS contribution,
       base_probability, p AS fraud_probability
FROM flagged LEFT JOIN credits USING (id, feature_pos), base
"""

DAILY_DRIFT = f"""
WITH {VALID_TRANSACTIONS_CTE}, {scaler_stats_ctes('kept')}, {VALID_RECORDS_CTE},
baseline AS (
    SELECT unnest(z) AS value, generate_subscripts(z, 1)::INT AS pos
    FROM (SELECT {STANDARDIZE_EXPR} AS z FROM kept, scaling)),
cuts AS (
    SELECT pos, n, list_transform(range(1, 10), lambda k: ordered[(k * n + 9) // 10]) AS cuts
    FROM (SELECT pos, count(*) AS n, list(value ORDER BY value) AS ordered FROM baseline GROUP BY pos)),
binned AS (
    SELECT day, pos, len(list_filter(cuts, lambda cut: cut < value)) AS bin, count(*) AS found
    FROM (SELECT NULL::DATE AS day, * FROM baseline
          UNION ALL SELECT received_at::DATE, unnest(z), generate_subscripts(z, 1)::INT FROM valid)
    JOIN cuts USING (pos) GROUP BY day, pos, bin),
bins AS (
    SELECT day, record_count, pos, n, range AS bin
    FROM (SELECT received_at::DATE AS day, count(*) AS record_count FROM valid GROUP BY ALL), cuts, range(10)),
shares AS (
    SELECT day, pos, record_count, (coalesce(found, 0) + 0.5::DOUBLE) / (record_count + 5) AS seen,
           (coalesce(usual, 0) + 0.5::DOUBLE) / (n + 5) AS expected
    FROM bins LEFT JOIN binned USING (day, pos, bin)
    LEFT JOIN (SELECT pos, bin, found AS usual FROM binned WHERE day IS NULL) USING (pos, bin))
SELECT day AS received_day, pos AS feature_pos, record_count, sum((seen - expected) * ln(seen / expected)) AS psi
FROM shares GROUP BY ALL
"""
