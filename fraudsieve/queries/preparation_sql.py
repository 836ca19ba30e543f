"""DuckDB SQL equivalents of the preparation queries."""

from fraudsieve.layout import CSV_DELIVERY, FEATURES
from fraudsieve.queries.shared_sql import (
    CLASSIFIED_LINES_CTES,
    DECIMAL_PATTERN,
    STDDEV_EXPR,
    FEATURE_LIST,
    FEATURE_NAMES,
    VALID_TRANSACTIONS_CTE,
    PREPARED_CTES,
    SCALED_CTE,
    SPLIT_ASSIGNMENT_CTE,
    all_finite_sql,
    scaled_columns_sql,
    scaler_stats_ctes,
)

_FEATURE_POSITIONS = "(SELECT range::INT AS pos FROM range(1, 31))"
_TRAIN_CTES = f"{VALID_TRANSACTIONS_CTE}, {SPLIT_ASSIGNMENT_CTE}, train AS (SELECT * FROM sided WHERE split = 'train')"
_TYPED_FIELDS = ", ".join(f"x[{pos}] AS {name}" for pos, name in enumerate(FEATURES, 1))

TYPED_LINES = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT line_id, status, {_TYPED_FIELDS}, x[31]::INT AS fraud_class
FROM (SELECT *, CASE WHEN status = 'accepted' THEN f::DOUBLE[] END AS x FROM classified)
"""

COLUMN_TYPES = f"""
WITH split_lines AS (
    SELECT file_name, line_no,
           list_transform(regexp_extract_all(line_text || ',', '( *"[^"]*" *|[^,]*),', 1),
                          lambda f: trim(regexp_replace(trim(f, ' '), '^"(.*)"$', '\\1'), ' ')) AS f
    FROM transaction_lines),
headers AS (SELECT file_name, f AS names FROM split_lines WHERE line_no = 1),
cells AS (
    SELECT file_name, unnest(f) AS cell, generate_subscripts(f, 1) AS pos
    FROM split_lines JOIN headers USING (file_name) WHERE len(f) = len(names) AND f <> names),
named AS (SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS pos FROM headers)
SELECT file_name, pos::INT AS column_pos, column_name,
       CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) FILTER (cell <> '') THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{DECIMAL_PATTERN}|NaN|Inf|-Inf')) FILTER (cell <> '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (cell <> '') AS filled_values, count(*) FILTER (cell = '') AS empty_values
FROM named LEFT JOIN cells USING (file_name, pos) GROUP BY file_name, pos, column_name
"""

CLASS_COUNTS = """
SELECT count(*) AS total_records, count(*) FILTER (fraud_class = 1) AS fraud_cases,
       count(*) FILTER (fraud_class = 0) AS normal_cases, total_records - fraud_cases - normal_cases AS other_cases,
       fraud_cases / nullif(total_records, 0) AS fraud_share
FROM card_transactions
"""

FRAUD_ROWS = f"SELECT txn_id, merchant_id, {FEATURE_LIST} FROM card_transactions WHERE fraud_class = 1"

FEATURE_QUALITY = " UNION ALL ".join(
    f"""SELECT {pos} AS feature_pos, '{name}' AS feature, count(*) - count({name}) AS null_rows,
       count(*) FILTER (isnan({name})) AS nan_rows, count(*) FILTER (isinf({name})) AS infinite_rows,
       count(*) FILTER (isfinite({name})) AS finite_rows,
       min({name}) FILTER (isfinite({name})) AS min_value, max({name}) FILTER (isfinite({name})) AS max_value
FROM card_transactions"""
    for pos, name in enumerate(FEATURES, 1)
)

BEST_GINI_SPLITS = f"""
WITH {_TRAIN_CTES},
totals AS (SELECT sum(label) AS all_frauds, sum(1 - label) AS all_normals FROM train),
ties AS (
    SELECT pos, value, count(*) AS n, sum(label) AS frauds
    FROM (SELECT label, unnest(x) AS value, generate_subscripts(x, 1) AS pos FROM train) GROUP BY pos, value),
sides AS (
    SELECT pos, (value + lead(value) OVER up) / 2 AS split_at,
           sum(n) OVER up AS left_rows, sum(frauds) OVER up AS left_frauds
    FROM ties WINDOW up AS (PARTITION BY pos ORDER BY value)),
weighed AS (
    SELECT *, left_frauds / all_frauds / 2 AS a, (left_rows - left_frauds) / all_normals / 2 AS b
    FROM sides, totals WHERE split_at IS NOT NULL AND all_frauds > 0 AND all_normals > 0)
SELECT pos::INT AS feature_pos, split_at,
       0.5 - 2 * a * b / (a + b) - 2 * (0.5 - a) * (0.5 - b) / (1 - a - b) AS gini_gain,
       left_rows::BIGINT AS left_rows, left_frauds::BIGINT AS left_frauds
FROM weighed QUALIFY row_number() OVER (PARTITION BY pos ORDER BY round(gini_gain, 13) DESC, split_at) = 1
"""

FEATURE_VECTORS = (
    f"WITH {VALID_TRANSACTIONS_CTE} SELECT txn_id, x AS features, label FROM kept"
)

SCALER_STATISTICS = f"""
WITH {VALID_TRANSACTIONS_CTE}, {scaler_stats_ctes('kept')}
SELECT pos AS feature_pos, {FEATURE_NAMES}[pos] AS feature, coalesce(n, 0) AS row_count,
       mean AS mean_value, std AS std_value
FROM {_FEATURE_POSITIONS} LEFT JOIN stats USING (pos)
"""

SCALING_BY_DAY = f"""
WITH {VALID_TRANSACTIONS_CTE},
cells AS (SELECT arrived_at::DATE AS day, unnest(x) AS value, generate_subscripts(x, 1) AS pos FROM kept),
days AS (SELECT DISTINCT day AS arrival_day FROM cells)
SELECT arrival_day, pos::INT AS feature_pos, count(*) FILTER (day = arrival_day) AS new_rows, count(*) AS row_count,
       avg(value) AS mean_value, {STDDEV_EXPR} AS std_value
FROM days JOIN cells ON day <= arrival_day GROUP BY arrival_day, pos
"""

STANDARDIZED_ELEMENTS = f"""
WITH usual AS (
    SELECT len(embedding) AS width FROM embeddings WHERE len(embedding) > 0
    GROUP BY width ORDER BY count(*) DESC, width LIMIT 1),
kept AS (
    SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings, usual
    WHERE len(embedding) = width AND {all_finite_sql('embedding')}),
{scaler_stats_ctes('kept')}
SELECT vec_id, pos::INT AS feature_pos, CASE WHEN std > 0 THEN (value - mean) / std ELSE 0 END AS scaled_value
FROM (SELECT vec_id, unnest(x) AS value, generate_subscripts(x, 1) AS pos FROM kept) JOIN stats USING (pos)
"""

TRAIN_SAMPLE = f"WITH {_TRAIN_CTES} SELECT txn_id, label FROM train"

HOLDOUT = f"WITH {VALID_TRANSACTIONS_CTE}, {SPLIT_ASSIGNMENT_CTE} SELECT txn_id, label, elapsed_s, amount FROM sided WHERE split = 'test'"

STABLE_SPLIT = f"""
WITH {VALID_TRANSACTIONS_CTE}
SELECT txn_id, label, CASE WHEN md5('42:' || txn_id) < repeat('c', 32) THEN 'train' ELSE 'test' END AS split FROM kept
"""

CLASS_WEIGHTS = f"""
WITH {_TRAIN_CTES}
SELECT txn_id, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
       CASE WHEN label = 1 THEN sum(1 - label) OVER () / sum(label) OVER () ELSE 1 END AS network_weight
FROM train
"""

INPUT_EXAMPLE = f"""
WITH {PREPARED_CTES}, example AS (SELECT txn_id, z FROM scaled WHERE split = 'test' ORDER BY txn_id LIMIT 1)
SELECT txn_id, pos AS feature_pos, {FEATURE_NAMES}[pos] || '_scaled' AS feature, z[pos] AS scaled_value
FROM example, {_FEATURE_POSITIONS}
"""

PREPARED_SPLITS = f"WITH {PREPARED_CTES} SELECT txn_id, split, {scaled_columns_sql('z')}, label FROM scaled"

SPLITS_SCALED_ON_TRAIN = f"""
WITH {_TRAIN_CTES}, {scaler_stats_ctes('train')}, {SCALED_CTE} SELECT txn_id, split, {scaled_columns_sql('z')}, label FROM scaled
"""

SPLIT_SUMMARY = f"""
WITH {PREPARED_CTES}
SELECT split, count(id) AS row_count, 30 AS feature_count, count(*) FILTER (label = 1) AS fraud_count,
       coalesce(sum(list_dot_product(z, z)), 0) AS sum_of_squares
FROM (VALUES ('train'), ('test')) AS sides (split) LEFT JOIN scaled USING (split) GROUP BY split
"""

PREPARED_LINES = f"""
WITH {CLASSIFIED_LINES_CTES},
kept AS (SELECT line_id AS id, f[1:30]::DOUBLE[] AS x, f[31]::INT AS label FROM classified WHERE status = 'accepted'),
{SPLIT_ASSIGNMENT_CTE}, {scaler_stats_ctes('kept')}, {SCALED_CTE}
SELECT id AS line_id, split, {scaled_columns_sql('z', CSV_DELIVERY.features)}, label FROM scaled
"""


def _split_columns_sql(run_no: int, condition: str) -> str:
    return f"""(
WITH {PREPARED_CTES.replace('FROM card_transactions WHERE', f'FROM card_transactions WHERE {condition} AND')}
SELECT {run_no} AS run_no, split, pos AS column_pos,
       coalesce({FEATURE_NAMES}[pos] || '_scaled', 'label') AS column_name,
       count(id) AS row_count, min(value) AS min_value, max(value) AS max_value, sum(value * value) AS sum_of_squares
FROM (SELECT *, coalesce(z[pos], label) AS value
      FROM (VALUES ('train'), ('test')) AS sides (split)
      CROSS JOIN (SELECT range::INT AS pos FROM range(1, 32)) LEFT JOIN scaled USING (split))
GROUP BY split, pos)"""


_FIRST_RUN_FILTER = "arrived_at < TIMESTAMP '2025-03-24'"
SPLIT_COLUMNS_BY_RUN = f"{_split_columns_sql(1, _FIRST_RUN_FILTER)} UNION ALL {_split_columns_sql(2, 'true')}"
