"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules."""

from collections.abc import Sequence

from fraudsieve.layout import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAMES = f"[{', '.join(map(repr, FEATURES))}]"
ALL_FINITE = " AND ".join(f"isfinite({name})" for name in FEATURES)

VALID_TRANSACTIONS_CTE = f"""kept AS (
    SELECT *, txn_id AS id, fraud_class AS label, [{FEATURE_LIST}] AS x
    FROM card_transactions WHERE {ALL_FINITE} AND fraud_class IN (0, 1))"""

SPLIT_ASSIGNMENT_CTE = """sided AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42:' || id), id) <= round(0.8 * count(*) OVER ())
                   THEN 'train' ELSE 'test' END AS split
    FROM kept)"""

STDDEV_EXPR = "CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END"


def scaler_stats_ctes(source_table: str) -> str:
    """Build the CTEs ``stats`` (per-feature statistics of ``x``) and ``scaling`` (one row of mean and stddev lists)."""
    return f"""stats AS (
    SELECT pos, count(*) AS n, avg(value) AS mean, {STDDEV_EXPR} AS std, min(value) AS lowest, max(value) AS highest
    FROM (SELECT unnest(x) AS value, generate_subscripts(x, 1) AS pos FROM {source_table}) GROUP BY pos),
scaling AS (SELECT list(mean ORDER BY pos) AS means, list(std ORDER BY pos) AS stds FROM stats)"""


STANDARDIZE_EXPR = "list_transform(x, lambda v, i: CASE WHEN stds[i] > 0 THEN (v - means[i]) / stds[i] ELSE 0 END)"
SCALED_CTE = f"scaled AS (SELECT sided.*, {STANDARDIZE_EXPR} AS z FROM sided, scaling)"
PREPARED_CTES = f"{VALID_TRANSACTIONS_CTE}, {SPLIT_ASSIGNMENT_CTE}, {scaler_stats_ctes('kept')}, {SCALED_CTE}"


def scaled_columns_sql(vector_col: str, features: Sequence[str] = FEATURES) -> str:
    return ", ".join(
        f"{vector_col}[{pos}] AS {name}_scaled" for pos, name in enumerate(features, 1)
    )


def all_finite_sql(vector_col: str) -> str:
    return f"len(list_filter({vector_col}, lambda v: isfinite(v))) = len({vector_col})"


VALID_RECORDS_CTE = f"""valid AS MATERIALIZED (
    SELECT *, record_id AS id, features AS z FROM feature_records
    WHERE len(features) = 30 AND {all_finite_sql('features')})"""


def forest_score_ctes(source_table: str) -> str:
    """Build CTEs that score an ``(id, z)`` table into ``forest (id, p)``, traversing each tree up to depth 10."""
    ctes = [
        f"walk_0 AS (SELECT id, tree_no, node_no FROM {source_table}, forest_nodes WHERE node_no = 0)"
    ]
    for depth in range(10):
        ctes.append(
            f"""walk_{depth + 1} AS MATERIALIZED (
    SELECT id, tree_no,
           CASE WHEN left_no = -1 THEN node_no WHEN z[feature_pos] <= split_at THEN left_no ELSE right_no END AS node_no
    FROM walk_{depth} JOIN forest_nodes USING (tree_no, node_no) JOIN {source_table} USING (id))"""
        )
    ctes.append("""forest AS (
    SELECT id, avg(fraud_weight / (normal_weight + fraud_weight)) AS p
    FROM walk_10 JOIN forest_nodes USING (tree_no, node_no) GROUP BY id)""")
    return ", ".join(ctes)


def dense_score_ctes(source_table: str, model_name: str, num_layers: int) -> str:
    """Build CTEs that run a forward pass over an ``(id, z)`` table, producing ``<model_name> (id, margin, p)``."""
    ctes, input_table = [], source_table
    for layer in range(1, num_layers + 1):
        linear_expr = "bias + list_dot_product(weights, z)"
        output_expr = (
            linear_expr if layer == num_layers else f"greatest({linear_expr}, 0)"
        )
        ctes.append(f"""{model_name}_{layer} AS (
    SELECT id, list({output_expr} ORDER BY unit_no) AS z FROM {input_table}, dense_units
    WHERE model_name = '{model_name}' AND layer_no = {layer} GROUP BY id)""")
        input_table = f"{model_name}_{layer}"
    ctes.append(
        f"{model_name} AS (SELECT id, z[1] AS margin, 1 / (1 + exp(least(-z[1], 700))) AS p FROM {input_table})"
    )
    return ", ".join(ctes)


def decision(fraud_condition: str = "p > 0.5", probability: str = "p") -> str:
    return f"""CASE WHEN {fraud_condition} THEN 'FRAUD' WHEN NOT {fraud_condition} THEN 'LEGITIMATE' END AS prediction,
    round({probability}, 4) AS fraud_probability, {fraud_condition} AS is_fraud"""


DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLASSIFIED_LINES_CTES = f"""split_lines AS (
    SELECT *, list_transform(string_split(line_text, ','),
                             lambda f: trim(regexp_replace(trim(f, ' '), '^"(.*)"$', '\\1'), ' ')) AS f
    FROM transaction_lines),
classified AS (
    SELECT *, CASE WHEN line_no = 1 THEN 'header'
                   WHEN len(f) = 31 AND f[31] IN ('0', '1') AND len(list_filter(f, lambda v:
                        regexp_full_match(v, '{DECIMAL_PATTERN}') AND isfinite(try_cast(v AS DOUBLE)))) = 31
                   THEN 'accepted' ELSE 'quarantined' END AS status
    FROM split_lines)"""

PARSED_REQUESTS_CTES = f"""bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM scoring_requests WHERE endpoint IN ('/predict', '/predict/batch')),
listed AS (
    SELECT *, CASE WHEN json_type(body) <> 'OBJECT' THEN NULL
                   WHEN endpoint = '/predict' AND body IS NOT NULL THEN [body]
                   WHEN json_type(body, '$.transactions') = 'ARRAY' THEN json_extract(body, '$.transactions[*]')
              END AS items
    FROM bodies),
items AS (
    SELECT request_id, position, coalesce(json_type(item, '$.features') = 'ARRAY', false) AS has_array,
           list_transform(json_extract_string(item, '$.features[*]'), lambda v:
               CASE WHEN regexp_full_match(trim(v), '{DECIMAL_PATTERN}') THEN try_cast(v AS DOUBLE) END) AS z
    FROM (SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM listed)),
requests AS (
    SELECT request_id, caller_id, endpoint, received_at,
           items IS NULL OR request_id IN (
               SELECT request_id FROM items WHERE NOT (has_array AND {all_finite_sql('z')})) AS malformed
    FROM listed),
decoded AS (
    SELECT requests.*, coalesce(position, 0)::BIGINT AS transaction_id, z, len(z) AS length
    FROM requests LEFT JOIN items ON requests.request_id = items.request_id AND NOT malformed)"""

SCORED_REQUESTS_CTES = f"""{PARSED_REQUESTS_CTES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY request_id, transaction_id) AS id FROM decoded),
fitting AS (SELECT id, z FROM numbered WHERE length = 30),
{forest_score_ctes('fitting')},
answered AS (
    SELECT *, CASE WHEN malformed THEN 'malformed' WHEN transaction_id = 0 THEN 'empty'
                   WHEN length <> 30 THEN 'wrong_length' ELSE 'ok' END AS status
    FROM numbered LEFT JOIN forest USING (id))"""

FLAGGED_EXPR = "CASE WHEN model_kind = 'network' THEN score >= 0.5 ELSE score > 0.5 END"

VALID_SCORES_CTE = f"""counted AS (
    SELECT *, true_class AS label, {FLAGGED_EXPR} AS flagged
    FROM score_log WHERE score BETWEEN 0 AND 1 AND true_class IN (0, 1))"""

CONFUSION_COUNT_EXPRS = """count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
    count(*) FILTER (NOT flagged AND label = 1) AS fn, count(*) FILTER (NOT flagged AND label = 0) AS tn"""

ACCURACY = "(tp + tn) / (tp + fp + fn + tn) AS accuracy"
PRECISION = 'coalesce(tp / nullif(tp + fp, 0), 0) AS "precision"'
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0) AS recall"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"


def rank_sum_auc_ctes(scores_table: str, group_by: str) -> str:
    """Build the ``auc (<group_by>, frauds, normals, roc_auc)`` CTE from the fraud rank sum, averaging tied ranks."""
    return f"""auc AS (
    SELECT {group_by}, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 0) AS normals,
           (sum(mean_rank) FILTER (label = 1) - frauds * (frauds + 1) / 2) / nullif(frauds * normals, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank FROM {scores_table})
    GROUP BY {group_by})"""
