"""DuckDB SQL for the queries that evaluate saved models. Training is tested against NumPy and on holdout data."""

from fraudsieve.queries.shared_sql import (
    CONFUSION_COUNT_EXPRS,
    F1,
    PREPARED_CTES,
    RECALL,
    dense_score_ctes,
    forest_score_ctes,
    rank_sum_auc_ctes,
)


def _mean_loss_sql(score_col: str) -> str:
    def softplus(expr: str) -> str:
        return f"(greatest({expr}, 0) + ln(1 + exp(-abs({expr}))))"

    return f"avg(CASE WHEN label = 1 THEN w * {softplus(f'-{score_col}')} ELSE {softplus(score_col)} END) + 0 * w"


WEIGHTED_LOSSES = f"""
WITH {PREPARED_CTES}, {dense_score_ctes('scaled', 'network', 3)},
weight AS (SELECT sum(1 - label) / nullif(sum(label), 0) AS w FROM scaled WHERE split = 'train')
SELECT split, count(*) AS row_count, w AS pos_weight,
       {_mean_loss_sql('p')} AS training_loss, {_mean_loss_sql('margin')} AS margin_loss
FROM scaled JOIN network USING (id), weight GROUP BY split, w
"""

SAVED_MODEL_COMPARISON = f"""
WITH {PREPARED_CTES}, holdout AS MATERIALIZED (SELECT id, z, label FROM scaled WHERE split = 'test'),
{dense_score_ctes('holdout', 'logistic', 1)}, {forest_score_ctes('holdout')}, {dense_score_ctes('holdout', 'network', 3)},
verdicts AS (
    SELECT model_no, label, score, flagged FROM holdout JOIN (
        SELECT 1 AS model_no, id, p AS score, p > 0.5 AS flagged FROM logistic
        UNION ALL SELECT 2, id, p, p > 0.5 FROM forest
        UNION ALL SELECT 3, id, p, p >= 0.5 FROM network) USING (id)),
{rank_sum_auc_ctes('verdicts', 'model_no')},
models (model_no, model) AS (VALUES (1, 'LogisticRegression'), (2, 'RandomForest'), (3, 'NeuralNetwork'))
SELECT model_no, model, {CONFUSION_COUNT_EXPRS}, {F1}, any_value(roc_auc) AS roc_auc, {RECALL}
FROM models LEFT JOIN verdicts USING (model_no) LEFT JOIN auc USING (model_no) GROUP BY model_no, model
"""
