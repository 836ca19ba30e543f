import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, nullif, when

from fraudsieve.operators import estimates, metrics, score_log
from fraudsieve.operators.lookups import look_up
from fraudsieve.operators.ordering import compute_range_boundaries, running_totals
from fraudsieve.plans import maintain
from fraudsieve.queries import evaluation, evaluation_sql
from fraudsieve.runtime import create_local_df
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.tables import read_table
from fraudsieve.sources.upserts import UpsertTable
from tests import brute_force
from tests.comparing import assert_matches_sql
from tests.plans import steps

LABEL_SCORE_PAIRS = [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.1), (0, 0.1)]


def create_scores_df(spark, pairs_by_model: dict):
    rows = [
        (name, int(label), float(score))
        for name, pairs in pairs_by_model.items()
        for label, score in pairs
    ]
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_local_df(
        spark, rows_with_ids, "row_id bigint, model string, label int, score double"
    )


def test_metrics_match_hand_computed_values(spark):
    scores_df = create_scores_df(
        spark,
        {"above": LABEL_SCORE_PAIRS, "from": LABEL_SCORE_PAIRS, "no fraud": [(0, 0.1)]},
    )
    is_flagged = when(col("model") == "from", col("score") >= 0.5).otherwise(
        col("score") > 0.5
    )
    actual = metrics.evaluate(
        scores_df.withColumn("flagged", is_flagged), ["model"]
    ).collect()
    assert {row.model: [row[name] for name in metrics.METRICS] for row in actual} == {
        "above": [2 / 3, 1 / 2, 1 / 2, 1 / 2, 0.8125],
        "from": [2 / 3, 1 / 2, 1, 2 / 3, 0.8125],
        "no fraud": [1, 0, 0, 0, None],
    }


def test_weighted_losses_match_hand_computed_values(spark):
    rows = [("train", 0, 0.0), ("train", 0, 0.0), ("train", 1, 0.0), ("test", 1, -1e6)]
    actual = metrics.weighted_losses(
        create_local_df(spark, rows, "split string, label int, margin double")
    ).collect()
    assert {row.split: tuple(row)[1:] for row in actual} == {
        "train": pytest.approx(
            (3, 2, (2 * 0.974077 + 0.948154) / 3, 4 * np.log(2) / 3)
        ),
        "test": pytest.approx((1, 2, 2 * np.log(2), 2e6)),
    }


@pytest.fixture(scope="module")
def crowded() -> dict:
    """Return (label, score) pairs by score distribution: spread out, clustered near 0, 0.5 or 1, or mostly tied."""
    rng = np.random.default_rng(0)
    labels = rng.random(4000) < 0.2
    signal = rng.normal(labels, 1)
    scores = {
        "spread": brute_force.sigmoid(signal),
        "near 0": np.exp(signal - 200),
        "near 1": 1 - np.exp(-signal - 25),
        "middle": 0.5 + signal * 1e-9,
        "tied": np.clip(np.round(signal), 0, 2) / 2,
    }
    return {name: list(zip(labels, values)) for name, values in scores.items()}


@pytest.mark.parametrize(
    ("operator", "error"),
    [(metrics.roc_auc, 1e-12), (estimates.approximate_roc_auc, 0.001)],
)
def test_auc_matches_pairwise_brute_force(spark, crowded, operator, error):
    actual = {
        row.model: row.roc_auc
        for row in operator(create_scores_df(spark, crowded), ["model"]).collect()
    }
    assert actual == pytest.approx(
        {name: brute_force.auc(*zip(*pairs)) for name, pairs in crowded.items()},
        abs=error,
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_approximate_auc_is_within_tolerance_of_exact_auc(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    approx_df = evaluation.approx_roc_auc(spark, input_dir)
    assert_matches_sql(
        approx_df, evaluation_sql.ROC_AUC, input_dir, slack={"roc_auc": 1e-3}
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_alert_thresholds_meet_target_false_positive_rate(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    log = score_log.labelled_scores(
        read_table(spark, input_dir, "score_log")
    ).toPandas()
    thresholds = evaluation.approx_alert_threshold(spark, input_dir).collect()
    assert len(thresholds) == 3 * log[log.label == 0].model_name.nunique()
    for row in thresholds:
        normals, frauds = (
            log[(log.model_name == row.model_name) & (log.label == label)].score
            for label in (0, 1)
        )
        target_fpr = row.alarms_per_1000 / 1000
        assert (row.normals, row.frauds) == (
            len(normals),
            len(frauds),
        ) and row.threshold in set(normals)
        assert (
            row.false_alarms
            == (normals > row.threshold).sum()
            <= (target_fpr + 0.0002) * len(normals) + 1
        )
        assert (normals >= row.threshold).sum() >= (target_fpr - 0.0002) * len(
            normals
        ) - 1
        assert row.frauds_caught == (frauds > row.threshold).sum()
        assert row.recall == (row.frauds_caught / len(frauds) if len(frauds) else 0)


@pytest.mark.parametrize("cuts", [[], [-5.0, 0.5, 3.0, 4.0, 50.0, 1e9]])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts, descending):
    df = spark.range(-10, 100).select(
        "id", (F.abs("id") % 3).alias("group"), (col("id") * 2).alias("amount")
    )
    totals = running_totals(
        df, ["group"], "id", ["amount"], cuts, descending
    ).toPandas()
    groups = totals.sort_values("id", ascending=not descending).groupby("group")
    for _, group in groups:
        assert group.amount_so_far.tolist() == group.amount.cumsum().tolist()
        assert set(group.amount_in_all) == {group.amount.sum()}
        assert group.next_id.tolist()[:-1] == group.id.tolist()[1:] and np.isnan(
            group.next_id.iloc[-1]
        )
    assert len(totals) == 110


def test_range_boundaries_balance_skewed_column(spark):
    df = spark.range(200_000).select(
        (0.5 + F.pow(col("id") / 200_000, 8) * 1e-3).alias("value")
    )
    values = df.toPandas().value
    boundaries = compute_range_boundaries(df, "value")
    assert np.bincount(np.searchsorted(boundaries, values)).max() < len(values) / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).withColumn(
        "key", nullif(least(col("id"), lit(9)), lit(3))
    )
    lookup_df = spark.range(5, 12).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    salted_df = look_up(
        skewed_df, lookup_df, ["key"], salt_by="id", how=how, max_broadcast_rows=2
    )
    assert sorted(salted_df.collect(), key=str) == sorted(
        skewed_df.join(lookup_df, "key", how).collect(), key=str
    )


def test_agreement_across_many_models_uses_single_scan(spark, tmp_path):
    spark.range(3000).selectExpr(
        "id AS score_id",
        "hash(id) % 25 AS txn_id",
        "concat('model ', id % 40) AS model_name",
        "'forest' AS model_kind",
        "timestamp_ntz '2020-01-01' AS scored_at",
        "id % 11 / 10D AS score",
        "0 AS true_class",
    ).write.parquet(f"{tmp_path}/score_log.parquet")
    agreement_df = score_log.agreement(read_table(spark, str(tmp_path), "score_log"))
    assert len(steps(agreement_df, "Scan")) == 1
    assert_matches_sql(agreement_df, evaluation_sql.MODEL_AGREEMENT, str(tmp_path))
    assert agreement_df.count() == 40 * 39 // 2


def test_decision_loads_resume_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    log_df = read_table(spark, odd_dir, "score_log")
    output_dir = str(tmp_path)
    original_upsert = UpsertTable.upsert

    def fail_on_third_load(table, rows, load_id):
        if len(table.loads()) == 2:
            raise InterruptedError
        return original_upsert(table, rows, load_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_third_load)
        maintain.catch_up_decisions(log_df, output_dir, loads=4)
    maintain.catch_up_decisions(log_df, output_dir, loads=1)
    assert_matches_sql(
        maintain.catch_up_decisions(log_df, output_dir),
        evaluation_sql.LATEST_DECISIONS,
        odd_dir,
    )
    assert len(maintain.decisions_table(spark, output_dir).loads()) == 3


def test_merging_losses_is_idempotent(spark, odd_dir, tmp_path):
    input_dfs = [
        read_table(spark, odd_dir, name) for name in ("run_metric_log", "batch_losses")
    ]
    maintain.merge_losses_into_log(*input_dfs, str(tmp_path))
    rerun_df = maintain.merge_losses_into_log(*input_dfs, str(tmp_path))
    assert_matches_sql(rerun_df, evaluation_sql.MERGED_METRIC_LOG, odd_dir)


def test_evaluation_runs_are_appended(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "score_log")
    initial_rows = set(
        maintain.record_evaluations(log_df, str(tmp_path), "review").collect()
    )
    all_runs_df = maintain.record_evaluations(log_df, str(tmp_path), "review")
    assert initial_rows < set(all_runs_df.collect())
    assert [
        row["count"] for row in all_runs_df.groupBy("run_id").count().collect()
    ] == [5] * 12
    run = (
        ExperimentRecord(spark, str(tmp_path))
        .runs()
        .where(col("run_name") == "all fraud")
        .first()
    )
    assert dict(run.params) == {
        "model_kind": "forest",
        "cut_off": "0.5",
        "frauds": "1",
        "normals": "0",
    }


def test_run_params_list_all_model_kinds_sharing_a_name(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "score_log").withColumn(
        "model_name", lit("mixed")
    )
    maintain.record_evaluations(log_df, str(tmp_path), "review")
    (run,) = ExperimentRecord(spark, str(tmp_path)).runs().collect()
    assert (run.run_status, dict(run.params)["model_kind"]) == (
        "FINISHED",
        "Network,forest,logistic,network",
    )
