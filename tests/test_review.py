"""Check explanations, exact rank selection, drift, screening and calibration against Python or NumPy references."""

import math
import random
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from fraudsieve.layout import FEATURES, TRANSACTIONS
from fraudsieve.models.calibration import CalibratedModel, Calibration
from fraudsieve.operators import selection
from fraudsieve.operators.explanations import explain_records
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.screening import Profile
from fraudsieve.plans import review
from fraudsieve.queries import scoring, training
from fraudsieve.queries.inputs import transactions
from fraudsieve.runtime import create_local_df
from fraudsieve.sources.model_store import ModelNotFoundError, load_dense, load_forest
from fraudsieve.sources.tables import read_table, table_path
from tests import brute_force, samples
from tests.plans import steps


def valid_vectors(input_dir) -> dict[int, list[float]]:
    records = pq.read_table(table_path(input_dir, "feature_records")).to_pylist()
    complete_records = [
        row
        for row in records
        if len(row["features"] or []) == 30 and None not in row["features"]
    ]
    return {
        row["record_id"]: row["features"]
        for row in complete_records
        if all(map(math.isfinite, row["features"]))
    }


def brute_force_contributions(nodes, vector) -> list[float]:
    def get_fraud_rate(node):
        return node["fraud_weight"] / (node["normal_weight"] + node["fraud_weight"])

    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    contributions = [0.0] * 30
    roots = [node for node in nodes if node["node_no"] == 0]
    for node in roots:
        while node["left_no"] != -1:
            child_field = (
                "left_no"
                if vector[node["feature_pos"] - 1] <= node["split_at"]
                else "right_no"
            )
            child = nodes_by_key[node["tree_no"], node[child_field]]
            contributions[node["feature_pos"] - 1] += (
                get_fraud_rate(child) - get_fraud_rate(node)
            ) / len(roots)
            node = child
    return contributions


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_contributions_match_tree_traversal_and_are_additive(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    model_path = table_path(input_dir, "forest_nodes")
    df = read_table(spark, input_dir, "feature_records")
    nodes = pq.read_table(model_path).to_pylist()
    rows = review.explain_flagged(df, model_path, str(tmp_path)).collect()
    assert rows
    for row in rows:
        assert row.contributions == pytest.approx(
            brute_force_contributions(nodes, row.features), abs=1e-12
        )
        assert (
            0.5
            < row.fraud_probability
            == pytest.approx(row.base_probability + sum(row.contributions))
        )
        ranked_features = sorted(
            zip(FEATURES, row.features, row.contributions), key=lambda entry: -entry[2]
        )
        assert row.reasons == [entry for entry in ranked_features if entry[2] > 0][:3]


def test_explanations_avoid_shuffle_and_match_for_duplicate_vectors(spark, odd_dir):
    forest = load_forest(spark, table_path(odd_dir, "forest_nodes"))
    vector = samples.vector(random.Random(0), 1)
    duplicates_df = spark.range(0, 9000, 1, 2).select(
        "id", lit(vector).alias("features")
    )
    explained_df = explain_records(duplicates_df, forest, "id", above=-1)
    assert not steps(explained_df, "Exchange")
    assert [
        row["count"] for row in explained_df.groupBy("contributions").count().collect()
    ] == [9000]


def test_explain_flagged_writes_nothing_when_model_is_missing(spark, odd_dir, tmp_path):
    with pytest.raises(ModelNotFoundError):
        review.explain_flagged(
            read_table(spark, odd_dir, "feature_records"),
            f"{tmp_path}/model",
            f"{tmp_path}/out",
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("max_cells", "most_passes"), [(selection.MAX_CELLS, 1), (6 << 10, 4)]
)
def test_select_ranks_matches_full_sort(spark, monkeypatch, max_cells, most_passes):
    rng, row_count = np.random.default_rng(0), 5000
    columns = [
        rng.normal(size=row_count),
        rng.choice([-0.0, 0.0, 0.0, 1.0, -5e-324, np.inf], row_count),
        np.full(row_count, 0.1),
        1 + rng.integers(0, 4000, row_count) * 2.0**-52,
        rng.choice([-1, 1], row_count) * 10.0 ** rng.uniform(-300, 300, row_count),
        np.round(rng.exponential(size=row_count), 1),
    ]
    df = create_local_df(
        spark, zip(np.stack(columns, axis=1).tolist()), "vector array<double>"
    ).repartition(3)
    ranks = [1, 2, 500, 2500, 2500, 2501, 4999, row_count]
    passes = []
    original_count_fn = selection._count
    monkeypatch.setattr(
        selection, "_count", lambda *args: passes.append(1) or original_count_fn(*args)
    )
    results = selection.select_ranks(
        df, col("vector"), len(columns), row_count, ranks, max_cells
    )
    for column, selected in zip(columns, results, strict=True):
        values = np.sort(column)[np.array(ranks) - 1]
        assert selected == [
            selection.OrderStatistic(value, (column <= value).sum()) for value in values
        ]
    assert len(passes) <= most_passes


def test_select_ranks_rejects_wrong_row_count_and_out_of_range_rank(spark):
    with pytest.raises(RuntimeError, match="input has changed"):
        selection.select_ranks(spark.range(5), array("id"), 1, 6, [1])
    with pytest.raises(ValueError, match="from 1 to 5"):
        selection.select_ranks(spark.range(5), array("id"), 1, 5, [0])


def test_drift_report_identifies_drifted_day_and_features(spark, tmp_path):
    rng = random.Random(0)
    days = [i % 2 for i in range(1200)]
    records = [
        (key, None, samples.START + timedelta(day), samples.vector(rng, day))
        for key, day in enumerate(days)
    ]
    tables = {
        "card_transactions": samples.transactions(1500, fraud_share=0),
        "feature_records": records,
    }
    base_dir = samples.write_tables(tmp_path, tables)
    baseline = review.store_baseline(
        transactions(spark, base_dir), TRANSACTIONS, f"{base_dir}/baseline"
    )
    _, features, _, _ = brute_force.prepared(base_dir)
    assert np.array(baseline.cuts) == pytest.approx(
        np.sort(features, axis=0)[149:-1:150].T, abs=1e-12
    )

    records_df = read_table(spark, base_dir, "feature_records")
    _, summary_df = review.report_drift(
        records_df, f"{base_dir}/baseline", f"{base_dir}/out"
    )
    stable_day, drifted_day = sorted(summary_df.collect())
    assert (stable_day.record_count, stable_day.drifted_features) == (
        600,
        [],
    ) and stable_day.highest_psi < 0.1
    assert sorted(drifted_day.drifted_features) == sorted(FEATURES[:6])


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_screening_matches_numpy(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    (_, features, _, _), vectors = brute_force.prepared(input_dir), valid_vectors(
        input_dir
    )
    inverse_cov = np.linalg.inv(np.cov(features.T) + 1e-6 * np.eye(30))
    threshold = np.sort(np.sqrt((features @ inverse_cov * features).sum(1)))[
        math.ceil(999 * len(features) / 1000) - 1
    ]
    results = scoring.screen_unusual_records(spark, input_dir).collect()
    assert (
        len(results)
        == pq.read_metadata(table_path(input_dir, "feature_records")).num_rows
    )
    assert {row.status for row in results} == {"ok", "unusual", "invalid"}
    for row in results:
        vector = vectors.get(row.record_id)
        distance = vector and math.sqrt(vector @ inverse_cov @ vector)
        status = (
            "invalid" if vector is None else "unusual" if distance > threshold else "ok"
        )
        assert row[1:] == (status, pytest.approx(distance), pytest.approx(threshold))


def test_screening_quarantines_multivariate_outliers(spark, empty_dir, tmp_path):
    reference_df = spark.range(2000).selectExpr(
        "sin(id) AS a", "sin(id) + cos(id) / 9 AS b"
    )
    profile = Profile.fit(reference_df, Scaling.fit(reference_df, ["a", "b"]))
    records_df = create_local_df(
        spark,
        zip([[1.0, 1.0], [1.0, -1.0], [1e300, 1e300], [1.0]]),
        "features array<double>",
    )
    screened_df = profile.screen(records_df)
    assert [row.reason for row in screened_df.collect()] == [
        None,
        "too_far",
        "too_far",
        "wrong_length",
    ]
    assert not steps(screened_df, "Exchange")
    review.store_profile(
        transactions(spark, empty_dir), TRANSACTIONS, f"{tmp_path}/profile"
    )
    assert review.screen_records(
        records_df, f"{tmp_path}/profile", f"{tmp_path}/out"
    ).isEmpty()


def brute_force_isotonic_fit(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic fit, using the pool adjacent violators algorithm (PAVA)."""
    distinct_scores, indices = np.unique(scores, return_inverse=True)
    pools = []
    for pool in np.column_stack(
        [
            np.bincount(indices, labels),
            np.bincount(indices),
            np.ones(len(distinct_scores)),
        ]
    ):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return distinct_scores, np.concatenate(
        [np.full(int(size), n_frauds / n_rows) for n_frauds, n_rows, size in pools]
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_calibration_matches_local_isotonic_regression(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    (ids, vectors, labels, is_train), units_path = brute_force.prepared(
        input_dir
    ), table_path(input_dir, "dense_units")
    calibrated_pdf = (
        training.calibrate_saved_models(spark, input_dir)
        .toPandas()
        .set_index(["model", "txn_id"])
    )
    models = {
        "LogisticRegression": load_dense(spark, units_path, "logistic"),
        "RandomForest": load_forest(spark, table_path(input_dir, "forest_nodes")),
        "NeuralNetwork": load_dense(spark, units_path, "network"),
    }
    assert len(calibrated_pdf) == 3 * (~is_train).sum()
    distinct_vectors, indices = np.unique(vectors, axis=0, return_inverse=True)
    for name, model in models.items():
        scores = model.row_function()(distinct_vectors)[indices]
        actual = calibrated_pdf.loc[name].loc[ids[~is_train]]
        expected = np.interp(
            scores[~is_train],
            *brute_force_isotonic_fit(scores[is_train], labels[is_train]),
        )
        assert actual.raw_probability.tolist() == pytest.approx(scores[~is_train])
        assert actual.calibrated_probability.tolist() == pytest.approx(
            expected, abs=1e-6
        )


def test_calibration_interpolates_linearly_and_clips_out_of_range_scores(
    spark, odd_dir, empty_dir
):
    calibration = Calibration([0.0, 1e-320, 0.5, 0.75], [0.0, 0.1, 0.2, 0.6])
    assert calibration(np.array([0, 5e-321, 0.625, 1])) == pytest.approx(
        [0, 0.05, 0.4, 0.6]
    )
    forest = load_forest(spark, table_path(odd_dir, "forest_nodes"))
    vectors = np.zeros((1, 30))
    assert CalibratedModel(forest, calibration).row_function()(vectors) == calibration(
        forest.row_function()(vectors)
    )
    assert training.calibrate_saved_models(spark, empty_dir).isEmpty()
