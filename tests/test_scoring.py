import json
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from fraudsieve.functions.decisions import decision_columns
from fraudsieve.models.scorer import Scorer
from fraudsieve.operators import records, requests
from fraudsieve.operators.scaling import Scaling
from fraudsieve.plans import score
from fraudsieve.queries import scoring, streams, training
from fraudsieve.runtime import create_local_df
from fraudsieve.sources.model_store import ModelNotFoundError, load_dense, load_forest
from fraudsieve.sources.tables import read_table, table_path
from fraudsieve.sources.versions import VersionedFolder
from tests import brute_force, samples


class FirstFeatureScorer(Scorer):
    """Stub scorer that returns the first feature as the fraud probability."""

    kind, width = "forest", 30

    def row_function(self):
        return lambda features: features[:, 0]


def create_requests_df(spark, payloads):
    rows = [
        (request_id, None, endpoint, samples.START, payload)
        for request_id, (endpoint, payload) in enumerate(payloads)
    ]
    return requests.filter_by_endpoint(
        spark.createDataFrame(samples.table("scoring_requests", rows))
    )


def parse_payload_vectors(
    endpoint: str, payload: str | None
) -> list[list[float]] | None:
    """Parse a payload's feature vectors with Python's JSON parser, or return None if it is malformed."""

    def parse_number(value) -> float:
        is_numeric_text = isinstance(value, str) and re.fullmatch(r"[-+0-9.eE]+", value)
        if not (type(value) in (int, float) or is_numeric_text) or not math.isfinite(
            float(value)
        ):
            raise ValueError(value)
        return float(value)

    def require_list(value) -> list:
        if not isinstance(value, list):
            raise ValueError(value)
        return value

    try:
        body = json.loads(payload)
        items = [body] if endpoint == "/predict" else require_list(body["transactions"])
        return [
            [parse_number(value) for value in require_list(item["features"])]
            for item in items
        ]
    except (ValueError, TypeError, KeyError):
        return None


def make_corrupted_payloads(count: int) -> list[tuple[str, str]]:
    """Generate (endpoint, payload) pairs by applying random character edits to well-formed payloads."""
    rng, corrupted_payloads = random.Random(9), []
    valid_payloads = [
        (
            "/predict",
            samples.single_payload([1, "2.5", -3e-2], note="a,]}", other=[4, 5]),
        ),
        (
            "/predict/batch",
            json.dumps(
                {
                    "transactions": [{"features": [1, 2]}, {"features": [], "x": [3]}],
                    "y": [{}],
                }
            ),
        ),
    ]
    for _ in range(count):
        endpoint, payload = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", *'{}[],:"1.e-x'])
                + payload[pos + rng.randrange(2) :]
            )
        corrupted_payloads.append((endpoint, payload))
    return corrupted_payloads


def test_decode_matches_strict_json_parser(spark):
    decoded = requests.decode(
        create_requests_df(
            spark, samples.edge_case_payloads() + make_corrupted_payloads(4000)
        )
    ).collect()
    for row in decoded:
        assert row.transactions == parse_payload_vectors(
            row.endpoint, row.payload
        ), row.payload
        assert (row.reason is None) == (row.transactions is not None)
    assert len({row.reason for row in decoded}) == 6


def test_builds_expected_responses_and_rejects(spark):
    payloads = [
        ("/predict", samples.single_payload([0.02] * 30)),
        ("/predict", samples.single_payload([0.1] * 10)),
        ("/predict", samples.single_payload([0.50004] * 30)),
        (
            "/predict/batch",
            samples.batch_payload([0.00031] * 30, [0.1] * 3, [1] * 30, [0] * 30),
        ),
        ("/predict/batch", samples.batch_payload()),
        ("/predict/batch", "{"),
    ]
    scored_df = requests.score_requests(
        create_requests_df(spark, payloads), FirstFeatureScorer()
    )
    assert dict(requests.build_responses(scored_df, 30).collect()) == {
        0: '{"transaction_id":1,"prediction":"LEGITIMATE","fraud_probability":0.02,"is_fraud":false}',
        1: '{"detail":"Expected 30 features, got 10"}',
        2: '{"transaction_id":1,"prediction":"FRAUD","fraud_probability":0.5,"is_fraud":true}',
        3: '{"total_transactions":3,"fraud_detected":1,"legitimate":2,"results":['
        '{"transaction_id":1,"prediction":"LEGITIMATE","fraud_probability":0.0003,"is_fraud":false},'
        '{"transaction_id":3,"prediction":"FRAUD","fraud_probability":1.0,"is_fraud":true},'
        '{"transaction_id":4,"prediction":"LEGITIMATE","fraud_probability":0.0,"is_fraud":false}]}',
        4: '{"total_transactions":0,"fraud_detected":0,"legitimate":0,"results":[]}',
    }
    assert {
        row.request_id: (row.reason, row.payload)
        for row in requests.build_rejects(scored_df, 30).collect()
    } == {
        1: ("transaction 1: Expected 30 features, got 10", payloads[1][1]),
        3: ("transaction 2: Expected 30 features, got 3", payloads[3][1]),
        5: ("payload is not a JSON object", "{"),
    }


def test_process_requests_replaces_responses_and_quarantine_on_rerun(
    spark, odd_dir, tmp_path
):
    source_path = table_path(odd_dir, "scoring_requests")
    model_dir = table_path(odd_dir, "forest_nodes")
    score.process_requests(spark, source_path, model_dir, str(tmp_path), ["/predict"])
    decisions_df, _ = score.process_requests(
        spark, source_path, model_dir, str(tmp_path)
    )

    output = VersionedFolder(spark, str(tmp_path))
    rows = decisions_df.collect()
    files = Path(output.latest().path, "responses").glob("part-*")
    response_ids = [
        json.loads(line)["request_id"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert sorted(response_ids) == sorted(
        {row.request_id for row in rows if row.status != "malformed"}
    )
    rejected_ids = [
        row.request_id for row in output.read_latest("quarantine").collect()
    ]
    assert sorted(rejected_ids) == sorted(
        {row.request_id for row in rows if row.status in ("malformed", "wrong_length")}
    )


def test_decode_quarantines_malformed_requests(spark, odd_dir, tmp_path):
    decoded_df = score.decode_requests(
        spark, table_path(odd_dir, "scoring_requests"), str(tmp_path)
    )
    quarantined = (
        VersionedFolder(spark, str(tmp_path)).read_latest("quarantine").collect()
    )
    malformed = decoded_df.filter(col("status") == "malformed").collect()
    assert sorted(row.request_id for row in quarantined) == sorted(
        row.request_id for row in malformed
    )
    assert all(row.reason for row in quarantined) and "features=1" in {
        row.payload for row in quarantined
    }


def test_valid_and_rejected_records_are_written_to_separate_partitions(
    spark, odd_dir, tmp_path
):
    score.partition_by_validity(
        read_table(spark, odd_dir, "feature_records"), 30, str(tmp_path)
    )
    output = VersionedFolder(spark, str(tmp_path))
    valid, rejected = (
        output.read_latest(f"records/fit={name}").collect()
        for name in ("valid", "rejected")
    )
    assert ({row.status for row in valid}, len(valid), len(rejected)) == (
        {"ok"},
        304,
        18,
    )


def test_forest_scores_match_reference_tree_traversal(spark, odd_dir):
    forest = load_forest(spark, table_path(odd_dir, "forest_nodes"))
    nodes = samples.table("forest_nodes", samples.forest_nodes()).to_pylist()
    boundary_rows = [
        (-1000 - index, None, samples.START, [value] * 30)
        for index, value in enumerate([0.5, 1.0])
    ]
    table = samples.table(
        "feature_records", samples.edge_case_tables()["feature_records"] + boundary_rows
    )
    for row in records.score_records(spark.createDataFrame(table), forest).collect():
        vector = row.features or []
        is_valid = len(vector) == 30 and all(
            value is not None and math.isfinite(value) for value in vector
        )
        assert row.score == (
            pytest.approx(brute_force.forest_probability(nodes, row.features))
            if is_valid
            else None
        )


@pytest.mark.parametrize("name", ["logistic", "network"])
def test_scores_saturate_to_zero_or_one_for_extreme_values(spark, odd_dir, name):
    model = load_dense(spark, table_path(odd_dir, "dense_units"), name)
    vectors = np.random.default_rng(0).choice([-1.7e308, 1.7e308], (50, 30)).tolist()
    df = create_local_df(
        spark, [(vector,) for vector in vectors], "features array<double>"
    )
    assert {row.score for row in records.score_records(df, model).collect()} <= {
        0.0,
        1.0,
    }


def test_fraud_threshold_is_inclusive_only_for_network(spark, odd_dir):
    threshold = lit(0.5)
    models = [
        load_dense(spark, table_path(odd_dir, "dense_units"), name)
        for name in ("logistic", "network")
    ]
    decision_cols = [
        struct(*decision_columns(threshold, model.flags(threshold)))
        for model in (*models, FirstFeatureScorer())
    ]
    decisions = spark.range(1).select(*decision_cols).first()
    assert [row.prediction for row in decisions] == [
        "LEGITIMATE",
        "FRAUD",
        "LEGITIMATE",
    ]


def test_score_records_applies_scaling_when_provided(spark):
    scaling = Scaling([f"x{index}" for index in range(30)], 2, [10.0] * 30, [4.0] * 30)
    df = create_local_df(spark, [([13.0] * 30,), ([13.0],)], "features array<double>")
    assert [
        row.score
        for row in records.score_records(df, FirstFeatureScorer(), scaling).collect()
    ] == [0.75, None]


@pytest.mark.parametrize(
    "model_tables",
    [{}, dict.fromkeys(samples.MODEL_TABLES, [])],
    ids=["absent", "empty"],
)
@pytest.mark.parametrize(
    "query",
    [
        scoring.score_single_requests,
        scoring.score_records_forest,
        scoring.score_records_logistic,
        scoring.score_raw_transactions,
        streams.stream_score_requests,
        training.compare_saved_models,
    ],
    ids=lambda query: query.__name__,
)
def test_query_fails_fast_when_model_is_missing(spark, tmp_path, query, model_tables):
    tables = {
        name: rows
        for name, rows in samples.edge_case_tables().items()
        if name not in samples.MODEL_TABLES
    }
    with pytest.raises(ModelNotFoundError):
        query(spark, samples.write_tables(tmp_path, tables | model_tables))


def test_no_output_is_written_when_model_is_missing(spark, odd_dir, tmp_path):
    with pytest.raises(ModelNotFoundError):
        score.process_requests(
            spark,
            table_path(odd_dir, "scoring_requests"),
            f"{tmp_path}/model",
            f"{tmp_path}/out",
        )
    assert not list(tmp_path.iterdir())
