import json

import pytest

from fraudsieve.cli import HUGE_METHOD_LIMIT_CONF, main, get_builtin_queries
from fraudsieve.layout import LOADED_LINES
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.line_store import LineStore
from fraudsieve.sources.model_store import ModelNotFoundError, load_model
from fraudsieve.sources.tables import table_path
from fraudsieve.sources.versions import VersionedFolder
from fraudsieve.streaming.service import ScoringOutputTables
from tests import samples


@pytest.fixture(autouse=True)
def settings_restored(spark):
    yield
    spark.conf.unset(HUGE_METHOD_LIMIT_CONF[0])


@pytest.fixture
def csv_file(tmp_path) -> str:
    lines = [",".join(map(str, row[3:])) for row in samples.transactions(100)]
    (tmp_path / "cards.csv").write_text("\n".join([samples.HEADER, *lines]))
    return str(tmp_path / "cards.csv")


def test_end_to_end_from_csv_to_scored_requests(
    spark, odd_dir, csv_file, tmp_path, capsys
):
    prepared_dir = f"{tmp_path}/prepared"
    model_dir = f"{tmp_path}/model"
    requests_path = table_path(odd_dir, "scoring_requests")
    main(["prepare", csv_file, prepared_dir, "--csv"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["train_rows"] == 80

    main(["train", prepared_dir, f"{tmp_path}/runs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()[1:]] == [
        "LogisticRegression",
        "RandomForest",
        "NeuralNetwork",
    ]

    with pytest.raises(ModelNotFoundError):
        main(["answer", requests_path, model_dir, f"{tmp_path}/answered"])
    main(["publish", prepared_dir, model_dir])
    main(["answer", requests_path, model_dir, f"{tmp_path}/answered"])
    main(["serve", requests_path, model_dir, f"{tmp_path}/served"])
    columns = ["request_id", "transaction_id", "status", "fraud_probability"]
    batch_df = (
        VersionedFolder(spark, f"{tmp_path}/answered")
        .read_latest("decisions")
        .select(columns)
    )
    assert set(
        ScoringOutputTables(spark, f"{tmp_path}/served")
        .decisions()
        .select(columns)
        .collect()
    ) == set(batch_df.collect())

    main(["backfill", csv_file, model_dir, f"{tmp_path}/backfilled", "--csv"])
    backfilled_df = VersionedFolder(spark, f"{tmp_path}/backfilled").read_latest(
        "decisions"
    )
    assert backfilled_df.filter("status = 'ok'").count() == 100


def test_prepare_deliveries_and_full_pipeline_run(
    spark, odd_dir, csv_file, tmp_path, capsys
):
    main(["prepare-deliveries", csv_file, f"{tmp_path}/prepared"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["test_rows"] == 20

    column_args = [
        "--key",
        "txn_id",
        "--label",
        "fraud_class",
        "--ignore",
        "merchant_id",
        "arrived_at",
    ]
    main(
        [
            "run",
            table_path(odd_dir, "card_transactions"),
            f"{tmp_path}/all",
            "--run-id",
            "today",
            *column_args,
        ]
    )
    assert (
        VersionedFolder(spark, f"{tmp_path}/all/decisions")
        .read_latest("decisions")
        .count()
        == 32
    )


def test_cross_validates_and_publishes_non_default_model_kind(
    spark, csv_file, tmp_path, capsys
):
    schema = ", ".join(f"{name} double" for name in samples.HEADER.split(","))
    main(["prepare", csv_file, f"{tmp_path}/prepared", "--csv", "--schema", schema])
    main(
        [
            "cross-validate",
            f"{tmp_path}/prepared",
            f"{tmp_path}/folds",
            "--kind",
            "logistic",
        ]
    )
    folds = [json.loads(line) for line in capsys.readouterr().out.splitlines()[-4:]]
    assert sum(fold["frauds"] + fold["normals"] for fold in folds) == 80

    main(["publish", f"{tmp_path}/prepared", f"{tmp_path}/model", "--kind", "logistic"])
    assert load_model(spark, f"{tmp_path}/model").model.kind == "logistic"


def test_streams_stop_after_processing_available_data(
    spark, odd_dir, csv_file, tmp_path, capsys
):
    main(["ingest", csv_file.replace("cards", "*"), f"{tmp_path}/lines"])
    assert (
        LineStore(spark, f"{tmp_path}/lines", LOADED_LINES).transactions().count()
        == 100
    )

    model_dir = f"{tmp_path}/model"
    main(
        [
            "refit",
            table_path(odd_dir, "card_transactions"),
            model_dir,
            f"{tmp_path}/seen",
            "--kind",
            "logistic",
        ]
    )
    main(
        [
            "monitor",
            table_path(odd_dir, "scoring_requests"),
            model_dir,
            f"{tmp_path}/hours",
        ]
    )
    assert "2025-03-03 00:00:00" in capsys.readouterr().out


def test_evaluates_logged_scores(spark, odd_dir, tmp_path):
    main(
        [
            "evaluate",
            table_path(odd_dir, "score_log"),
            str(tmp_path),
            "--experiment",
            "review",
        ]
    )
    assert (
        ExperimentRecord(spark, str(tmp_path))
        .runs()
        .filter("experiment = 'review'")
        .count()
        == 6
    )


def test_queries_are_listed_printed_and_written(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_builtin_queries()) <= set(capsys.readouterr().out.split())

    main(["query", "class_counts", odd_dir])
    assert "total_records" in capsys.readouterr().out
    main(["query", "class_counts", odd_dir, "--output", f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").first().total_records == 153


def test_plain_splits_support_rerun_publish_and_challenger_evaluation(
    spark, csv_file, tmp_path, capsys
):
    splits_dir = f"{tmp_path}/plain"
    model_dir = f"{tmp_path}/model"
    runs_dir = f"{tmp_path}/runs"
    for _ in range(2):
        main(["prepare-plain", csv_file, splits_dir, "--csv"])
    main(["recover", splits_dir])
    main(["publish", f"{splits_dir}/train.csv", model_dir, "--kind", "logistic"])
    assert load_model(spark, model_dir).notes["train_rows"] == 80
    main(["calibrate", splits_dir, model_dir, f"{tmp_path}/calibration"])
    main(["reliance", splits_dir, model_dir, f"{tmp_path}/reliance"])
    assert "loss_increase" in capsys.readouterr().out

    main(
        [
            "promote",
            f"{splits_dir}/train.csv",
            model_dir,
            runs_dir,
            "--csv",
            "--label",
            "label",
            "--kind",
            "logistic",
        ]
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["promoted"] is False
    main(["runs", runs_dir])
    assert "FINISHED" in capsys.readouterr().out


def test_analysis_commands_print_expected_output(spark, odd_dir, tmp_path, capsys):
    txns_path = table_path(odd_dir, "card_transactions")
    records_path = table_path(odd_dir, "feature_records")
    column_args = [
        "--key",
        "txn_id",
        "--label",
        "fraud_class",
        "--ignore",
        "merchant_id",
    ]
    main(["profile", txns_path, f"{tmp_path}/profile", *column_args, "arrived_at"])
    commands = {
        "fraud_probability": [
            "explain",
            records_path,
            table_path(odd_dir, "forest_nodes"),
            f"{tmp_path}/explained",
        ],
        "drifted_features": [
            "drift",
            records_path,
            f"{tmp_path}/profile",
            f"{tmp_path}/drift",
        ],
        "too_far": [
            "screen",
            records_path,
            f"{tmp_path}/profile",
            f"{tmp_path}/screened",
        ],
        "FAILED": [
            "backtest",
            txns_path,
            f"{tmp_path}/runs",
            "--time",
            "arrived_at",
            *column_args,
        ],
        "unmatched": [
            "match-labels",
            table_path(odd_dir, "score_log"),
            txns_path,
            f"{tmp_path}/outcomes",
        ],
    }
    for expected_output, args in commands.items():
        main(args)
        assert expected_output in capsys.readouterr().out
