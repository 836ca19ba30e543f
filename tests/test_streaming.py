import random
import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from fraudsieve.layout import LOADED_LINES, TRANSACTIONS
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.training import Fit
from fraudsieve.queries import scoring_sql, streams_sql
from fraudsieve.sources.files import Files
from fraudsieve.sources.model_store import load_model, publish_model
from fraudsieve.sources.tables import stream_table, table_path
from fraudsieve.sources.versions import COMMIT_MARKERS_DIR, VersionedFolder
from fraudsieve.streaming import monitors, outcomes, service
from tests import brute_force, samples
from tests.comparing import assert_matches_sql

# Stream name -> (source table, function that starts the query, output reader, SQL for the expected result).
STREAMS = {
    "lines": (
        "transaction_lines",
        lambda df, model_dir, output_dir: monitors.ingest_lines(
            df, LOADED_LINES, output_dir
        ),
        lambda store: store.file_counts(),
        streams_sql.FILE_COUNTS,
    ),
    "scaling": (
        "card_transactions",
        lambda df, model_dir, output_dir: monitors.track_scaling(
            df, TRANSACTIONS, output_dir
        ),
        lambda table: table.read(),
        streams_sql.CURRENT_SCALING,
    ),
    "daily metrics": (
        "score_log",
        lambda df, model_dir, output_dir: monitors.track_daily_metrics(df, output_dir),
        lambda table: table.read(),
        streams_sql.DAILY_METRICS,
    ),
    "batches": (
        "feature_records",
        monitors.track_batches,
        lambda table: table.read(),
        scoring_sql.BATCH_PROGRESS,
    ),
    "hours": (
        "scoring_requests",
        monitors.track_hourly_decisions,
        lambda table: table.read(),
        streams_sql.HOURLY_DECISIONS,
    ),
    "service": (
        "scoring_requests",
        service.serve,
        lambda store: store.decisions().drop("detail", "model_version"),
        streams_sql.STREAMED_DECISIONS,
    ),
}


def make_failing_marker_writer(after_writing_it: bool):
    """Return a ``Files.write_bytes`` patch that raises just before or after a micro-batch commits."""
    original_write_bytes = Files.write_bytes

    def failing_write_bytes(fs, path, content):
        if after_writing_it or COMMIT_MARKERS_DIR not in path:
            original_write_bytes(fs, path, content)
        if COMMIT_MARKERS_DIR in path:
            raise InterruptedError

    return failing_write_bytes


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_arrival_order_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    table_name, start_query, read_output, expected_sql = STREAMS[name]
    rows = samples.edge_case_tables()[table_name]
    random.Random(0).shuffle(rows)

    def run_stream():
        stream_df = stream_table(spark, str(tmp_path), table_name)
        query, output = start_query(
            stream_df, table_path(odd_dir, "forest_nodes"), f"{tmp_path}/output"
        )
        query.awaitTermination()
        return output

    for chunk_index, fail_after_commit in enumerate([False, True]):
        samples.append_table_file(tmp_path, table_name, rows[chunk_index::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(
                Files, "write_bytes", make_failing_marker_writer(fail_after_commit)
            )
            run_stream()
    samples.append_table_file(tmp_path, table_name, rows[2::3])
    assert_matches_sql(read_output(run_stream()), expected_sql, odd_dir)


def test_csv_files_are_ingested_exactly_once_with_line_numbers(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = {
        "first.csv": samples.GOOD_LINES * 20 + ["oops"],
        "second.csv": ["", *samples.GOOD_LINES],
        "third.csv": [],
    }

    def write_and_ingest(name: str):
        (landing_dir / name).write_text(
            "\ufeff" + "\r\n".join([samples.HEADER, *files[name]]) + "\r\n"
        )
        query, store = monitors.ingest_files(
            spark, str(landing_dir), LOADED_LINES, f"{tmp_path}/output"
        )
        query.awaitTermination()
        return store

    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        for name, fail_after_commit in [("first.csv", False), ("second.csv", True)]:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(
                    Files, "write_bytes", make_failing_marker_writer(fail_after_commit)
                )
                write_and_ingest(name)
        store = write_and_ingest("third.csv")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    counts = {
        row.file_name.rsplit("/")[-1]: row.total_records
        for row in store.file_counts().collect()
    }
    assert counts == {"first.csv": 140, "second.csv": 7, "third.csv": 0}
    assert sorted(store.quarantine().select("line_no", "line_text").collect()) == [
        (2, ""),
        (142, "oops"),
    ]


def test_service_writes_batch_counts_and_quarantine(spark, odd_dir, tmp_path):
    requests_df = stream_table(spark, odd_dir, "scoring_requests")
    query, store = service.serve(
        requests_df, table_path(odd_dir, "forest_nodes"), str(tmp_path)
    )
    query.awaitTermination()

    counts_sql = f"""SELECT DISTINCT request_id, total_transactions, fraud_detected, legitimate, rejected
                 FROM ({scoring_sql.BATCH_DECISIONS}) WHERE status <> 'malformed'"""
    assert_matches_sql(store.batch_counts(), counts_sql, odd_dir)
    rejected_sql = f"""SELECT DISTINCT request_id FROM ({streams_sql.STREAMED_DECISIONS})
                   WHERE status IN ('malformed', 'wrong_length')"""
    assert_matches_sql(
        store.quarantine().filter(col("reason") != "").select("request_id"),
        rejected_sql,
        odd_dir,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(("remember", "times"), [("1 day", 1), ("1 millisecond", 2)])
def test_dedup_state_expires_without_dropping_late_requests(
    spark, odd_dir, tmp_path, remember, times
):
    model_dir = table_path(odd_dir, "forest_nodes")
    payload = samples.single_payload([0.1] * 30)
    for request_ids in ([1, 1], [2], [1]):
        timestamps = [
            samples.START - timedelta(days=400 * request_id)
            for request_id in request_ids
        ]
        rows = [
            (key, None, "/predict", ts, payload)
            for key, ts in zip(request_ids, timestamps, strict=True)
        ]
        samples.append_table_file(tmp_path, "scoring_requests", rows)
        requests_df = stream_table(spark, str(tmp_path), "scoring_requests")
        serving_query, store = service.serve(
            requests_df, model_dir, f"{tmp_path}/answers", remember=remember
        )
        hourly_query, hourly_table = monitors.track_hourly_decisions(
            requests_df, model_dir, f"{tmp_path}/hours", remember=remember
        )
        serving_query.awaitTermination()
        hourly_query.awaitTermination()
    assert dict(store.decisions().groupBy("request_id").count().collect()) == {
        1: times,
        2: 1,
    }
    assert [
        row.requests for row in hourly_table.read().orderBy("hour_start").collect()
    ] == [1, times]


def test_running_service_reloads_retrained_model(spark, odd_dir, tmp_path):
    model_dir = f"{tmp_path}/model"
    features = samples.vector(random.Random(0), 1)
    publish_model(
        spark, load_model(spark, table_path(odd_dir, "forest_nodes")), model_dir
    )

    def send_request(request_id: int) -> None:
        request = (
            request_id,
            None,
            "/predict",
            samples.START,
            samples.single_payload(features),
        )
        samples.append_table_file(tmp_path, "scoring_requests", [request])

    def append_and_retrain(rows: list[tuple]) -> None:
        samples.append_table_file(tmp_path, "card_transactions", rows)
        stream_df = stream_table(spark, str(tmp_path), "card_transactions")
        trainer = ForestTrainer(trees=3, max_depth=3)
        service.retrain_on_new_data(
            stream_df, TRANSACTIONS, model_dir, f"{tmp_path}/seen", None, trainer
        ).awaitTermination()

    labelled_rows = samples.transactions(300)
    legitimate_rows = [row for row in labelled_rows[:20] if row[-1] == 0]
    send_request(0)
    requests_df = stream_table(spark, str(tmp_path), "scoring_requests")
    query, store = service.serve(
        requests_df,
        model_dir,
        f"{tmp_path}/answers",
        "200 milliseconds",
        follow_model=True,
    )
    try:
        query.processAllAvailable()
        for request_id, new_rows in enumerate(
            [
                legitimate_rows,
                labelled_rows[20:150],
                labelled_rows[150:155],
                labelled_rows[155:],
            ],
            1,
        ):
            append_and_retrain(new_rows)
            send_request(request_id)
            query.processAllAvailable()
    finally:
        query.stop()

    decisions = store.decisions().orderBy("request_id").collect()
    assert [row.model_version for row in decisions] == [1, 1, 2, 3, 4]
    published_models = [
        load_model(spark, version.path)
        for version in VersionedFolder(spark, model_dir).versions()
    ]
    assert published_models[1].scaling == published_models[3].scaling
    assert published_models[3].notes["train_rows"] == len(legitimate_rows) + len(
        labelled_rows[20:]
    )
    for row in decisions:
        nodes = published_models[row.model_version - 1].model.to_table().to_pylist()
        assert row.fraud_probability == pytest.approx(
            brute_force.forest_probability(nodes, features), abs=5.1e-5
        )


def test_retraining_reads_each_row_once_across_compactions(spark, odd_dir, tmp_path):
    saved_model = load_model(spark, table_path(odd_dir, "forest_nodes")).model
    fit_calls = []

    class RecordingTrainer:
        def fit(self, train):
            input_dirs = {Path(file).parent for file in train.examples.inputFiles()}
            fit_calls.append(
                (train.examples.count(), train.balance.rows, len(input_dirs))
            )
            return Fit(saved_model)

    labelled_rows = samples.transactions(100)
    for start in range(0, 100, 20):
        samples.append_table_file(
            tmp_path, "card_transactions", labelled_rows[start : start + 20]
        )
        stream_df = stream_table(spark, str(tmp_path), "card_transactions")
        output_dirs = f"{tmp_path}/model", f"{tmp_path}/seen"
        service.retrain_on_new_data(
            stream_df,
            TRANSACTIONS,
            *output_dirs,
            trainer=RecordingTrainer(),
            spans=(4, 2),
        ).awaitTermination()
    assert fit_calls == [
        (20, 20, 1),
        (40, 40, 1),
        (60, 60, 2),
        (80, 80, 1),
        (100, 100, 2),
    ]


def test_service_uses_previous_model_while_retraining_is_blocked(
    spark, odd_dir, tmp_path
):
    model_dir = f"{tmp_path}/model"
    fit_started = threading.Event()
    fit_unblocked = threading.Event()
    publish_model(
        spark, load_model(spark, table_path(odd_dir, "forest_nodes")), model_dir
    )

    class BlockingTrainer:
        def fit(self, train):
            fit_started.set()
            assert fit_unblocked.wait(300)
            return LogisticTrainer().fit(train)

    def send_request_and_wait(request_id: int) -> None:
        request = (
            request_id,
            None,
            "/predict",
            samples.START,
            samples.single_payload([0.1] * 30),
        )
        samples.append_table_file(tmp_path, "scoring_requests", [request])
        serving_query.processAllAvailable()

    samples.append_table_file(tmp_path, "scoring_requests", [])
    samples.append_table_file(tmp_path, "card_transactions", samples.transactions(60))
    requests_df = stream_table(spark, str(tmp_path), "scoring_requests")
    labelled_df = stream_table(spark, str(tmp_path), "card_transactions")
    serving_query, store = service.serve(
        requests_df,
        model_dir,
        f"{tmp_path}/answers",
        "200 milliseconds",
        follow_model=True,
    )
    retrain_query = service.retrain_on_new_data(
        labelled_df,
        TRANSACTIONS,
        model_dir,
        f"{tmp_path}/seen",
        trainer=BlockingTrainer(),
    )
    try:
        assert fit_started.wait(300)
        send_request_and_wait(1)
        assert retrain_query.isActive and store.decisions().count() == 1
        fit_unblocked.set()
        retrain_query.awaitTermination()
        send_request_and_wait(2)
    finally:
        fit_unblocked.set()
        serving_query.stop()
    assert sorted(
        store.decisions().select("request_id", "model_version").collect()
    ) == [(1, 1), (2, 2)]


def test_scores_join_labels_in_either_arrival_order_across_restart(
    spark, tmp_path, monkeypatch
):
    tables = samples.edge_case_tables()
    landing_dir = tmp_path / "landing"

    def run_join_and_get_unmatched_ids():
        stream_dfs = (
            stream_table(spark, str(landing_dir), name)
            for name in ("score_log", "card_transactions")
        )
        query, table = outcomes.join_scores_with_labels(
            *stream_dfs, TRANSACTIONS, f"{tmp_path}/outcomes"
        )
        query.awaitTermination()
        assert_matches_sql(
            table.read(),
            streams_sql.SCORE_OUTCOMES,
            str(landing_dir),
            ignore=["is_matched"],
        )
        return {
            row.score_id
            for row in table.read().filter("outcome = 'unmatched'").collect()
        }

    def append_chunk(chunk_index):
        for name in ("score_log", "card_transactions"):
            samples.append_table_file(landing_dir, name, tables[name][chunk_index::2])

    append_chunk(0)
    initial_unmatched_ids = run_join_and_get_unmatched_ids()
    append_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Files, "write_bytes", make_failing_marker_writer(after_writing_it=False)
        )
        run_join_and_get_unmatched_ids()
    assert initial_unmatched_ids - run_join_and_get_unmatched_ids()
