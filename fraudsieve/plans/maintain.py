"""Idempotent maintenance jobs that keep stored tables up to date and can be interrupted without data loss."""

from __future__ import annotations

import uuid
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from fraudsieve.functions.decisions import DECISION_THRESHOLD
from fraudsieve.layout import Layout
from fraudsieve.operators import score_log
from fraudsieve.operators.metrics import METRICS, evaluate
from fraudsieve.operators.preparation import split_usable, filter_usable_rows
from fraudsieve.operators.run_log import (
    LOSS_METRIC,
    METRIC_KEYS,
    latest_metrics,
    epoch_losses,
)
from fraudsieve.operators.scaling import (
    Scaling,
    explode_features,
    moment_aggregates,
    running_moments,
)
from fraudsieve.operators.splitting import exclude_sampled
from fraudsieve.runtime import cached, write_parquet
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.upserts import UpsertTable
from fraudsieve.sources.versions import VersionedFolder

DAILY_MOMENT_SCHEMA = (
    "arrival_day date, feature_pos int, row_count bigint, mean double, squared_deviations double, "
    "lowest double, highest double"
)
MERGED_METRIC_SCHEMA = "run_id bigint, metric_name string, step_no int, metric_value double, outcome string"


def store_scaling(df: DataFrame, layout: Layout, output: str) -> Scaling:
    """Fit the scaling on the valid rows, and store it with the feature order for later scoring."""
    scaling = Scaling.fit(filter_usable_rows(df, layout), layout.features)
    folder = VersionedFolder(df.sparkSession, output)
    with folder.new_version() as version:
        folder.files.write_json(f"{version.path}/scaling.json", asdict(scaling))
    return scaling


def load_scaling(spark: SparkSession, location: str) -> Scaling:
    folder = VersionedFolder(spark, location)
    return Scaling(**folder.files.read_json(f"{folder.latest().path}/scaling.json"))


def store_sample(df: DataFrame, layout: Layout, output: str) -> DataFrame:
    """Select an exact-size training sample from the valid rows, and store its keys."""
    key = layout.key_column()
    train_keys_df = (
        filter_usable_rows(df, layout)
        .filter(split_usable(df, layout).is_train(key))
        .select(key)
    )
    with VersionedFolder(df.sparkSession, output).new_version() as version:
        return write_parquet(train_keys_df, f"{version.path}/sample")


def get_holdout(df: DataFrame, layout: Layout, sample_dir: str) -> DataFrame:
    """Return the valid rows whose key is not in the stored sample."""
    sample_df = VersionedFolder(df.sparkSession, sample_dir).read_latest("sample")
    return exclude_sampled(filter_usable_rows(df, layout), sample_df, layout.key)


def merge_daily_moments(
    batch_df: DataFrame, layout: Layout, day: Column, output: str
) -> DataFrame:
    """Upsert the moments of a batch of complete days, and return the cumulative scaling statistics for each day.

    Only per-day moments are stored, so an update does not rescan historical rows. Reprocessing a day
    overwrites its moments, whether or not it has new rows.
    """
    exploded_df = explode_features(
        filter_usable_rows(batch_df, layout), layout.vector(), day.alias("arrival_day")
    )
    keys = ["arrival_day", "feature_pos"]
    target_table = UpsertTable(
        batch_df.sparkSession, output, DAILY_MOMENT_SCHEMA, keys, rewrite_every=1
    )
    target_table.upsert(
        exploded_df.groupBy(*keys).agg(*moment_aggregates()), load_id=uuid.uuid4().hex
    )
    return running_moments(target_table.read(), "arrival_day")


def merge_losses_into_log(
    metric_log_df: DataFrame, batch_losses_df: DataFrame, output: str
) -> DataFrame:
    """Upsert each run's loss series into a stored copy of the metric log, created on the first call.

    ``outcome`` indicates whether a value was ``kept`` from the log, ``updated`` or ``inserted``.
    """
    target_table = UpsertTable(
        metric_log_df.sparkSession, output, MERGED_METRIC_SCHEMA, METRIC_KEYS
    )
    target_table.upsert(
        latest_metrics(metric_log_df).withColumn("outcome", lit("kept")), load_id="copy"
    )

    losses_df = epoch_losses(batch_losses_df).select(
        "run_id",
        lit(LOSS_METRIC).alias("metric_name"),
        "step_no",
        col(LOSS_METRIC).alias("metric_value"),
    )
    existing_df = (
        target_table.read()
        .filter(col("metric_name") == LOSS_METRIC)
        .select(*METRIC_KEYS, "outcome")
    )
    was_logged = col("outcome").isin("kept", "updated")
    changes_df = losses_df.join(existing_df, list(METRIC_KEYS), "left").withColumn(
        "outcome", when(was_logged, "updated").otherwise("inserted")
    )
    target_table.upsert(changes_df, load_id=uuid.uuid4().hex)
    return target_table.read()


def decisions_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table of latest decisions per transaction and model. Late-arriving scores never replace newer ones."""
    return UpsertTable(
        spark,
        location,
        score_log.DECISION_SCHEMA,
        score_log.DECISION_KEYS,
        score_log.DECISION_RECENCY,
    )


def catch_up_decisions(log_df: DataFrame, output: str, loads: int = 3) -> DataFrame:
    """Incrementally upsert unprocessed score log rows, in batches of consecutive ``score_id``.

    Each batch's last id is its load id and acts as a high-water mark, so an interrupted job resumes at the
    first incomplete batch.
    """
    target_table = decisions_table(log_df.sparkSession, output)
    applied_ids = [int(load_id) for load_id in target_table.loads()]
    pending_df = (
        log_df.filter(col("score_id") > max(applied_ids)) if applied_ids else log_df
    )
    min_id, max_id = pending_df.agg(F.min("score_id"), F.max("score_id")).first()
    if min_id is not None:
        step = (max_id - min_id) // loads + 1
        for start in range(min_id, max_id + 1, step):
            end = min(start + step - 1, max_id)
            target_table.upsert(
                score_log.latest_decisions(
                    log_df.filter(col("score_id").between(start, end))
                ),
                str(end),
            )
    return target_table.read()


def record_evaluations(
    log_df: DataFrame, tracking_dir: str, experiment: str
) -> DataFrame:
    """Log a run with the five metrics for each model in a score log, and return the experiment's logged metrics.

    A run's parameters are its ``model_kind``, the ``cut_off``, and the ``frauds`` and ``normals`` counts. If the
    evaluated rows for a model name have several kinds, ``model_kind`` is a sorted, comma-separated list.
    """
    tracker = ExperimentRecord(log_df.sparkSession, tracking_dir)
    scores_df = score_log.labelled_scores(log_df)
    kinds_df = scores_df.groupBy("model_name").agg(
        array_join(sort_array(collect_set("model_kind")), ",").alias("kind")
    )
    evaluation_df = (
        evaluate(scores_df, ["model_name"])
        .join(kinds_df, "model_name")
        .withColumnRenamed("model_name", "run_name")
    )
    params = map_from_arrays(
        lit(["model_kind", "cut_off", "frauds", "normals"]),
        array(
            "kind",
            lit(str(DECISION_THRESHOLD)),
            col("frauds").cast("string"),
            col("normals").cast("string"),
        ),
    )
    with cached(evaluation_df):
        metrics_df = evaluation_df.unpivot(
            "run_name", list(METRICS), "metric_name", "metric_value"
        )
        runs_df = evaluation_df.select("run_name", params.alias("params"))
        tracker.add_finished(
            experiment, runs_df, metrics_df.withColumn("step_no", lit(0))
        )
    runs_df = tracker.runs().filter(col("experiment") == experiment)
    return runs_df.join(tracker.metrics(), "run_id").select(
        "experiment", "run_id", "run_name", "metric_name", "step_no", "metric_value"
    )
