"""Streaming jobs for scoring requests and retraining the forest model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.payloads import BATCH_ENDPOINT
from fraudsieve.functions.sqltext import quoted
from fraudsieve.layout import Layout
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.scorer import Scorer
from fraudsieve.models.training import Trainer, TrainingSet
from fraudsieve.operators import requests
from fraudsieve.operators.preparation import examples, filter_usable_rows
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.runtime import sharing_cache, write_parquet
from fraudsieve.sources.appends import (
    MERGE_SPANS,
    AppendOnlyTables,
    CompactedVersions,
    union_compacted_versions,
)
from fraudsieve.sources.model_store import (
    SavedModel,
    load_model,
    load_notes,
    publish_model,
)
from fraudsieve.sources.versions import VersionedFolder
from fraudsieve.streaming.runner import start

log = logging.getLogger(__name__)

_SCHEMAS = {
    "decisions": (
        "request_id bigint, transaction_id bigint, endpoint string, status string, detail string, "
        "prediction string, fraud_probability double, is_fraud boolean, model_version int"
    ),
    "batch_counts": (
        "request_id bigint, total_transactions bigint, fraud_detected bigint, legitimate bigint, rejected bigint"
    ),
    "quarantine": "request_id bigint, endpoint string, received_at timestamp_ntz, reason string, payload string",
}


class ScoringOutputTables:
    """The scoring service's output tables. Each micro-batch is appended to all three atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = AppendOnlyTables(spark, root, _SCHEMAS)
        self.folder = self._tables.folder

    def append(
        self, scored_df: DataFrame, model: Scorer, model_version: int | None, tag: str
    ) -> None:
        decisions_df = requests.decisions(scored_df, model.width, "endpoint")
        batch_requests_df = scored_df.filter(
            (col("endpoint") == BATCH_ENDPOINT) & col("reason").isNull()
        )
        tables = {
            "decisions": decisions_df.withColumn(
                "model_version", lit(model_version).cast("int")
            ),
            "batch_counts": batch_requests_df.select(
                "request_id", *requests.OUTCOME_COUNTS
            ),
            "quarantine": requests.build_rejects(scored_df, model.width),
        }
        self._tables.append(tables, tag, partial(sharing_cache, scored_df))

    def decisions(self) -> DataFrame:
        return self._tables.read("decisions")

    def batch_counts(self) -> DataFrame:
        return self._tables.read("batch_counts")

    def quarantine(self) -> DataFrame:
        return self._tables.read("quarantine")


def _create_model_provider(
    spark: SparkSession, model_dir: str, auto_reload: bool
) -> Callable[[], tuple[Scorer, int | None]]:
    """Load the model eagerly and return a getter for the current model and its version (None if unpublished)."""
    model_versions = VersionedFolder(spark, model_dir)

    def resolve_latest_version() -> tuple[str, int | None]:
        version = model_versions.newest()
        return (version.path, version.number) if version else (model_dir, None)

    path, version_number = resolve_latest_version()
    model = load_model(spark, path).model

    def get_current_model() -> tuple[Scorer, int | None]:
        nonlocal path, version_number, model
        if auto_reload and (latest := resolve_latest_version()) != (
            path,
            version_number,
        ):
            model, (path, version_number) = load_model(spark, latest[0]).model, latest
        return model, version_number

    return get_current_model


def serve(
    request_log: DataFrame,
    model_dir: str,
    output: str,
    every: str | None = None,
    follow_model: bool = False,
    remember: str | None = None,
) -> tuple[StreamingQuery, ScoringOutputTables]:
    """Score single and batch requests as they arrive, deduplicating redeliveries.

    The model is loaded before the stream starts. With ``follow_model``, each micro-batch is scored
    with the latest published version, which is loaded once and recorded with the decisions. ``remember``,
    such as ``"7 days"``, limits the deduplication window; a request redelivered later may be scored again.
    """
    spark = request_log.sparkSession
    get_current_model = _create_model_provider(spark, model_dir, follow_model)
    sink = ScoringOutputTables(spark, output)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        model, version = get_current_model()
        sink.append(
            requests.score_requests(batch_df, model) if follow_model else batch_df,
            model,
            version,
            tag,
        )

    requests_df = requests.filter_by_endpoint(request_log)
    if not follow_model:
        # A fixed model can be part of the streaming plan, so deduplication runs after the payloads are dropped.
        requests_df = requests.score_requests(requests_df, get_current_model()[0])
    deduplicated_df = requests.deduplicate_request_stream(requests_df, remember)
    return (
        start(deduplicated_df, sink.folder, write_batch, every=every, large_state=True),
        sink,
    )


def retrain_on_new_data(
    transactions: DataFrame,
    layout: Layout,
    model_dir: str,
    output: str,
    every: str | None = None,
    trainer: Trainer = ForestTrainer(),
    spans: Sequence[int] = MERGE_SPANS,
) -> StreamingQuery:
    """Append new labelled transactions to ``output``, then retrain on the full history and publish the model.

    Rows that arrive during training are included in the next fit; ``every``, such as ``"6 hours"``, sets the
    interval between fits. A published model's scaling is reused because callers standardize their requests with it.
    The history is compacted into fewer directories at the micro-batch intervals given by ``spans``.
    """
    spark = transactions.sparkSession
    history = CompactedVersions(spark, output, spans)
    usable_df = filter_usable_rows(transactions, layout).select(
        *map(quoted, (layout.key, *layout.features, layout.label))
    )
    fs = history.folder.files
    read_versions = partial(history.folder.read, "transactions", usable_df.schema)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with history.new_version(tag) as (version, to_compact):
            earlier_versions = history.live()[len(to_compact) :]
            written_df = write_parquet(
                union_compacted_versions(batch_df, to_compact, read_versions),
                f"{version.path}/transactions",
            )
            balance = ClassBalance.of(
                written_df.select(layout.label_column().alias("label"))
            )
            if earlier_versions:
                balance += ClassBalance(
                    **fs.read_json(f"{earlier_versions[0].path}/classes_so_far.json")
                )
            fs.write_json(f"{version.path}/classes_so_far.json", asdict(balance))

            trained_row_count = load_notes(spark, model_dir).get("streamed_rows", 0)
            if balance.has_both and balance.rows > trained_row_count:
                retrain_and_publish(
                    read_versions([version, *earlier_versions]), balance
                )

    def retrain_and_publish(train_df: DataFrame, balance: ClassBalance) -> None:
        published_scaling = (
            load_model(spark, model_dir).scaling
            if VersionedFolder(spark, model_dir).newest()
            else None
        )
        scaling = published_scaling or Scaling.fit(train_df, layout.features)
        fit_result = trainer.fit(
            TrainingSet(
                examples(train_df, layout, scaling.vector()), layout.width, balance
            )
        )
        notes = {
            "streamed_rows": balance.rows,
            "train_rows": balance.rows,
            "train_frauds": balance.frauds,
        }
        version = publish_model(
            spark, SavedModel(fit_result.model, scaling, notes), model_dir
        )
        log.info(
            "Published version %d, fitted on %d transactions",
            version.number,
            balance.rows,
        )

    return start(usable_df, history.folder, process_batch, every=every)
