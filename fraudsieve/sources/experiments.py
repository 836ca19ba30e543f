"""Experiment tracking for training and evaluation: a runs table, a metrics table and per-run artifacts.

The store is append-only. A run is logged as ``RUNNING``, with its parameters, before its work starts.
A second row marks it ``FINISHED``, along with all its metrics, or ``FAILED`` or ``KILLED`` without metrics.
Readers see the latest row for each run, so a crashed job leaves its active runs as ``RUNNING``.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, map_entries

from fraudsieve.operators.ordering import latest_per_key
from fraudsieve.runtime import run_concurrently, create_arrow_table
from fraudsieve.sources.tables import SCHEMAS
from fraudsieve.sources.versions import VersionedFolder

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"
MAX_ERROR_CHARS = 4000

RUN_SCHEMA = (
    SCHEMAS["training_runs"].replace("run_id bigint", "run_id string")
    + ", error_text string, details map<string, string>"
)
METRIC_SCHEMA = SCHEMAS["run_metric_log"].replace("run_id bigint", "run_id string")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _to_string_pairs(values: Mapping[str, Any]) -> list[tuple[str, str]]:
    return [(name, str(value)) for name, value in values.items()]


@dataclass
class Run:
    """An active run. Artifacts are written to ``folder``; logged metrics are persisted only if the run succeeds."""

    run_id: str
    folder: str
    experiment: str
    name: str
    params: Mapping[str, Any]
    details: dict[str, Any]
    started_at: datetime = field(default_factory=_utc_now)
    metrics: list[tuple] = field(default_factory=list)

    def log(self, metric_name: str, value: float | None, step_no: int = 0) -> None:
        self.metrics.append((self.run_id, metric_name, step_no, value, _utc_now()))

    def row(self, status: str, error: BaseException | None = None) -> tuple:
        ended_at = None if status == RUNNING else _utc_now()
        error_text = (
            None
            if error is None
            else f"{type(error).__name__}: {error}"[:MAX_ERROR_CHARS]
        )
        state = (
            status,
            self.started_at,
            ended_at,
            _to_string_pairs(self.params),
            error_text,
            _to_string_pairs(self.details),
        )
        return self.run_id, self.experiment, self.name, *state


class ExperimentRecord:
    """Tracks runs under a root path. Threads can share an instance to log concurrent runs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = VersionedFolder(spark, root)
        self._writing = threading.Lock()

    @contextmanager
    def start_run(
        self,
        experiment: str,
        run_name: str,
        params: Mapping[str, Any],
        details: Mapping[str, Any] | None = None,
    ) -> Iterator[Run]:
        """Track a run for the duration of the block. ``details`` is run metadata, which the block may extend.

        An error marks the run ``FAILED`` and an interrupt ``KILLED``. In both cases its artifacts are deleted
        and the exception is re-raised.
        """
        with self._writing, self._folder.new_version(experiment) as version:
            run_id = f"{posixpath.basename(version.path)}/{run_name}"
            run = Run(
                run_id,
                self.run_folder(run_id),
                experiment,
                run_name,
                params,
                dict(details or {}),
            )
            self._write(version.path, run.row(RUNNING), [])
        try:
            yield run
        except BaseException as error:
            self._folder.files.remove_folder(f"{version.path}/files")
            self._end(run, FAILED if isinstance(error, Exception) else KILLED, error)
            raise
        self._end(run, FINISHED)

    def _end(self, run: Run, status: str, error: BaseException | None = None) -> None:
        with self._writing, self._folder.new_version(run.experiment) as version:
            self._write(
                version.path,
                run.row(status, error),
                run.metrics if status == FINISHED else [],
            )

    def _write(self, path: str, run_row: tuple, metric_rows: Sequence[tuple]) -> None:
        """Write these few rows from the driver, so that a failure is recorded even if no executors remain."""
        for table_name, rows, schema in (
            ("runs", [run_row], RUN_SCHEMA),
            ("metrics", metric_rows, METRIC_SCHEMA),
        ):
            buffer = pa.BufferOutputStream()
            pq.write_table(create_arrow_table(rows, schema), buffer)
            self._folder.files.write_bytes(
                f"{path}/{table_name}/part-00000.parquet",
                buffer.getvalue().to_pybytes(),
            )

    def add_finished(
        self, experiment: str, runs_df: DataFrame, metrics_df: DataFrame
    ) -> None:
        """Atomically append a batch of finished runs and their metrics. Run names must be distinct.

        ``runs_df`` has ``run_name`` and a map of ``params``. ``metrics_df`` has ``run_name``, ``metric_name``,
        ``step_no`` and ``metric_value``.
        """
        now = _timestamp_literal(_utc_now())
        params = map_entries("params").cast(
            "array<struct<param_name: string, param_value: string>>"
        )
        with self._writing, self._folder.new_version(experiment) as version:
            run_id = concat(
                lit(f"{posixpath.basename(version.path)}/"), col("run_name")
            ).alias("run_id")
            run_log_df = runs_df.select(
                run_id,
                lit(experiment).alias("experiment"),
                "run_name",
                lit(FINISHED).alias("run_status"),
                now.alias("started_at"),
                now.alias("ended_at"),
                params.alias("params"),
            )
            metric_log_df = metrics_df.select(
                run_id, "metric_name", "step_no", "metric_value", now.alias("logged_at")
            )
            tables = {"runs": run_log_df, "metrics": metric_log_df}
            writes = [
                partial(df.write.parquet, f"{version.path}/{table_name}")
                for table_name, df in tables.items()
            ]
            run_concurrently(runs_df.sparkSession, writes)

    def add_report(self, run_id: str, text: str) -> None:
        """Save a multi-run report in ``reports``, named after the first run's version number."""
        self._folder.files.write_bytes(
            f"{self._folder.root}/reports/{run_id.partition('/')[0]}.txt", text.encode()
        )

    def runs(self) -> DataFrame:
        """Return the latest record for each run."""
        return latest_per_key(
            self._folder.read_all("runs", RUN_SCHEMA), ["run_id"], ["ended_at"]
        )

    def metrics(self) -> DataFrame:
        return self._folder.read_all("metrics", METRIC_SCHEMA)

    def run_folder(self, run_id: str) -> str:
        """The folder with a finished run's ``model``, ``predictions`` and, for a network, ``input_example.json``."""
        version_dir, _, run_name = run_id.partition("/")
        return f"{self._folder.root}/{version_dir}/files/{quote(run_name, safe='')}"
