"""Fit, store and apply per-model probability calibrations, without modifying the models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from fraudsieve.models.calibration import Calibration
from fraudsieve.models.scorer import Scorer
from fraudsieve.runtime import run_concurrently, checkpoint_to_scratch, scratch_scope
from fraudsieve.sources.versions import VersionedFolder


def _with_scores(
    examples_df: DataFrame, models: Mapping[str, Scorer]
) -> tuple[DataFrame, dict[str, str]]:
    """Score with all models in one pass. Return the probabilities and a mapping of model name to score column."""
    score_cols = {name: f"score_{index}" for index, name in enumerate(models)}
    scores = (
        models[name].probability("features").alias(column)
        for name, column in score_cols.items()
    )
    return examples_df.select("row_id", "label", *scores), score_cols


def store_calibrations(
    examples_df: DataFrame, models: Mapping[str, Scorer], output: str
) -> None:
    """Fit and store a calibration for each named model. A rerun replaces all calibrations atomically."""
    scored_df, score_cols = _with_scores(examples_df, models)
    with scratch_scope(examples_df.sparkSession):
        scored_df = checkpoint_to_scratch(scored_df.drop("row_id"), "uncalibrated")
        fit_tasks = [
            partial(Calibration.fit, scored_df.selectExpr(f"{name} AS score", "label"))
            for name in score_cols.values()
        ]
        calibrations = map(
            asdict, run_concurrently(examples_df.sparkSession, fit_tasks)
        )
    folder = VersionedFolder(examples_df.sparkSession, output)
    with folder.new_version() as version:
        folder.files.write_json(
            f"{version.path}/calibrations.json",
            dict(zip(models, calibrations, strict=True)),
        )


def load_calibrations(spark: SparkSession, location: str) -> dict[str, Calibration]:
    folder = VersionedFolder(spark, location)
    points_by_model = folder.files.read_json(
        f"{folder.latest().path}/calibrations.json"
    )
    return {name: Calibration(**points) for name, points in points_by_model.items()}


def calibrated_scores(
    examples_df: DataFrame,
    models: Mapping[str, Scorer],
    calibrations: Mapping[str, Calibration],
) -> DataFrame:
    """Return one row per example and ``model``, with its ``raw_probability`` and ``calibrated_probability``."""
    scored_df, score_cols = _with_scores(examples_df, models)
    model_structs = (
        struct(
            lit(name).alias("model"),
            col(column).alias("raw_probability"),
            calibrations[name].of(col(column)).alias("calibrated_probability"),
        )
        for name, column in score_cols.items()
    )
    return scored_df.withColumn("models", array(*model_structs)).select(
        "row_id", "label", inline("models")
    )
