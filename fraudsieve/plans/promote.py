"""Champion/challenger retraining: promote a new model only if it improves ROC-AUC on the holdout set."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from fraudsieve.layout import Layout
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.training import Trainer
from fraudsieve.operators.preparation import Preparation
from fraudsieve.plans.train import (
    compare_models,
    fit_models,
    to_saved_model,
    record_fit,
    start_model_run,
)
from fraudsieve.runtime import repartition_if_small, write_parquet
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.model_store import (
    ModelNotFoundError,
    SavedModel,
    load_model,
    publish_model,
)
from fraudsieve.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "promotion"


class ServedModelChangedError(RuntimeError):
    """Raised when another model is published while the candidate is being compared with the served model."""


@dataclass(frozen=True)
class Decision:
    """A promotion decision and both models' ROC-AUC on the same holdout set (None if a class is missing)."""

    served_roc_auc: float | None
    new_roc_auc: float | None
    min_gain: float
    promoted: bool
    reason: str

    @classmethod
    def of(
        cls,
        served_roc_auc: float | None,
        new_roc_auc: float | None,
        min_gain: float = 0.0,
    ) -> Decision:
        if served_roc_auc is None or new_roc_auc is None:
            return cls(
                served_roc_auc,
                new_roc_auc,
                min_gain,
                False,
                "the holdout lacks a class",
            )
        gain = new_roc_auc - served_roc_auc
        return cls(
            served_roc_auc,
            new_roc_auc,
            min_gain,
            gain > min_gain,
            f"ROC-AUC would change by {gain:+.6f}",
        )


@dataclass(frozen=True)
class Promotion:
    """The result of a promotion attempt, with the candidate model and the models served before and after it."""

    run_id: str
    decision: Decision
    before: SavedModel
    new: SavedModel
    after: SavedModel
    preparation: Preparation


def holdout_probabilities(
    preparation: Preparation, models: Mapping[str, SavedModel]
) -> DataFrame:
    """Score the holdout set in one pass, returning ``row_id``, ``label`` and a probability column per model name.

    Each model applies its own scaling to the raw rows, as it would at serving time. Models saved without
    scaling fall back to ``preparation.scaling``.
    """
    layout = preparation.layout
    vector_cols = [
        (saved.scaling or preparation.scaling).vector().alias(name)
        for name, saved in models.items()
    ]
    base_cols = layout.key_column().alias("row_id"), layout.label_column().cast(
        "int"
    ).alias("label")
    holdout_df = repartition_if_small(preparation.raw(train=False)).select(
        *base_cols, *vector_cols
    )
    return holdout_df.select(
        "row_id",
        "label",
        *(saved.model.probability(name).alias(name) for name, saved in models.items()),
    )


def _require_same_features(served_model: SavedModel, layout: Layout) -> None:
    if served_model.scaling and (
        missing := set(served_model.scaling.features) - set(layout.features)
    ):
        raise ValueError(
            f"The served model needs features that the table lacks: {sorted(missing)}"
        )
    if not served_model.scaling and served_model.model.width != layout.width:
        raise ValueError(
            f"The served model takes {served_model.model.width} features, but the table has {layout.width}"
        )


def retrain_and_promote(
    df: DataFrame,
    layout: Layout,
    model_dir: str,
    tracking_dir: str,
    trainer: Trainer = ForestTrainer(),
    min_gain: float = 0.0,
    experiment: str = DEFAULT_EXPERIMENT,
) -> Promotion:
    """Fit a candidate on 80% of the rows and publish it if it beats the served model's ROC-AUC on the rest.

    The improvement must exceed ``min_gain``; a tie or a single-class holdout leaves the served model unchanged.
    In either case, the run logs the candidate, both ROC-AUC values and the decision. Publishing is atomic, so an
    interruption leaves a complete model in service. A promoted model stores the decision in its notes.
    """
    spark = df.sparkSession
    model_folder = VersionedFolder(spark, model_dir)
    served_version = model_folder.newest()
    if served_version is None:
        raise ModelNotFoundError(
            f"No model has been published at {model_dir}; there is nothing to compare with"
        )
    served_model = load_model(spark, served_version.path)
    _require_same_features(served_model, layout)

    preparation = Preparation.fit(df, layout)
    splits = preparation.splits()
    tracker = ExperimentRecord(spark, tracking_dir)
    with start_model_run(
        tracker, experiment, splits, trainer, {"served_version": served_version.number}
    ) as run:
        (fit_result,) = fit_models(splits, [trainer])
        models = {
            "served": served_model,
            "new": to_saved_model(fit_result, trainer, splits),
        }
        scores_df = write_parquet(
            holdout_probabilities(preparation, models), f"{run.folder}/predictions"
        )
        prediction_structs = (
            struct(
                lit(name).alias("model"),
                score.alias("score"),
                saved.model.flags(score).alias("flagged"),
            )
            for name, saved in models.items()
            for score in [col(name)]
        )
        served_metrics, new_metrics = compare_models(
            scores_df.select("label", inline(array(*prediction_structs))), list(models)
        )
        decision = Decision.of(served_metrics.roc_auc, new_metrics.roc_auc, min_gain)
        record_fit(run, splits, trainer, fit_result, new_metrics)
        run.log("served_roc_auc", served_metrics.roc_auc)
        run.details |= asdict(decision)

        if decision.promoted:
            if model_folder.newest() != served_version:
                raise ServedModelChangedError(
                    f"{model_dir} no longer serves version {served_version.number}; run again"
                )
            notes = models["new"].notes | {
                "run_id": run.run_id,
                "decision": asdict(decision),
            }
            published_version = publish_model(
                spark, replace(models["new"], notes=notes), model_dir
            )
            run.details["published_version"] = published_version.number
    log.info(
        "%s %s: %s",
        "Promoted" if decision.promoted else "Did not promote",
        run.run_id,
        decision.reason,
    )
    return Promotion(
        run.run_id,
        decision,
        served_model,
        models["new"],
        load_model(spark, model_dir),
        preparation,
    )
