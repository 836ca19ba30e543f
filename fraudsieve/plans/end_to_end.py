"""The end-to-end pipeline: prepare the data, fit and publish a model, then score the rows it was not trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fraudsieve.functions.decisions import decision_columns
from fraudsieve.layout import Layout
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.training import Trainer
from fraudsieve.operators.records import with_scores
from fraudsieve.operators.survey import NOT_LABELLED
from fraudsieve.plans.prepare import prepare_table
from fraudsieve.plans.train import fit_and_publish
from fraudsieve.sources.model_store import SavedModel, load_model
from fraudsieve.sources.prepared import PreparedFiles
from fraudsieve.sources.versions import VersionedFolder


def run_all_stages(
    df: DataFrame,
    layout: Layout,
    output: str,
    run_id: str,
    trainer: Trainer = ForestTrainer(),
) -> DataFrame:
    """Write ``prepared``, ``model`` and ``decisions`` under ``output``, and return the decisions.

    Stages already completed under this ``run_id`` are skipped, so an interrupted run resumes where
    it left off. A new ``run_id`` replaces all three outputs. Rows that cannot be scored remain in the
    preparation stage's quarantine table.
    """
    spark = df.sparkSession
    prepared_folder, model_folder, decisions_folder = (
        VersionedFolder(spark, f"{output}/{stage}")
        for stage in ("prepared", "model", "decisions")
    )

    prepared_version = prepared_folder.tagged(run_id)
    files = (
        PreparedFiles(spark, prepared_version.path)
        if prepared_version
        else prepare_table(df, layout, prepared_folder.root, tag=run_id)
    )
    model_version = model_folder.tagged(run_id) or fit_and_publish(
        files, model_folder.root, trainer, tag=run_id
    )

    decisions_version = decisions_folder.tagged(run_id)
    if not decisions_version:
        decisions_df = _score_unseen(
            files, layout, load_model(spark, model_version.path)
        )
        with decisions_folder.new_version(run_id) as decisions_version:
            decisions_df.write.parquet(f"{decisions_version.path}/decisions")
    return spark.read.parquet(f"{decisions_version.path}/decisions")


def _score_unseen(
    files: PreparedFiles, layout: Layout, saved_model: SavedModel
) -> DataFrame:
    """Return decisions for the holdout set and for rows quarantined only for a missing or invalid label."""
    unlabelled_df = files.quarantine().filter(col("reason") == NOT_LABELLED)
    scaled_df = unlabelled_df.select(
        layout.key_column().alias("row_id"),
        saved_model.scaling.vector().alias("features"),
    )
    scored_df = with_scores(
        files.splits().test.unionByName(scaled_df, allowMissingColumns=True),
        saved_model.model,
    )
    decision_cols = decision_columns(col("score"), col("flagged"))
    return scored_df.select(col("row_id").alias(layout.key), "label", *decision_cols)
