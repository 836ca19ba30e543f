"""Model monitoring jobs: prediction explanations, feature drift reports and outlier screening."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fraudsieve.layout import FEATURES, Layout
from fraudsieve.models.forest import Forest
from fraudsieve.operators.drift import BINS, REFIT_PSI_THRESHOLD, Baseline
from fraudsieve.operators.explanations import explain_records, with_reasons
from fraudsieve.operators.preparation import filter_usable_rows
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.screening import INLIER_FRACTION, Profile
from fraudsieve.runtime import write_parquet
from fraudsieve.sources.model_store import load_model
from fraudsieve.sources.versions import VersionedFolder

DAY_COLUMN = "received_day"


def explain_flagged(
    records_df: DataFrame, model_dir: str, output_dir: str, num_reasons: int = 3
) -> DataFrame:
    """Write and return ``explanations``, with the top reasons, for records flagged by the saved forest.

    The forest is loaded once, before anything is written. A rerun replaces the output.
    """
    saved = load_model(records_df.sparkSession, model_dir)
    if not isinstance(saved.model, Forest):
        raise ValueError(
            f"Only a forest is explained by its paths, but {model_dir} holds a {saved.model.kind} model"
        )
    feature_names = saved.scaling.features if saved.scaling else FEATURES
    explanations_df = with_reasons(
        explain_records(records_df, saved.model, "record_id"),
        feature_names,
        num_reasons,
    )
    with VersionedFolder(records_df.sparkSession, output_dir).new_version() as version:
        return write_parquet(explanations_df, f"{version.path}/explanations")


def store_baseline(
    df: DataFrame, layout: Layout, output_dir: str, num_bins: int = BINS
) -> Baseline:
    """Compute exact quantiles of the standardized usable rows and save them as a reusable drift baseline."""
    usable_df = filter_usable_rows(df, layout)
    folder = VersionedFolder(df.sparkSession, output_dir)
    baseline = Baseline.fit(
        usable_df, Scaling.fit(usable_df, layout.features), num_bins
    )
    with folder.new_version() as version:
        folder.files.write_json(f"{version.path}/baseline.json", asdict(baseline))
    return baseline


def load_baseline(spark: SparkSession, baseline_dir: str) -> Baseline:
    folder = VersionedFolder(spark, baseline_dir)
    return Baseline(**folder.files.read_json(f"{folder.latest().path}/baseline.json"))


def with_day(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn(DAY_COLUMN, col("received_at").cast("date"))


def report_drift(
    records_df: DataFrame,
    baseline_dir: str,
    output_dir: str,
    psi_threshold: float = REFIT_PSI_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Write the population stability index (PSI) per day and feature to ``drift``.

    Returns the PSI values and a daily summary of the features above the threshold.
    """
    baseline = load_baseline(records_df.sparkSession, baseline_dir)
    with VersionedFolder(records_df.sparkSession, output_dir).new_version() as version:
        drift_df = write_parquet(
            baseline.stability(with_day(records_df), DAY_COLUMN),
            f"{version.path}/drift",
        )
    return drift_df, baseline.summarize(drift_df, DAY_COLUMN, psi_threshold)


def store_profile(
    df: DataFrame,
    layout: Layout,
    output_dir: str,
    inlier_fraction: float = INLIER_FRACTION,
) -> Profile:
    """Save the covariance of the standardized usable rows, with the feature order and outlier distance threshold."""
    usable_df = filter_usable_rows(df, layout)
    folder = VersionedFolder(df.sparkSession, output_dir)
    profile = Profile.fit(
        usable_df, Scaling.fit(usable_df, layout.features), inlier_fraction
    )
    with folder.new_version() as version:
        folder.files.write_json(f"{version.path}/profile.json", asdict(profile))
    return profile


def load_profile(spark: SparkSession, profile_dir: str) -> Profile:
    folder = VersionedFolder(spark, profile_dir)
    return Profile(**folder.files.read_json(f"{folder.latest().path}/profile.json"))


def screen_records(
    records_df: DataFrame, profile_dir: str, output_dir: str
) -> DataFrame:
    """Route records to ``records/to=scoring`` or, with a reason, ``records/to=quarantine``. Return both partitions."""
    spark = records_df.sparkSession
    destination = when(col("status") == "ok", "scoring").otherwise("quarantine")
    screened_df = (
        load_profile(spark, profile_dir)
        .screen(records_df)
        .withColumn("to", destination)
    )
    with VersionedFolder(spark, output_dir).new_version() as version:
        screened_df.write.partitionBy("to").parquet(f"{version.path}/records")
    return spark.read.schema(screened_df.schema).parquet(f"{version.path}/records")
