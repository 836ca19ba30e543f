"""Queries for loading, profiling, standardizing and splitting transactions.

A row is valid if all its features are finite and its class is 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from fraudsieve.layout import FEATURES, LOADED_LINES, TRANSACTIONS, scaled_names
from fraudsieve.operators import csv_lines, estimates, profiling
from fraudsieve.operators.preparation import (
    examples,
    first_example,
    split_usable,
    summarize_splits,
    filter_usable_rows,
)
from fraudsieve.operators.scaling import explode_features, standardize_elements
from fraudsieve.operators.splitting import stable_split
from fraudsieve.operators.weights import ClassBalance, count_classes, weight_by_class
from fraudsieve.plans import maintain
from fraudsieve.plans.prepare import prepare_at_fixed_paths, prepare_csv, prepare_table
from fraudsieve.queries.inputs import prepared, transactions
from fraudsieve.runtime import (
    checkpoint_to_scratch,
    create_scratch_dir,
    repartition_if_small,
)
from fraudsieve.sources.fixed_splits import SPLITS
from fraudsieve.sources.line_store import LineStore
from fraudsieve.sources.plain_splits import read_header, read_numeric_csv
from fraudsieve.sources.tables import read_table, table_path

FIRST_RUN_CUTOFF = "2025-03-24"


def _load_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(transactions(spark, data_dir), TRANSACTIONS).withColumn(
        "label", col("fraud_class")
    )


def _unscaled_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ClassBalance]:
    split = split_usable(transactions(spark, data_dir), TRANSACTIONS)
    return (
        _load_valid_transactions(spark, data_dir).filter(split.is_train(col("txn_id"))),
        split.train_balance,
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines into a typed table, quarantine invalid lines, and return each line with its status."""
    store = LineStore(spark, create_scratch_dir(spark, "lines"), LOADED_LINES)
    store.load_new_files(
        repartition_if_small(read_table(spark, data_dir, "transaction_lines"))
    )
    return store.lines().select("line_id", "status", "reason", *FEATURES, "fraud_class")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file to detect files with non-numeric features."""
    return csv_lines.infer_column_types(
        repartition_if_small(read_table(spark, data_dir, "transaction_lines"))
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, fraudulent, normal and other transactions to measure class imbalance."""
    return count_classes(transactions(spark, data_dir), col("fraud_class"))


def fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraudulent transactions with their raw features."""
    return (
        transactions(spark, data_dir)
        .filter(col("fraud_class") == 1)
        .select("txn_id", "merchant_id", *FEATURES)
    )


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's finite range and its counts of null, NaN and infinite values, which would break scaling."""
    return profiling.feature_quality(transactions(spark, data_dir), TRANSACTIONS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 31 approximate equal-frequency quantiles per feature as candidate tree split thresholds."""
    return estimates.feature_quantiles(
        repartition_if_small(transactions(spark, data_dir)), TRANSACTIONS.vector()
    )


def gini_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's exact best split by class-weighted Gini gain on the unscaled training rows."""
    train_df, _ = _unscaled_train(spark, data_dir)
    return profiling.best_gini_splits(
        examples(repartition_if_small(train_df), TRANSACTIONS, TRANSACTIONS.vector())
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered feature vector and label for each valid transaction."""
    return _load_valid_transactions(spark, data_dir).select(
        "txn_id", TRANSACTIONS.vector().alias("features"), "label"
    )


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each feature's mean and sample standard deviation."""
    output_dir = create_scratch_dir(spark, "scaling")
    maintain.store_scaling(transactions(spark, data_dir), TRANSACTIONS, output_dir)
    return maintain.load_scaling(spark, output_dir).to_frame(spark)


def scaler_stats_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative scaler statistics for each arrival date by merging stored daily moments."""
    arrival_date = col("arrived_at").cast("date")
    return maintain.merge_daily_moments(
        transactions(spark, data_dir),
        TRANSACTIONS,
        arrival_date,
        create_scratch_dir(spark, "daily-moments"),
    )


def standardize_any_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize array-valued features, inferring the vector length from the data."""
    return standardize_elements(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )


def train_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic training sample of exactly 80% of the valid transactions."""
    train_df, _ = _unscaled_train(spark, data_dir)
    return train_df.select("txn_id", "label")


def holdout_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training sample's IDs and return the remaining valid transactions as the holdout set."""
    transactions_df = transactions(spark, data_dir)
    sample_dir = create_scratch_dir(spark, "sample")
    maintain.store_sample(transactions_df, TRANSACTIONS, sample_dir)
    holdout_df = maintain.get_holdout(transactions_df, TRANSACTIONS, sample_dir)
    return holdout_df.select(
        "txn_id", col("fraud_class").alias("label"), "elapsed_s", "amount"
    )


def approx_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions roughly 80/20, keeping existing assignments stable as new data arrives."""
    return _load_valid_transactions(spark, data_dir).select(
        "txn_id", "label", stable_split().side(col("txn_id")).alias("split")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights per training row: balanced for the linear model and forest, positive-only for the network."""
    train_df, balance = _unscaled_train(spark, data_dir)
    return train_df.select(
        "txn_id",
        "label",
        weight_by_class(balance.balanced()).alias("balanced_weight"),
        weight_by_class(balance.positive_only()).alias("network_weight"),
    )


def input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first holdout row's standardized features, which are saved with a model as its input example."""
    example_df = first_example(prepared(spark, data_dir).splits().test)
    return explode_features(
        example_df, col("features"), col("row_id").alias("txn_id")
    ).select(
        "txn_id",
        "feature_pos",
        element_at(lit(scaled_names(FEATURES)), col("feature_pos")).alias("feature"),
        col("value").alias("scaled_value"),
    )


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the transaction table and return the written train and test splits."""
    return prepare_table(
        transactions(spark, data_dir),
        TRANSACTIONS,
        create_scratch_dir(spark, "prepared"),
    ).table()


def prepare_train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the transaction table, fitting the scaler on the training split only to avoid data leakage."""
    output_dir = create_scratch_dir(spark, "prepared")
    return prepare_table(
        transactions(spark, data_dir), TRANSACTIONS, output_dir, scale_on_train=True
    ).table()


def split_files_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared splits as CSV, read them back as training does, and summarize each split."""
    preparation = prepare_table(
        transactions(spark, data_dir),
        TRANSACTIONS,
        create_scratch_dir(spark, "prepared"),
        "csv",
    )
    return summarize_splits(
        {split: preparation.vectors(split) for split in SPLITS}, TRANSACTIONS.width
    )


def prepare_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw CSV lines to standardized train and test CSV files, and return those rows with their IDs."""
    source_path = table_path(data_dir, "transaction_lines")
    _, preparation = prepare_csv(
        spark,
        source_path,
        create_scratch_dir(spark, "prepared"),
        source_is_line_table=True,
    )
    return preparation.table()


def splits_at_fixed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare pre-cutoff and then all transactions at the same paths, profiling the CSV columns after each run."""
    transactions_df = transactions(spark, data_dir)
    output_dir = create_scratch_dir(spark, "fixed-splits")

    def profile_split(path: str, run_no: int, split: str) -> DataFrame:
        header = read_header(spark, path)
        stats_df = profiling.describe_columns(
            read_numeric_csv(spark, path, header), header
        )
        return stats_df.select(
            lit(run_no).alias("run_no"), lit(split).alias("split"), "*"
        )

    def prepare_and_profile(run_no: int, df: DataFrame) -> DataFrame:
        fixed_splits = prepare_at_fixed_paths(df, TRANSACTIONS, output_dir)
        train_stats_df, test_stats_df = (
            profile_split(fixed_splits.path(split), run_no, split) for split in SPLITS
        )
        return checkpoint_to_scratch(
            train_stats_df.union(test_stats_df), "split-columns"
        )

    before_cutoff_df = transactions_df.filter(
        col("arrived_at") < lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz")
    )
    return prepare_and_profile(1, before_cutoff_df).union(
        prepare_and_profile(2, transactions_df)
    )
