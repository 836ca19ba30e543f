"""Input datasets shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.layout import TRANSACTIONS
from fraudsieve.operators.preparation import Preparation, Splits
from fraudsieve.plans.prepare import prepare_table
from fraudsieve.runtime import create_scratch_dir
from fraudsieve.sources.tables import read_table


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def prepared(spark: SparkSession, data_dir: str) -> Preparation:
    """Standardize the usable transactions with statistics from all of them, and split them exactly 80/20."""
    return Preparation.fit(transactions(spark, data_dir), TRANSACTIONS)


def materialize_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Write the same splits as ``prepared`` to a scratch directory once, for reuse by multi-pass workloads."""
    return prepare_table(
        transactions(spark, data_dir),
        TRANSACTIONS,
        create_scratch_dir(spark, "prepared"),
    ).splits()
