"""Check that generated code for full-table passes fits the JVM's JIT method size limit with default session settings."""

import pytest
from pyspark.sql import DataFrameWriter

from fraudsieve.layout import TRANSACTIONS
from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.operators.preparation import Preparation
from fraudsieve.plans import train
from fraudsieve.plans.backtest import expanding_windows
from fraudsieve.queries import training
from fraudsieve.sources.model_store import load_dense
from fraudsieve.sources.tables import read_table, table_path
from tests.plans import get_max_codegen_method_size

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def table(spark, data_dir):
    return read_table(spark, data_dir, "card_transactions")


def test_first_preparation_pass_fits_jit_limit(table, tmp_path, monkeypatch):
    method_sizes = []
    original_parquet = DataFrameWriter.parquet

    def record_size_and_write(writer, path):
        method_sizes.append(get_max_codegen_method_size(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_size_and_write)
    Preparation.fit(table, TRANSACTIONS, quarantine=f"{tmp_path}/quarantine")
    assert 0 < max(method_sizes) <= MAX_JIT_METHOD_BYTES


def test_scoring_backtest_period_from_raw_rows_fits_jit_limit(spark, data_dir, table):
    *_, (_, splits, _) = expanding_windows(table, TRANSACTIONS, "arrived_at")
    model = load_dense(spark, table_path(data_dir, "dense_units"), "logistic")
    assert (
        0
        < get_max_codegen_method_size(
            train.score_with_models(splits.test, {"logistic": model})
        )
        <= MAX_JIT_METHOD_BYTES
    )


def test_scoring_with_fitted_and_reloaded_models_fits_jit_limit(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        train,
        "ALL_TRAINERS",
        (LogisticTrainer(), ForestTrainer(2, 2), NetworkTrainer(epochs=1)),
    )
    assert (
        0
        < get_max_codegen_method_size(training.models_save_reload(spark, data_dir))
        <= MAX_JIT_METHOD_BYTES
    )
