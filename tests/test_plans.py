"""Test that physical query plans retain the properties they need to scale to large tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, udf

from fraudsieve.layout import TRANSACTIONS
from fraudsieve.operators import requests
from fraudsieve.operators.csv_lines import infer_column_types
from fraudsieve.plans.prepare import prepare_table
from fraudsieve.queries import evaluation, preparation, scoring
from fraudsieve.sources.model_store import load_forest
from fraudsieve.sources.tables import read_table, table_path
from tests.plans import assert_plan_scales, steps


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.crossJoin(df),
        lambda df: df.select(udf(lambda key: str(key), useArrow=False)("id")),
        lambda df: df.select(row_number().over(Window.orderBy("id"))),
        lambda df: df.select(F.sum("id").over(Window.partitionBy())),
    ],
    ids=["all pairs", "python per row", "ordered window", "unordered window"],
)
def test_detects_unscalable_plan(spark, spoil):
    with pytest.raises(AssertionError):
        assert_plan_scales(spoil(spark.range(3)))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    (counts_scan,) = steps(preparation.class_counts(spark, odd_dir), "Scan")
    (fraud_scan,) = steps(preparation.fraud_rows(spark, odd_dir), "Scan")
    (confusion_scan,) = steps(evaluation.confusion_metrics(spark, odd_dir), "Scan")
    assert "ReadSchema: struct<fraud_class:int>" in counts_scan
    assert "EqualTo(fraud_class,1)" in fraud_scan
    assert "In(true_class, [0,1])" in confusion_scan and "txn_id" not in confusion_scan


@pytest.mark.parametrize(
    "query",
    [
        preparation.train_sample,
        preparation.class_weights,
        scoring.score_records_forest,
        scoring.score_records_network,
    ],
    ids=lambda query: query.__name__,
)
def test_splitting_and_scoring_do_not_shuffle(spark, odd_dir, query):
    assert not steps(query(spark, odd_dir), "Exchange")


def test_requests_are_scored_once_without_shuffle(spark, odd_dir):
    forest = load_forest(spark, table_path(odd_dir, "forest_nodes"))
    scored_df = requests.score_requests(
        read_table(spark, odd_dir, "scoring_requests"), forest
    )
    responses_df = requests.build_responses(scored_df, forest.width)
    assert len(steps(responses_df, "ArrowEvalPython")) == 1 and not steps(
        responses_df, "Exchange"
    )


def test_logistic_scoring_uses_no_python_udf(spark, odd_dir):
    assert not steps(scoring.score_records_logistic(spark, odd_dir), "ArrowEvalPython")


def test_reading_one_split_uses_partition_pruning(spark, odd_dir, tmp_path):
    prepared = prepare_table(
        read_table(spark, odd_dir, "card_transactions"), TRANSACTIONS, str(tmp_path)
    )
    (scan,) = steps(prepared.splits().train, "Scan")
    assert "PartitionFilters: [isnotnull(split), (split = train)]" in scan


@pytest.mark.parametrize(
    "query",
    [evaluation.roc_auc, evaluation.roc_curve, scoring.batch_ordinals],
    ids=lambda query: query.__name__,
)
def test_windows_run_per_range_or_over_range_totals(spark, odd_dir, query):
    windows = [
        step.split("Arguments:")[1] for step in steps(query(spark, odd_dir), "Window")
    ]
    assert windows and all("range_no" in window for window in windows)


@pytest.mark.parametrize(
    "query",
    [scoring.top_risk_per_merchant, evaluation.epoch_loss],
    ids=lambda query: query.__name__,
)
def test_partial_window_group_limit_prunes_hot_keys_before_shuffle(
    spark, odd_dir, query
):
    assert any(
        "Partial" in step for step in steps(query(spark, odd_dir), "WindowGroupLimit")
    )


def test_header_join_is_salted_to_avoid_skew_on_large_files(spark, odd_dir):
    types_df = infer_column_types(
        read_table(spark, odd_dir, "transaction_lines"), max_broadcast_headers=0
    )
    (join,) = steps(types_df, r"\w+Join")
    assert "Left keys [2]: [file_name, salt]" in join
