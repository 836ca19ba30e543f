from datetime import date, datetime

import pytest

from fraudsieve.cli import HUGE_METHOD_LIMIT_CONF, main
from fraudsieve.operators.cutoffs import backtest_cutoffs
from fraudsieve.queries import evaluation, evaluation_sql
from fraudsieve.runtime import create_local_df
from fraudsieve.sources.tables import table_path
from fraudsieve.sources.versions import VersionedFolder
from tests.comparing import assert_matches_sql
from tests.plans import steps

SCORES_SCHEMA = (
    "model_name string, scored_at timestamp_ntz, txn_id long, score double, label int"
)
AMOUNTS = [
    (1, 100.0),
    (2, 1.0),
    (3, float("nan")),
    (4, -7.0),
    (5, None),
    (6, float("inf")),
]


def run_backtest(spark, scores, **options):
    """Backtest cutoffs on (day, txn_id, score, label) tuples. Days are in January 2024, which starts on a Monday."""
    rows = [("model", day and datetime(2024, 1, day), *rest) for day, *rest in scores]
    scores_df = create_local_df(spark, rows, SCORES_SCHEMA)
    transactions_df = create_local_df(spark, AMOUNTS, "txn_id long, amount double")
    return sorted(backtest_cutoffs(scores_df, transactions_df, **options).collect())


def test_cutoff_uses_only_prior_periods_and_picks_highest_on_ties(spark):
    scores = [
        (1, 1, 0.3, 1),
        (7, 2, 0.1, 0),
        (8, 1, 0.8, 1),
        (9, 2, 0.4, 0),
        (22, 1, 0.07, 1),
    ]
    full_history_rows = run_backtest(spark, scores)
    assert [(row.period_start.day, row.threshold_pct) for row in full_history_rows] == [
        (1, 50),
        (8, 29),
        (22, 29),
    ]
    assert [row[-4:] for row in full_history_rows] == [
        (100, 100, 100, 5),
        (0, 10, 5, 5),
        (100, 100, 100, 5),
    ]
    limited_history_rows = run_backtest(spark, scores, history=1)
    assert [(row.past_periods, row.threshold_pct) for row in limited_history_rows] == [
        (0, 50),
        (1, 29),
        (1, 79),
    ]


def test_fraud_is_flagged_only_when_amount_exceeds_review_cost(spark):
    scores = [(1, 2, 0.6, 1), (2, 2, 0.6, 1)]
    assert [
        run_backtest(spark, scores, period="day", review_cost=cost)[1].threshold_pct
        for cost in (0.99, 1)
    ] == [59, 99]


def test_unknown_amounts_have_zero_cost_and_duplicate_scores_are_counted(spark):
    scores = [(31, txn_id, 0.5, 1) for txn_id in (1, 1, 3, 4, 5, 6, 99, None)] + [
        (None, 1, 0.5, 1)
    ]
    (row,) = run_backtest(spark, scores, period="month")
    assert (row.period_start, row.tp, row.fn, row.missed_amount) == (
        date(2024, 1, 1),
        0,
        8,
        200,
    )


@pytest.mark.parametrize(
    "options", [{"period": "hour"}, {"review_cost": -1}, {"history": 0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        run_backtest(spark, [], **options)


def test_transactions_scan_is_pruned_to_id_and_amount_columns(spark, odd_dir):
    (scan,) = [
        scan
        for scan in steps(evaluation.threshold_backtest(spark, odd_dir), "Scan")
        if "amount" in scan
    ]
    assert "struct<txn_id:bigint,amount:double>" in scan


def test_backtest_command_writes_cutoffs_per_period(spark, odd_dir, tmp_path):
    table_paths = (
        table_path(odd_dir, name) for name in ("score_log", "card_transactions")
    )
    main(["backtest-cutoffs", *table_paths, str(tmp_path)])
    spark.conf.unset(HUGE_METHOD_LIMIT_CONF[0])
    cutoffs_df = VersionedFolder(spark, str(tmp_path)).read_latest("cutoffs")
    assert_matches_sql(cutoffs_df, evaluation_sql.WEEKLY_CUTOFFS, odd_dir)
