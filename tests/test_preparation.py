import json
import statistics
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, udf, when

from fraudsieve.layout import FEATURES, TRANSACTIONS, Layout, scaled_names
from fraudsieve.operators.preparation import Preparation
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.splitting import exact_split, stable_split, train_size
from fraudsieve.operators.survey import NOT_FINITE, NOT_LABELLED
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.plans import maintain, prepare
from fraudsieve.queries import preparation, preparation_sql
from fraudsieve.runtime import create_local_df
from fraudsieve.sources.prepared import PreparedFiles, open_prepared
from fraudsieve.sources.tables import read_table
from tests import brute_force, samples
from tests.comparing import assert_matches_sql
from tests.plans import steps


def split_ids(df, **options):
    """Compute an exact train/test split on ``id``, labeling every seventh id as fraud."""
    return exact_split(df, col("id"), (col("id") % 7 == 0).cast("int"), **options)


def collect_train_ids(df, split) -> set[int]:
    return {row.id for row in df.where(split.is_train(col("id"))).collect()}


def test_train_size_rounds_to_nearest_integer():
    assert [train_size(count) for count in (0, 1, 2, 3, 7, 10, 500, 284_807)] == [
        0,
        1,
        2,
        2,
        6,
        8,
        400,
        227_846,
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 500])
def test_exact_split_matches_reference_ids_and_class_counts(spark, count):
    df = spark.range(count, numPartitions=3)
    split = split_ids(df)
    expected = brute_force.train_ids(range(count))
    assert collect_train_ids(df, split) == expected
    assert (split.row_count, split.train_balance.rows) == (count, len(expected))
    assert split.train_balance.frauds == sum(key % 7 == 0 for key in expected)


def test_exact_split_refines_coarse_buckets(spark):
    df = spark.range(20_000, numPartitions=8)
    split = split_ids(df, max_cells=17)
    assert collect_train_ids(df, split) == brute_force.train_ids(range(20_000))


@pytest.mark.parametrize("side", [True, False])
def test_exact_split_handles_skewed_hashes(spark, side):
    df = spark.range(5_000).where(stable_split().is_train(col("id")) == side)
    split = split_ids(df)
    assert collect_train_ids(df, split) == brute_force.train_ids(
        row.id for row in df.collect()
    )


@pytest.mark.parametrize("guess", [0, 90, 10**15])
def test_exact_split_is_independent_of_row_count_estimate(spark, guess):
    df = spark.range(1_000)
    assert collect_train_ids(
        df, split_ids(df, about_rows=guess)
    ) == brute_force.train_ids(range(1_000))


def test_exact_split_raises_when_input_changes_between_passes(spark, tmp_path):
    @udf("array<bigint>")
    def generate_growing_ids():
        scan_count = len(list(tmp_path.iterdir())) + 1
        (tmp_path / f"reading {scan_count}").touch()
        return list(range(1_000 * scan_count))

    df = spark.range(1, numPartitions=1).select(
        explode(generate_growing_ids.asNondeterministic()()).alias("id")
    )
    with pytest.raises(RuntimeError, match="changed while being split"):
        split_ids(df, about_rows=1_000, max_cells=17)


def test_stable_split_approximates_train_fraction_per_class(spark, data_dir):
    splits_pdf = preparation.approx_split(spark, data_dir).toPandas()
    for _, group in splits_pdf.groupby("label"):
        assert (
            abs((group.split == "train").sum() - 0.8 * len(group))
            <= 2 * len(group) ** 0.5
        )


def test_scaling_handles_constants_large_offsets_and_special_column_names(spark):
    rows = [(value, 0.1, 1e9 + value) for value in (1, 2, 3)] * 7
    df = create_local_df(
        spark, rows, "`a.b` int, `c``d` double, shifted double"
    ).repartition(5)
    scaling = Scaling.fit(df, df.columns)
    stddev = statistics.stdev([1, 2, 3] * 7)
    assert scaling.deviations == pytest.approx([stddev, 0, stddev])
    first_row = df.where("`a.b` = 1").selectExpr(*scaling.columns()).first()
    assert first_row.asDict() == pytest.approx(
        dict(zip(scaled_names(df.columns), [-1 / stddev, 0, -1 / stddev]))
    )


def test_scaling_is_numerically_stable_when_first_row_is_an_outlier(spark):
    values = [1e9 / 3, *np.random.default_rng(0).normal(size=200_000).tolist()]
    scaling = Scaling.fit(
        create_local_df(spark, zip(values), "x double").coalesce(1), ["x"]
    )
    assert scaling.deviations[0] == pytest.approx(statistics.stdev(values), rel=1e-11)
    assert scaling.means[0] == pytest.approx(statistics.fmean(values), rel=1e-11)


def test_scaling_handles_wide_tables(spark):
    df = spark.range(4).selectExpr(
        *(f"id * {factor} AS x{factor}" for factor in range(300))
    )
    expected = [factor * statistics.stdev(range(4)) for factor in range(300)]
    assert Scaling.fit(df, df.columns).deviations == pytest.approx(expected)


def test_single_row_scales_to_zero(spark):
    df = create_local_df(spark, [(5, 3.0, 1)], "id bigint, x double, y int")
    assert Preparation.fit(df, Layout.of(df, "id", "y")).table().collect() == [
        (5, "train", 0.0, 1)
    ]


def test_layout_rejects_text_features_and_missing_columns(spark):
    df = create_local_df(spark, [], "id bigint, note string, x double, y int")
    assert Layout.of(df, "id", "y", ignore=["note"]).features == ("x",)
    with pytest.raises(ValueError, match="must be numeric"):
        Layout.of(df, "id", "y")
    with pytest.raises(ValueError, match="no column"):
        Layout.of(df, "id", "Class")


def test_class_weights():
    balance = ClassBalance(normals=4, frauds=2)
    assert (balance.balanced(), balance.positive_only()) == ((0.75, 1.5), (1.0, 2.0))


def test_prepared_and_quarantined_row_counts_reconcile(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "card_transactions")
    files = prepare.prepare_table(df, TRANSACTIONS, str(tmp_path))
    reason_counts = dict(files.quarantine().groupBy("reason").count().collect())
    assert reason_counts == {NOT_FINITE: 5, NOT_LABELLED: 3}

    report, splits = files.report(), files.splits()
    assert (report["train_rows"], report["test_rows"]) == (
        splits.train.count(),
        splits.test.count(),
    )
    assert (
        report["total_records"]
        == report["train_rows"] + report["test_rows"] + report["quarantined"]
        == 153
    )
    assert splits.train_balance == ClassBalance.of(splits.train)
    assert list(splits.scaling.features) == list(FEATURES)


def test_csv_splits_include_header_and_preserve_precision(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "card_transactions")
    csv_files = prepare.prepare_table(df, TRANSACTIONS, str(tmp_path / "csv"), "csv")
    parquet_files = prepare.prepare_table(df, TRANSACTIONS, str(tmp_path / "parquet"))
    assert sorted(csv_files.table().collect()) == sorted(
        parquet_files.table().drop("txn_id").collect()
    )
    for split_name in ("train", "test"):
        (part_file,) = Path(csv_files.path, "splits", f"split={split_name}").glob(
            "*.csv"
        )
        assert part_file.read_text().splitlines()[0] == ",".join(
            [*scaled_names(FEATURES), "label"]
        )


def test_rerun_replaces_output_but_failed_run_does_not(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "card_transactions")
    output_dir = str(tmp_path)
    prepare.prepare_table(df, TRANSACTIONS, output_dir)
    rerun = prepare.prepare_table(df.where("txn_id > 100"), TRANSACTIONS, output_dir)
    with pytest.raises(ValueError, match="written as one of"):
        prepare.prepare_table(df, TRANSACTIONS, output_dir, "unknown format")
    assert PreparedFiles.latest(spark, output_dir).path == rerun.path
    assert rerun.table().count() == 51


def test_prepare_scans_source_twice_and_splits_do_not_rescan_it(
    spark, odd_dir, tmp_path, monkeypatch
):
    df = read_table(spark, odd_dir, "card_transactions")
    scans = []

    def spy_on_action(cls, action):
        original = getattr(cls, action)

        def record_scans(self, *args):
            scans.extend(steps(getattr(self, "_df", self), "Scan"))
            return original(self, *args)

        monkeypatch.setattr(cls, action, record_scans)

    spy_on_action(type(df.write), "parquet")
    for action in ("toArrow", "collect"):
        spy_on_action(type(df), action)
    monkeypatch.setattr(Scaling, "origin", lambda *_: [0.0])
    files = prepare.prepare_table(
        df, replace(TRANSACTIONS, features=("v1",)), str(tmp_path)
    )
    assert len([scan for scan in scans if "card_transactions" in scan]) == 2
    assert not [
        file
        for file in files.splits().train.inputFiles()
        if "card_transactions" in file
    ]
    assert sorted(path.name for path in Path(files.path, "splits").glob("split=*")) == [
        "split=test",
        "split=train",
    ]


def test_output_files_exclude_intermediate_columns(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "card_transactions")
    for name, input_df, expected_quarantined in [
        ("odd", df, 8),
        ("clean", df.where("txn_id > 20"), 0),
    ]:
        files = prepare.prepare_table(input_df, TRANSACTIONS, f"{tmp_path}/{name}")
        train_df = spark.read.parquet(f"{files.path}/splits/split=train")
        assert train_df.columns == ["txn_id", *scaled_names(FEATURES), "label"]
        assert files.quarantine().columns == [*df.columns, "reason"]
        assert (
            files.quarantine().count()
            == files.report()["quarantined"]
            == expected_quarantined
        )
        assert {path.name for path in Path(files.path).glob("*/")} == {
            "quarantine",
            "splits",
        }


def test_exported_splits_round_trip(spark, odd_dir, tmp_path):
    files = prepare.prepare_table(
        read_table(spark, odd_dir, "card_transactions"),
        TRANSACTIONS,
        f"{tmp_path}/prepared",
    )
    files.export(f"{tmp_path}/plain")
    original = files.splits()
    exported = open_prepared(spark, f"{tmp_path}/plain").splits()
    assert exported.train_balance == original.train_balance
    assert sorted(exported.test.drop("row_id").collect()) == sorted(
        original.test.drop("row_id").collect()
    )


def test_holdout_rows_do_not_leak_into_train_only_scaling(spark, odd_dir):
    df = read_table(spark, odd_dir, "card_transactions")
    baseline = Preparation.fit(df, TRANSACTIONS, scale_on_train=True)
    holdout_id = baseline.raw(train=False).first().txn_id
    modified_df = df.withColumn(
        "v1", when(col("txn_id") == holdout_id, 1e6).otherwise(col("v1"))
    )
    assert (
        Preparation.fit(modified_df, TRANSACTIONS, scale_on_train=True).scaling
        == baseline.scaling
    )


def test_stored_scaling_round_trips(spark, odd_dir, tmp_path):
    layout = replace(TRANSACTIONS, features=("amount", "v2"))
    stored = maintain.store_scaling(
        read_table(spark, odd_dir, "card_transactions"), layout, str(tmp_path)
    )
    assert maintain.load_scaling(spark, str(tmp_path)) == stored
    (scaling_file,) = tmp_path.glob("*/scaling.json")
    assert json.loads(scaling_file.read_text())["features"] == ["amount", "v2"]


def test_daily_moments_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    df = read_table(spark, odd_dir, "card_transactions")
    day = col("arrived_at").cast("date")
    for days in ([5, 6], [3], [4, 5]):
        merged_df = maintain.merge_daily_moments(
            df.where(F.day(day).isin(days)), TRANSACTIONS, day, str(tmp_path)
        )
    assert_matches_sql(merged_df, preparation_sql.SCALING_BY_DAY, odd_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    raw_pdf = read_table(spark, input_dir, "card_transactions").toPandas()
    quantiles_pdf = (
        preparation.approx_feature_quantiles(spark, input_dir)
        .orderBy("feature_pos", "cut_no")
        .toPandas()
    )
    assert len(quantiles_pdf) == 30 * 31
    for position, group in quantiles_pdf.groupby("feature_pos"):
        values = raw_pdf[FEATURES[position - 1]].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        quantile_levels = group.cut_no.to_numpy() / 32
        assert (
            group.value_count == len(values)
        ).all() and group.cut_value.is_monotonic_increasing
        assert np.isin(group.cut_value, values).all()
        assert (
            np.searchsorted(values, group.cut_value, "left")
            <= (quantile_levels + 0.001) * len(values) + 1
        ).all()
        assert (
            np.searchsorted(values, group.cut_value, "right")
            >= (quantile_levels - 0.001) * len(values) - 1
        ).all()


def test_gini_splits_are_empty_for_single_class_input(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path, {"card_transactions": samples.transactions(20, fraud_share=0)}
    )
    assert preparation.gini_best_splits(spark, input_dir).isEmpty()
