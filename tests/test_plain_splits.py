"""Test overwriting plain CSV train/test splits at fixed paths and training from them. All data is synthetic."""

import csv
import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from fraudsieve.models.forest import ForestTrainer
from fraudsieve.models.logistic import LogisticTrainer
from fraudsieve.models.network import NetworkTrainer
from fraudsieve.operators.identity import with_content_ids
from fraudsieve.plans import train
from fraudsieve.sources.experiments import ExperimentRecord
from fraudsieve.sources.files import Files
from fraudsieve.sources.fixed_splits import SPLITS, FixedSplits
from fraudsieve.sources.model_store import load_model
from fraudsieve.sources.plain_splits import PlainCsvSplits, InvalidSplitFileError
from fraudsieve.sources.prepared import open_prepared

HEADER = ['a, "b"', "label"]
SMALL_FOREST = ForestTrainer(trees=3, max_depth=3)


def create_run_df(spark, run, num_rows, partitions):
    split = when(col("id") % 4 == 3, "test").otherwise("train").alias("split")
    return spark.range(0, num_rows, 1, partitions).select(
        split, col("id").alias(HEADER[0]), lit(run).alias("label")
    )


def expected_splits(run, num_rows):
    return {
        split: [
            (key, run) for key in range(num_rows) if (key % 4 == 3) == (split == "test")
        ]
        for split in SPLITS
    }


def read_splits_without_spark(base_dir):
    """Read every file in both split directories, including hidden files, as a non-Spark consumer would."""
    rows_by_split = {}
    for split in SPLITS:
        if (base_dir / f"{split}.csv").exists():
            files = [
                list(csv.reader(file.read_text().splitlines()))
                for file in (base_dir / f"{split}.csv").iterdir()
            ]
            assert files and all(rows[0] == HEADER for rows in files)
            rows_by_split[split] = sorted(
                tuple(map(int, row)) for rows in files for row in rows[1:]
            )
    return rows_by_split


def test_rerun_overwrites_both_splits_and_leaves_no_stale_files(spark, tmp_path):
    for run, (num_rows, partitions) in enumerate([(20, 2), (40, 5), (3, 1), (0, 1)]):
        FixedSplits(spark, str(tmp_path)).replace(
            create_run_df(spark, run, num_rows, partitions)
        )
        assert read_splits_without_spark(tmp_path) == expected_splits(run, num_rows)
        assert {path.name for path in tmp_path.iterdir()} == {"train.csv", "test.csv"}
    assert len(list(tmp_path.glob("*/*"))) == 10


def inject_rename_failure(patch, fail_after):
    call_counter = itertools.count()
    original_rename = Files._rename

    def rename_or_fail(*args):
        if next(call_counter) >= fail_after:
            raise InterruptedError
        original_rename(*args)

    patch.setattr(Files, "_rename", rename_or_fail)


def test_interruption_at_any_step_never_mixes_runs_and_is_recoverable(
    spark, tmp_path, monkeypatch
):
    old_splits = expected_splits(1, 12)
    new_splits = expected_splits(2, 8)
    snapshots = []
    for step in range(10):
        base_dir = tmp_path / str(step)
        fixed_splits = FixedSplits(spark, str(base_dir))
        fixed_splits.replace(create_run_df(spark, 1, 12, 2))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_rename_failure(patch, step)
            fixed_splits.replace(create_run_df(spark, 2, 8, 1))
        snapshots.append(read_splits_without_spark(base_dir))
        assert (
            snapshots[-1].items() <= old_splits.items()
            or snapshots[-1].items() <= new_splits.items()
        )
        assert fixed_splits.recover() == (step > 0) and not fixed_splits.recover()
        assert read_splits_without_spark(base_dir) == (
            new_splits if step else old_splits
        )
        assert len(fixed_splits.leftovers()) == 1 and (
            not step or not list(base_dir.glob("_*/*/*.csv"))
        )
    assert (snapshots[0], snapshots[4], snapshots[-1]) == (old_splits, {}, new_splits)


def test_rerun_after_interruption_leaves_only_new_rows(spark, tmp_path, monkeypatch):
    fixed_splits = FixedSplits(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_rename_failure(patch, 4)
        fixed_splits.replace(create_run_df(spark, 1, 40, 5))
    fixed_splits.replace(create_run_df(spark, 2, 8, 1))
    assert read_splits_without_spark(tmp_path) == expected_splits(2, 8) and not list(
        tmp_path.glob("_*/*/*.csv")
    )


def test_failed_write_preserves_existing_splits(spark, tmp_path):
    splits = FixedSplits(spark, str(tmp_path))
    splits.replace(create_run_df(spark, 1, 8, 1))
    with pytest.raises(Exception, match="broken on purpose"):
        splits.replace(
            create_run_df(spark, 2, 8, 2).filter(
                "assert_true(split = 'train', 'broken on purpose') IS NULL"
            )
        )
    assert (
        read_splits_without_spark(tmp_path) == expected_splits(1, 8)
        and not splits.recover()
    )


@pytest.mark.parametrize("foreign", ["test.csv", "train.csv/notes.txt"])
def test_does_not_overwrite_unmanaged_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("mine")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError, match="did not write"):
        FixedSplits(spark, str(tmp_path)).replace(create_run_df(spark, 1, 8, 1))
    assert (
        set(tmp_path.rglob("*")) == paths_before
        and (tmp_path / foreign).read_text() == "mine"
    )


def lines(num_rows, seed=0):
    rng = random.Random(seed)
    return [
        f"{rng.randrange(4) + 2 * (i % 2)},{i % 2},{rng.randrange(3)}"
        for i in range(num_rows)
    ]


def write_files(output_dir: Path, rows, files=1, header="row_id,label,x.y") -> str:
    output_dir.mkdir()
    for i in range(files):
        (output_dir / f"{i}.csv").write_text("\n".join([header, *rows[i::files]]))
    return str(output_dir)


def test_duplicate_rows_get_unique_ids_independent_of_partitioning(spark):
    df = spark.range(100).selectExpr("if(id % 3 = 0, -1, id div 2) AS value")
    baseline_df = with_content_ids(df, "key")
    chunked_df = with_content_ids(df.repartition(7), "key", copies_per_task=5)
    baseline_rows = sorted(baseline_df.collect())
    assert (
        baseline_rows == sorted(chunked_df.collect())
        and len(dict(baseline_rows)) == 100
    )
    assert sorted(row.value for row in baseline_rows) == sorted(
        row.value for row in df.collect()
    )


def test_seeded_fit_is_reproducible_across_row_order_and_file_layout(spark, tmp_path):
    paths = write_files(tmp_path / "one", lines(300)), write_files(
        tmp_path / "many", lines(300)[::-1], files=7
    )
    trainers = [
        SMALL_FOREST,
        NetworkTrainer(hidden_units=(4,), epochs=2, batch_size=16),
    ]
    fits = [
        train.fit_models(PlainCsvSplits(spark, path).splits(with_test=False), trainers)
        for path in paths
    ]
    assert [fit.model.to_table() for fit in fits[0]] == [
        fit.model.to_table() for fit in fits[1]
    ]


def test_compare_and_publish_records_runs_and_publishes_model(spark, tmp_path):
    source = PlainCsvSplits(
        spark,
        write_files(tmp_path / "a", lines(60), 2),
        write_files(tmp_path / "b", lines(9, seed=1)),
    )
    trainers = [LogisticTrainer(), SMALL_FOREST]
    results = train.compare_and_publish(
        source, f"{tmp_path}/runs", f"{tmp_path}/model", trainers=trainers
    ).collect()
    assert {
        (row.feature_count, row.train_rows, row.train_frauds, row.test_rows)
        for row in results
    } == {(2, 60, 30, 9)}

    tracker = ExperimentRecord(spark, f"{tmp_path}/runs")
    published = load_model(spark, f"{tmp_path}/model")
    run_dir = tracker.run_folder(published.notes["run_id"])
    assert (
        published.scaling.features == ["row_id", "x.y"]
        and tracker.metrics().count() == 10
    )
    assert (
        published.model.to_table()
        == load_model(spark, f"{run_dir}/model").model.to_table()
    )
    predictions = (
        spark.read.parquet(f"{run_dir}/predictions").select("row_id", "label").collect()
    )
    assert sorted(predictions) == [(i + 1, i % 2) for i in range(9)]


def test_publishing_requires_only_train_file(spark, tmp_path):
    (tmp_path / "train.csv").write_text("\n".join(["﻿a,label,b", *lines(40)]))
    source = open_prepared(spark, str(tmp_path))
    train.fit_and_publish(source, f"{tmp_path}/model", SMALL_FOREST)
    assert load_model(spark, f"{tmp_path}/model").scaling.features == ["a", "b"]
    with pytest.raises(FileNotFoundError, match="test.csv"):
        source.splits()


@pytest.mark.parametrize(
    ("texts", "message"),
    [
        ({"train/0": "a,b\n1,0"}, "needs a column 'label'"),
        ({"train/0": "a,A,label\n1,1,0"}, "a name of its own"),
        ({"train/0": ""}, "a name of its own"),
        ({"test/0": "label,a\n0,1"}, "header of .*test differs"),
        ({"train/1": "b,label\n1,0"}, "header of .*1.csv differs"),
        ({"test/1": "a\n1"}, "header of .*1.csv differs"),
        (
            {"train/1": "a,label\n1,0\nNaN,1\nInf,0\nword,1\n1,2\n1,0,0\n1"},
            "6 rows .* row 2 of .*1.csv",
        ),
        ({"test/0": "a,label\n,1"}, "1 rows without finite features"),
    ],
)
def test_rejects_invalid_files_with_descriptive_error(spark, tmp_path, texts, message):
    for name, text in (
        dict.fromkeys(["train/0", "test/0"], "a,label\n1,0\n2,1\n3,1.0") | texts
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(InvalidSplitFileError, match=message):
        PlainCsvSplits(spark, f"{tmp_path}/train", f"{tmp_path}/test").splits()
