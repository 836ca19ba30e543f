"""Data preparation: validate, standardize, split 80/20, and write both splits with their scaling parameters."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.layout import CSV_DELIVERY, Layout
from fraudsieve.operators.preparation import Preparation
from fraudsieve.runtime import (
    run_concurrently,
    create_scratch_dir,
    repartition_if_small,
    write_parquet,
)
from fraudsieve.sources.csv_files import read_lines
from fraudsieve.sources.files import Files
from fraudsieve.sources.fixed_splits import FixedSplits
from fraudsieve.sources.line_store import LineStore
from fraudsieve.sources.prepared import PreparedFiles, write_splits
from fraudsieve.sources.tables import read_at
from fraudsieve.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def prepare_table(
    df: DataFrame,
    layout: Layout,
    output: str,
    file_format: str = "parquet",
    scale_on_train: bool = False,
    tag: str = "",
) -> PreparedFiles:
    """Prepare a typed table, replacing the previous output. Invalid rows are quarantined with a reason.

    The input is scanned twice: once for the counts, split, scaling and quarantine, and once to write the splits.
    ``scale_on_train`` adds a pass, because the split must be computed before the scaling.
    """
    with VersionedFolder(df.sparkSession, output).new_version(tag) as version:
        preparation = Preparation.fit(
            df, layout, scale_on_train, quarantine=f"{version.path}/quarantine"
        )
        write_splits(preparation, version.path, file_format)
        return _write_report(
            preparation,
            preparation.classes["total_records"] - preparation.split.row_count,
            version.path,
        )


def prepare_at_fixed_paths(
    df: DataFrame, layout: Layout, location: str, scale_on_train: bool = False
) -> FixedSplits:
    """Prepare a table and overwrite ``train.csv`` and ``test.csv`` under ``location``.

    Both contain the scaled features and ``label``. Nothing else is retained, so reruns use no additional storage.
    """
    preparation = Preparation.fit(df, layout, scale_on_train)
    fixed_splits = FixedSplits(df.sparkSession, location)
    fixed_splits.replace(
        replace(preparation, rows=repartition_if_small(preparation.rows))
        .table()
        .drop(layout.key)
    )
    log.info("Prepared %s: %s", location, preparation.classes)
    return fixed_splits


def prepare_csv(
    spark: SparkSession,
    source: str,
    output: str,
    layout: Layout = CSV_DELIVERY,
    source_is_line_table: bool = False,
    file_format: str = "csv",
) -> tuple[PreparedFiles, Preparation]:
    """Prepare CSV files with headers, or a Parquet table of their raw lines, replacing the previous output.

    Lines that do not match the layout are quarantined with their source file, line number and reason. CSV splits
    omit the key column; the returned ``Preparation`` provides the same rows with their keys.
    """
    lines_df = (
        read_at(spark, source, "transaction_lines")
        if source_is_line_table
        else read_lines(spark, source)
    )
    store = LineStore(spark, create_scratch_dir(spark, "lines"), layout)
    store.append(repartition_if_small(lines_df))
    preparation = Preparation.fit(store.transactions(), layout)
    with VersionedFolder(spark, output).new_version() as version:
        write_quarantine = partial(
            write_parquet, store.quarantine(), f"{version.path}/quarantine"
        )
        _, quarantine_df = run_concurrently(
            spark,
            [
                partial(write_splits, preparation, version.path, file_format),
                write_quarantine,
            ],
        )
        return (
            _write_report(preparation, quarantine_df.count(), version.path),
            preparation,
        )


def _write_report(
    preparation: Preparation, quarantined_count: int, path: str
) -> PreparedFiles:
    spark = preparation.rows.sparkSession
    train_rows = preparation.split.train_balance.rows
    split_sizes = {
        "train_rows": train_rows,
        "test_rows": preparation.split.row_count - train_rows,
    }
    report = preparation.classes | {"quarantined": quarantined_count} | split_sizes
    Files(spark).write_json(f"{path}/report.json", report)
    log.info("Prepared %s: %s", path, report)
    return PreparedFiles(spark, path)
