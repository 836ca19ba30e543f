from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, pmod

from fraudsieve.layout import CSV_DELIVERY, Layout
from fraudsieve.operators.csv_lines import infer_column_types, classify_lines
from fraudsieve.plans.prepare import prepare_csv
from fraudsieve.sources.csv_files import read_csv, read_lines
from fraudsieve.sources.line_store import LineStore
from fraudsieve.sources.tables import read_table
from tests import samples


def create_lines_df(spark, *lines: str):
    rows = [
        (line_no, "file.csv", line_no, text) for line_no, text in enumerate(lines, 1)
    ]
    return spark.createDataFrame(samples.table("transaction_lines", rows))


def test_accepts_valid_lines_and_quarantines_invalid_lines(spark):
    lines_df = create_lines_df(
        spark, samples.HEADER, *samples.GOOD_LINES, *samples.BAD_LINES
    )
    header, *rows = classify_lines(lines_df, CSV_DELIVERY).orderBy("line_no").collect()
    valid_rows = rows[: len(samples.GOOD_LINES)]
    invalid_rows = rows[len(samples.GOOD_LINES) :]

    assert (header.status, header.reason, header.time) == ("header", None, None)
    assert {(row.status, row.reason) for row in valid_rows} == {("accepted", None)}
    assert [row.time for row in valid_rows] == [1, 1, 2.5, -3, 0.04, 5, 7]
    assert [row.fraud_class for row in valid_rows] == [0, 0, 1, 1, 0, 0, 0]
    assert {(row.status, row.time, row.fraud_class) for row in invalid_rows} == {
        ("quarantined", None, None)
    }
    assert [row.line_text for row in invalid_rows] == samples.BAD_LINES
    assert {row.reason for row in invalid_rows} == {
        "blank line",
        "repeated header or text",
        "a feature is not a finite decimal number",
        "class is not 0 or 1",
        *(f"expected 31 fields, got {count}" for count in (1, 30, 32, 6200)),
    }


@pytest.mark.parametrize("max_broadcast_headers", [0, 1], ids=["salted", "broadcast"])
def test_infers_types_from_all_well_formed_lines(spark, max_broadcast_headers):
    lines_df = create_lines_df(
        spark,
        'n, "x, y" ,"say ""hi""",none,word',
        "1,2,3,,a",
        '-7,"1,5",NaN,"",b',
        ',2," 1e3 ", ,',
        "too,short",
        'n,"x, y","say ""hi""","none",word',
    )
    types_df = infer_column_types(lines_df, max_broadcast_headers)
    assert [tuple(row)[1:] for row in types_df.orderBy("column_pos").collect()] == [
        (1, "n", "integer", 2, 1),
        (2, "x, y", "string", 3, 0),
        (3, 'say "hi"', "double", 3, 0),
        (4, "none", "string", 0, 3),
        (5, "word", "string", 2, 1),
    ]


def test_reloading_files_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "transaction_lines")
    store = LineStore(spark, str(tmp_path), CSV_DELIVERY)
    for batch_df in (
        lines_df.filter(col("file_name") == "mixed.csv"),
        lines_df,
        lines_df,
    ):
        store.load_new_files(batch_df)
    assert sorted(store.lines().select("line_id").collect()) == sorted(
        lines_df.select("line_id").collect()
    )
    assert store.transactions().count() == len(samples.GOOD_LINES) + 9
    assert store.quarantine().columns == [
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        "reason",
    ]


def test_compaction_preserves_lines_and_counts_in_fewer_directories(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "transaction_lines")
    single_load_store = LineStore(spark, f"{tmp_path}/whole", CSV_DELIVERY)
    single_load_store.append(lines_df)
    incremental_store = LineStore(
        spark, f"{tmp_path}/parts", CSV_DELIVERY, spans=(4, 2)
    )
    for batch_no in range(5):
        incremental_store.append(lines_df.filter(pmod("line_id", lit(5)) == batch_no))

    assert (
        incremental_store.lines().orderBy("line_id").collect()
        == single_load_store.lines().orderBy("line_id").collect()
    )
    assert sorted(incremental_store.file_counts().collect()) == sorted(
        single_load_store.file_counts().collect()
    )
    assert (
        len({Path(file).parents[2] for file in incremental_store.lines().inputFiles()})
        == 2
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {line_no}" * (line_no % 5) for line_no in range(1, 2001)]
        for name in ("a", "b c")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines) + "\r\n")
    unsplit_rows = sorted(read_lines(spark, str(tmp_path)).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        split_rows = sorted(read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert (
        split_rows == unsplit_rows
        and len({row.line_id for row in unsplit_rows}) == 4000
    )
    ordered = sorted(unsplit_rows, key=lambda row: (row.file_name, row.line_no))
    assert [(row.line_no, row.line_text) for row in ordered] == [
        *enumerate(lines_by_file["a"], 1),
        *enumerate(lines_by_file["b c"], 1),
    ]


def test_line_numbers_are_stable_when_cluster_resizes(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 2001)]
    (tmp_path / "lines.csv").write_text("\n".join(lines))
    lines_df = read_lines(spark, str(tmp_path))
    # Use smaller file splits to simulate the cluster scaling out.
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        assert sorted(lines_df.select("line_no", "line_text").collect()) == list(
            enumerate(lines, 1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_prepare_csv_end_to_end(spark, tmp_path):
    source_dir = tmp_path / "deliveries"
    source_dir.mkdir()
    (source_dir / "first.csv").write_text(
        "\n".join([samples.HEADER, *samples.GOOD_LINES, "oops"])
    )
    (source_dir / "second.csv").write_text(
        "\n".join([samples.HEADER, "", *samples.GOOD_LINES[:3]])
    )
    prepared, _ = prepare_csv(spark, str(source_dir), str(tmp_path / "prepared"))

    count_keys = (
        "total_records",
        "fraud_cases",
        "normal_cases",
        "quarantined",
        "train_rows",
        "test_rows",
    )
    assert [prepared.report()[key] for key in count_keys] == [10, 3, 7, 2, 8, 2]
    rejected = sorted(
        (row.file_name.rsplit("/")[-1], row.line_no)
        for row in prepared.quarantine().collect()
    )
    assert rejected == [("first.csv", 9), ("second.csv", 2)]
    assert prepared.splits().train.count() == 8


def test_read_csv_infers_schema_for_arbitrary_columns(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        '"Class",count,size.cm\n0,1,2.5\n1,2,3\n1,2,3\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("row_id", "bigint"),
        ("Class", "int"),
        ("count", "int"),
        ("size.cm", "double"),
    ]
    assert Layout.of(df, "row_id", "Class").features == ("count", "size.cm")
    assert df.select("row_id").distinct().count() == 3


@pytest.mark.parametrize("block_bytes", [1 << 27, 1000])
def test_assigns_positional_ids_to_rows_without_key(spark, tmp_path, block_bytes):
    for name, positions in {
        "b.csv": range(4, 1001),
        "a.csv": range(1, 4),
        "header only.csv": [],
    }.items():
        (tmp_path / name).write_text(
            "".join(
                ["position,Class\n", *(f"{position},0\n" for position in positions)]
            )
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        rows = read_csv(spark, str(tmp_path)).select("row_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == [(position, position) for position in range(1, 1001)]


def test_rejects_file_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("V1,Amount,Class\n1,2,0\n")
    (tmp_path / "b.csv").write_text("Amount,V1,Class\n2,1,0\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path))


def test_line_ids_are_independent_of_source_directory(spark, tmp_path):
    for source_dir in (tmp_path / "here", tmp_path / "elsewhere"):
        source_dir.mkdir()
        (source_dir / "b.csv").write_text("third\n")
        (source_dir / "a.csv").write_text("first\nsecond\n")
        actual = read_lines(spark, str(source_dir)).drop("file_name").collect()
        assert sorted(actual) == [(1, 1, "first"), (2, 2, "second"), (3, 1, "third")]
