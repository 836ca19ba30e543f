"""Comparing a query's rows with those of DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudsieve.sources.tables import SCHEMAS

# A probability that lies halfway between two reported values may be rounded either way.
ROUNDING_TOLERANCES = {"fraud_probability": 1.0001e-4}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Order by the exact columns first, so that last digits cannot pair the wrong rows."""
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, list, type(None)))
    ]
    return str(exact), [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(found, expected, slack: float) -> bool:
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(
            _values_match(a, b, slack) for a, b in zip(found, expected, strict=True)
        )
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=slack)
    return found == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_tables(
    found: pa.Table, expected: pa.Table, slack: Mapping[str, float] | None = None
) -> None:
    """Names, types and rows must agree, in any row order."""
    columns = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (found, expected)
    ]
    assert columns[0] == columns[1], columns
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, expected {expected.num_rows}"
    slacks = [(slack or {}).get(name, 1e-9) for name in found.column_names]
    for found_row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, found_row, expected_row, slacks)
        ), f"\n{found_row}\nexpected\n{expected_row}"


def assert_matches_sql(
    result: DataFrame,
    sql: str,
    data_dir: str,
    ignore: Iterable[str] = (),
    slack: Mapping[str, float] | None = None,
) -> None:
    assert_same_tables(result.drop(*ignore).toArrow(), run_sql(sql, data_dir), slack)
