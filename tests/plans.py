"""Helpers for inspecting a query's physical plan."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# Cartesian and nested loop joins, and row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def steps(df: DataFrame, operator_name: str) -> list[str]:
    """Return the plan details of each operator with the given name, with Spark's expression IDs removed."""
    matches = re.findall(
        rf"^\(\d+\) {operator_name}\b.*?(?=\n\n)",
        get_query_plan(df),
        re.MULTILINE | re.DOTALL,
    )
    return [re.sub(r"#\d+L?", "", details) for details in matches]


def get_max_codegen_method_size(df: DataFrame) -> int:
    """Return the largest whole-stage codegen method size in bytes, or 0 while AQE is waiting for shuffle statistics."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue())), default=0
    )


def assert_plan_scales(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop joins, row-at-a-time Python UDFs, or unpartitioned windows."""
    plan = get_query_plan(df)
    assert not [name for name in FORBIDDEN_OPERATORS if name in plan], plan
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    ), plan
