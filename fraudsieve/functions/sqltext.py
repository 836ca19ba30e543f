"""Helpers for building Spark SQL expression strings.

Expressions with one term per feature are built as strings because parsing once is much faster
than making thousands of Py4J calls.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_double(name: str) -> str:
    return f"double({quoted(name)})"


def literal(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree to limit expression depth on wide tables."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"
