"""Helpers to pack, unpack and validate feature vectors stored as arrays of doubles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_size, concat, expr, lit

from fraudsieve.functions.sqltext import as_double, quoted, total


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, returning null for null. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all columns are finite, using that ``x * 0`` is zero only for finite ``x``. Never returns null."""
    return expr(f"{total([f'{as_double(name)} * 0D' for name in columns])} <=> 0D")


def all_elements_finite(vector: Column) -> Column:
    """Check whether an array is non-null and has no null, NaN or infinite elements. Never returns null."""
    # array_contains returns false, rather than null, only when the array has no null elements.
    has_no_null_or_nan = array_contains(vector, math.nan).eqNullSafe(False)
    return (
        has_no_null_or_nan
        & ~array_contains(vector, math.inf)
        & ~array_contains(vector, -math.inf)
    )


def is_valid_vector(vector: Column, num_features: int) -> Column:
    """Check whether a vector has exactly ``num_features`` elements, all finite. Never returns null."""
    return (array_size(vector) == num_features) & all_elements_finite(vector)


def length_error_message(num_features: int, actual_length: Column) -> Column:
    """Build the error message for a vector of the wrong length."""
    return concat(
        lit(f"Expected {num_features} features, got "), actual_length.cast("string")
    )


def pack(columns: Sequence[str]) -> Column:
    """Combine the columns, in order, into an array of doubles."""
    return expr(f"array({', '.join(map(as_double, columns))})")


def with_codegen_barrier(vector: Column) -> Column:
    """Wrap the vector in a no-op expression that excludes its operator from whole-stage codegen.

    Spark fuses a scan and its downstream operators into one method. A few terms per feature can push that method
    past the JVM's 8,000-byte JIT limit. An operator with a lambda is not fused and is split into small methods.
    """
    return concat(vector, expr("filter(array(0D), element -> false)"))


def unpack(vector_col: str, output_cols: Sequence[str]) -> list[str]:
    """Build ``selectExpr`` expressions that extract each array element into a named column."""
    return [
        f"{quoted(vector_col)}[{index}] AS {quoted(name)}"
        for index, name in enumerate(output_cols)
    ]
